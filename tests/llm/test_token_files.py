"""Range coding and token files as round trips."""

from __future__ import annotations

import os
import posixpath
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import token_files
from cardwatch.llm.range_coding import Frequencies, decode_runs, encode_runs
from cardwatch.llm.token_files import PieceEncoder, read_token_ids, write_token_ids
from cardwatch.session import job_folder
from tests.llm.rows import documents, frame

ODD = ["a", " ", "  ", "\n", "\t", "\x1c", " ", "　", "'s", "é", "日本", "<|endoftext|>", "12", "%%", "the", " of", "\x00", "👍🏽", ".\n\n", "ing"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(8)
    odd = [(1000 + i, "".join(rng.choices(ODD, k=rng.randint(1, 30)))) for i in range(1500)]
    return documents() + odd + [(None, "no id"), (7, "another text"), (7, "another text")]


@pytest.mark.parametrize("lengths", [[], [0], [1], [0, 5, 64, 65, 3000], [150_000, 2], [70_000] * 3])
def test_coded_runs_decode(lengths):
    rng = np.random.default_rng(5)
    runs = [np.minimum(rng.zipf(1.2, n), 60_000).astype(np.uint32) for n in lengths]
    table = Frequencies.of(np.concatenate([*runs, np.array([3, 3], np.uint32)]))
    back = decode_runs(encode_runs(runs, table), table)
    assert [r.tolist() for r in back] == [r.tolist() for r in runs]


def test_ids_take_about_their_entropy():
    ids = np.minimum(np.random.default_rng(6).geometric(0.05, 500_000), 400).astype(np.uint32)
    share = np.bincount(ids)[ids] / len(ids)
    (coded,) = encode_runs([ids], Frequencies.of(ids))
    least = -np.log2(share).sum() / 8
    assert coded.words.nbytes < 1.002 * least
    assert coded.words.nbytes + coded.states.nbytes < 1.05 * least  # with the checkpoints


def test_a_single_id_and_damage():
    ids = np.full(200_000, 9, np.uint32)
    assert (decode_runs(encode_runs([ids], Frequencies.of(ids)), Frequencies.of(ids))[0] == ids).all()
    ids = np.arange(200_000, dtype=np.uint32) % 1000
    coded = encode_runs([ids], Frequencies.of(ids))
    coded[0].words = coded[0].words.copy()
    coded[0].words[500] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_runs(coded, Frequencies.of(ids))


def test_pieces_encode_like_whole_texts(vocabulary):
    texts = [t or "" for _, t in odd_rows()]
    encoder, library = PieceEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    for _ in range(2):  # the second time every piece is known
        ids, counts = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_hold_all_documents_in_order(spark, vocabulary):
    library, rows = Tokenizer.from_file(vocabulary), odd_rows()
    path = posixpath.join(job_folder(spark, "token_files_test"), "ids")
    write_token_ids(frame(spark, rows), path, vocabulary)
    found = read_token_ids(spark, path).orderBy("start").collect()
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()
    ids = [r["doc_id"] for r in found]
    assert ids == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    want = sorted((i or -1, library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows)
    assert sorted((r["doc_id"] or -1, np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == want


def test_damaged_and_empty_files(spark, vocabulary):
    folder = job_folder(spark, "token_files_test")
    write_token_ids(frame(spark, []), posixpath.join(folder, "none"), vocabulary)
    assert read_token_ids(spark, posixpath.join(folder, "none")).count() == 0
    write_token_ids(frame(spark, [(1, "some words")]), posixpath.join(folder, "one"), vocabulary)
    groups = spark.read.schema(token_files.GROUP).parquet(posixpath.join(folder, "one"))
    groups.withColumn("words", F.concat("words", F.unhex(F.lit("00000000")))).write.parquet(posixpath.join(folder, "bad"))
    with pytest.raises(Exception, match="damaged ids"):
        read_token_ids(spark, posixpath.join(folder, "bad")).collect()
