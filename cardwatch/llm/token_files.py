"""Token ids of a corpus in compact files, in the order of the documents.

Each row of a file is a group of whole documents with about `GROUP_IDS` ids. A group
has a frequency table of its own; its ids are range-coded with it in blocks that decode
independently of each other. A checksum covers everything that is needed to decode. The rows
lie in Parquet files, so any store that Spark reaches can hold them and a lost task
leaves nothing half-written.
"""

from __future__ import annotations

import os
import posixpath
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.arrays import text_slices
from cardwatch.llm.range_coding import CHECKPOINT_STEPS, LANES, Coded, Frequencies, decode_runs, encode_runs
from cardwatch.llm.tables import documents
from cardwatch.session import job_folder

END_ID = 2
BLOCK_IDS = 1 << 15
GROUP_IDS = 1 << 21
REMEMBERED_PIECES = 1_000_000
# A space after anything but white space always begins a new token, so a text may be cut before it.
MARKS = tuple(".,;:!?")
CUT = re.compile(r"(?<=\S) ")

GROUP = (
    "part int, ids_before long, doc_ids array<long>, doc_lengths array<long>, table binary, "
    "words binary, word_counts array<int>, states binary, places binary, checksum long"
)


class _Codes(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        return code


class PieceEncoder:
    """Token ids of texts by a byte-level vocabulary, which encodes each piece between spaces once.

    A piece stands for itself with the space before it. One that is empty or ends in white
    space would join the next, so a text with such a piece is cut more carefully.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        pieces = self.library.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(pieces.values()) + 1, np.int64)  # in bytes: byte-level pieces have a character for each
        self.widths[list(pieces.values())] = [len(p) for p in pieces]
        self.marks = {mark: pieces[mark] for mark in MARKS}
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.counts, self.open = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if len(self.codes) > REMEMBERED_PIECES:
            self._forget()
        parts = [t.split(" ") for t in texts]
        codes, sizes = self._look_up(parts)
        row = np.repeat(np.arange(len(parts)), sizes)
        joined = np.unique(row[:-1][self.open[codes[:-1]] & (row[1:] == row[:-1])]).tolist()
        joined += [i for i, p in enumerate(parts) if len(p) > 1 and p[0][-1:].isspace()]
        if joined:
            for i in joined:
                parts[i] = CUT.split(texts[i])
            codes, sizes = self._look_up(parts)
        heads = [e.ids for e in self.library.encode_batch_fast([p[0] for p in parts], add_special_tokens=False)]
        tails, counts = self._ids_of(codes)
        cuts = np.cumsum(np.append(0, counts))[np.append(0, np.cumsum(sizes))]
        found = list(chain.from_iterable((np.array(h, np.uint32), tails[a:b]) for h, a, b in zip(heads, cuts, cuts[1:], strict=False)))
        return np.concatenate(found or [tails]), np.diff(cuts) + [len(h) for h in heads]

    def _look_up(self, parts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The code of every piece but each text's first, and how many such pieces each text has."""
        known = len(self.codes)
        sizes = np.array([len(p) - 1 for p in parts], np.int64)
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(p[1:] for p in parts)), np.int64, int(sizes.sum()))
        if len(self.codes) > known:
            self._learn(known)
        return codes, sizes

    def _learn(self, known: int) -> None:
        """Encode the pieces after the first `known` ones: most in one go, the open ones one by one.

        A mark after a letter is a token of its own, so it is added to what the rest of the piece gives.
        """
        marked = [(i, p[:-1], p[-1]) for i, p in enumerate(islice(self.codes, known, None)) if p[-1:] in MARKS and p[-2:-1].isalpha()]
        stems = np.array([self.codes[stem] for _, stem, _ in marked], np.int64)
        pieces = [" " + piece for piece in islice(self.codes, known, None)]
        is_open = np.fromiter((p[-1].isspace() for p in pieces), bool, len(pieces))
        is_whole = ~is_open
        is_whole[[i for i, _, _ in marked]] = False
        self.starts, self.counts = (np.append(x, np.zeros(len(pieces), np.int64)) for x in (self.starts, self.counts))
        self.open = np.append(self.open, is_open)
        whole = np.flatnonzero(is_whole)
        for group in np.array_split(whole, len(whole) // 20_000 + 1):
            spaced = [pieces[i] for i in group.tolist()]
            ids = np.array(self.library.encode_batch_fast(["".join(spaced)], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(s.encode()) for s in spaced]), "right")
            self._store(known + group, ids, np.diff(cuts, prepend=0))
        alone = np.flatnonzero(is_open)
        found = [e.ids for e in self.library.encode_batch_fast([pieces[i] for i in alone.tolist()], add_special_tokens=False)]
        self._store(known + alone, np.array(list(chain.from_iterable(found)), np.uint32), np.array([len(f) for f in found], np.int64))
        if marked:
            marks = np.array([self.marks[mark] for _, _, mark in marked], np.uint32)
            ids, counts = self._ids_of(stems)
            self._store(known + np.array([i for i, _, _ in marked]), np.insert(ids, np.cumsum(counts), marks), counts + 1)

    def _store(self, codes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.starts[codes], self.counts[codes] = len(self.ids) + np.cumsum(counts) - counts, counts
        self.ids = np.append(self.ids, ids)

    def _ids_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `codes` in a row, and how many each has."""
        counts = self.counts[codes]
        ends = np.cumsum(np.append(0, counts))
        return self.ids[np.repeat(self.starts[codes] - ends[:-1], counts) + np.arange(ends[-1])], counts


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, which share the pieces it remembers."""
    return PieceEncoder(path)


def _group(part: int, before: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> dict:
    """One row of a file."""
    table = Frequencies.of(ids)
    blocks = encode_runs([ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)], table)
    row = {
        "part": part, "ids_before": before, "doc_ids": doc_ids, "doc_lengths": lengths,
        "table": zlib.compress(np.diff(table.ids, prepend=np.uint32(0)).tobytes() + table.shares.tobytes(), 1),
        "words": np.concatenate([b.words for b in blocks]).tobytes(), "word_counts": [len(b.words) for b in blocks],
        "states": np.concatenate([b.states for b in blocks]).tobytes(), "places": np.concatenate([b.places for b in blocks]).tobytes(),
    }
    return row | {"checksum": _checksum(row)}


def _checksum(row: dict) -> int:
    value = zlib.crc32(np.array(row["doc_lengths"] + row["word_counts"], "<i8").tobytes())
    for name in ("table", "words", "states", "places"):
        value = zlib.crc32(row[name], value)
    return value


def _group_ids(row: dict) -> np.ndarray:
    """The ids of a group, decoded a few blocks at a time."""
    if _checksum(row) != row["checksum"]:
        raise ValueError(f"damaged ids after {row['ids_before']} of part {row['part']}")
    numbers = np.frombuffer(zlib.decompress(row["table"]), np.uint32)
    table = Frequencies(np.cumsum(numbers[: len(numbers) // 2], dtype=np.uint32), numbers[len(numbers) // 2 :])
    words, states, places = (np.frombuffer(row[k], t) for k, t in (("words", np.uint32), ("states", np.uint64), ("places", np.uint32)))
    total = sum(row["doc_lengths"])
    word_ends = np.append(0, np.cumsum(row["word_counts"], dtype=np.int64))
    per_block = BLOCK_IDS // (LANES * CHECKPOINT_STEPS)
    blocks = [
        Coded(min(BLOCK_IDS, total - k * BLOCK_IDS), words[word_ends[k] : word_ends[k + 1]],
              states[k * per_block * LANES : (k + 1) * per_block * LANES], places[k * per_block : (k + 1) * per_block])
        for k in range(len(row["word_counts"]))
    ]
    step = GROUP_IDS // BLOCK_IDS
    return np.concatenate([ids for k in range(0, len(blocks), step) for ids in decode_runs(blocks[k : k + step], table)])


def write_token_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every text, end it with `end_id`, and write all ids to new files at `path` by ascending doc_id.

    A null text counts as empty and has the end id alone; rows without a doc_id come first.
    Repeated rows are written again, those with the same doc_id in an order that depends
    on their texts only. Texts of any length are encoded whole; one longer than a group has
    a group of its own and needs memory for about ten bytes an id. Other columns are ignored.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(vocabulary), TaskContext.get().partitionId()
        doc_ids, lengths, ids, before, held = [], [], [], 0, 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_group(part, before, doc_ids, lengths, np.concatenate(ids))], schema)

        for batch in batches:
            for first, upto, _, _ in text_slices(batch["text"]):
                texts = [t or "" for t in batch["text"].slice(first, upto - first).to_pylist()]
                found, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                ids.append(np.insert(found, ends, end_id).astype(np.uint32))
                doc_ids += batch["doc_id"].slice(first, upto - first).to_pylist()
                lengths += (counts + 1).tolist()
                held += len(ids[-1])
                if held >= GROUP_IDS:
                    yield row()
                    before += held
                    doc_ids, lengths, ids, held = [], [], [], 0
        if doc_ids:
            yield row()

    schema = pa.schema([
        ("part", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
        ("table", pa.binary()), ("words", pa.binary()), ("word_counts", pa.list_(pa.int32())), ("states", pa.binary()),
        ("places", pa.binary()), ("checksum", pa.int64()),
    ])
    # the hash spreads rows that share a doc_id, and orders them
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key"), "text")
    ordered = keyed.repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key", "text")
    ordered.select("doc_id", "text").mapInArrow(groups, GROUP).write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and `ids` of every document in the files at `path`.

    `ids` holds little-endian unsigned 32-bit numbers. Damaged files fail with a message.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data = _group_ids(row).astype("<u4", copy=False)
                ends = list(accumulate(row["doc_lengths"], initial=0))
                offsets = pa.py_buffer(np.array(ends, np.int32) * 4)
                ids = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(data)])
                starts = pa.array(np.array(ends[:-1], np.int64) + row["ids_before"] + row["part_start"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), starts, pa.array(row["doc_lengths"], pa.int64()), ids],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    groups = spark.read.schema(GROUP).parquet(path)
    # one number for each written file
    sizes = groups.groupBy("part").agg(F.sum(F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b))).orderBy("part").collect()
    starts = accumulate((n for _, n in sizes), initial=0)
    parts = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts, strict=False)], "part int, part_start long")
    return groups.join(F.broadcast(parts), "part").mapInArrow(rows, "doc_id long, start long, n_tokens long, ids binary")


def token_id_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents' ids written and read back: where each document begins, its length and a checksum of its ids."""
    path = posixpath.join(job_folder(spark, "token_files"), "ids")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_ids(documents(spark, folder), path, vocabulary)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
