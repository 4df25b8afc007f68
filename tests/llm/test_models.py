"""Tokens, scores and test-item search against the tokenizer libraries, brute force and held-out rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import language_model
from cardwatch.llm.arrays import text_slices
from cardwatch.llm.decontamination import leaked_items
from cardwatch.llm.language_model import Adam, AttentionModel, Subwords, text_scores
from cardwatch.llm.sentence_pieces import Pieces, encoder, with_decoded_text, with_piece_ids
from cardwatch.llm.token_counts import PairMerges, count_tokens
from cardwatch.llm.toxicity import train, with_toxicity
from tests.llm.rows import documents, frame, rows_of, words

ODD = ["a", "aaaa", " ", "  ", "\n", "\t", "\x1c", "'s", "é", "日本", "☃", "<|endoftext|>", "<s>", "12", "%%%", "the", " of", "\x00", "👍🏽", "▁", "ing"]


@pytest.fixture(scope="module")
def merges() -> PairMerges:
    return PairMerges.from_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    return documents() + [(1000 + i, "".join(rng.choices(ODD, k=rng.randint(1, 30)))) for i in range(300)]


def test_token_counts_equal_the_library(spark, merges):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for i, text in odd_rows():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((i, len((text or "").encode()), n, n > 512))
    assert rows_of(count_tokens(frame(spark, odd_rows()), merges)) == want
    assert count_tokens(frame(spark, []), merges).count() == 0


def test_piece_ids_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=path), Pieces.from_model(path)
    found = with_decoded_text(with_piece_ids(frame(spark, odd_rows()), pieces), pieces).select("doc_id", "piece_ids", "decoded").collect()
    ids = {r["doc_id"]: (r["piece_ids"], r["decoded"]) for r in found}
    for i, text in odd_rows():
        assert ids[i] == (library.encode(text or ""), (text or "").replace("▁", " "))
    rng = random.Random(5)
    long = ["".join(rng.choices(["th", "er", "日本", "☃", "ing", "==", "a"], k=300)) for _ in range(5)]  # without a space: cut into chunks
    assert [x.tolist() for x in encoder(pieces)(long)] == library.encode(long)


def test_few_strings_are_searched_among_the_pieces(monkeypatch):
    pieces, searched = Pieces.from_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), []
    search = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *rest: searched.append(np.size(v)) or search(a, v, *rest))
    text = "".join(random.Random(13).choices("abcdefghij☃", k=5000))
    found = pieces.starting(np.array([ord(c) for c in text], np.uint64))
    assert sum(searched) < 1.2 * (found >= 0).sum() + 5000


def test_copies_of_items_are_found_when_edited(spark):
    rng = random.Random(6)
    items = [(k, " ".join(words(rng, 40))) for k in range(20)] + [(98, None), (99, "too short")]
    docs = []
    for i in range(100):
        text = words(rng, 200)
        if i % 5 == 0:
            copy = items[i // 5][1].split()
            for _ in range(4 if i % 2 else 0):
                copy[rng.randrange(40)] = "changed"
            text[50:50] = [w.upper() + "," for w in copy]
        docs.append((i, " ".join(text)))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = leaked_items(frame(spark, docs + [(200, None), (201, "")]), table)
    assert [r[:2] for r in rows_of(found)] == [(i, i // 5) for i in range(0, 100, 5)]
    assert leaked_items(frame(spark, docs), table.limit(0)).count() == 0


def test_every_copy_with_a_sufficient_score_is_found(spark):
    rng = random.Random(9)
    item = words(rng, 32)
    # made-up edits: every fourth or third word changed, a word added after each, half of the item alone
    copies = [
        [w if i % 4 != 3 else f"changed{i}" for i, w in enumerate(item)],
        [w if i % 3 != 2 else f"changed{i}" for i, w in enumerate(item)],
        [x for i, w in enumerate(item) for x in (w, f"added{i}")],
        item[:16],
    ]
    docs = [(i, " ".join(words(rng, 100) + copy + words(rng, 100))) for i, copy in enumerate(copies + [item[:12]])]
    found = leaked_items(frame(spark, docs), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [r[:2] for r in rows_of(found)] == [(i, 7) for i in range(4)]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(7)
    # made-up insults and groups: harmful only together, as pairs
    rows, labels = [], []
    for i in range(1200):
        toxic = int(i % 4 == 0)
        extra = ["vile", "outgroup"] if toxic else [["vile"], ["outgroup"], []][i % 3]
        rows.append((i, " ".join(rng.sample(words(rng, 30) + extra, 30 + len(extra)))))
        labels.append((i, toxic))
    labels += [(5000, None), (5001, 1)]
    docs = frame(spark, rows + [(2000, None), (2001, "")])
    model = train(docs.where("doc_id % 5 <> 0"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["toxicity"] for r in with_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[2000] == scores[2001]
    held_out = [(scores[i] >= 0.5) == bool(t) for i, t in labels[:1200] if i % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.95
    assert with_toxicity(frame(spark, []), train(frame(spark, []), spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0


def test_text_scores(spark, merges):
    rows = documents()
    count = Counter()
    for i, text in rows:
        if i % 7 != 2:
            count.update([*(text or "").lower().split(), None])
    total = sum(count.values())
    found = {r["doc_id"]: r for r in text_scores(frame(spark, rows), F.col("doc_id") % 7 != 2, merges).collect()}
    for i, text in rows:
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in tokens)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(tokens), sum(count[t] > 0 for t in tokens), total)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["score"] < 0
    assert text_scores(frame(spark, []), F.lit(True), merges).count() == 0


def test_words_are_split_into_subwords_once(merges, monkeypatch):
    split, merged = [], merges.merged
    monkeypatch.setattr(merges, "merged", lambda data, lengths: split.append(len(lengths)) or merged(data, lengths))
    subwords = Subwords(merges)

    def encoded(texts: list[str]) -> list[list[int]]:
        ids, sizes = subwords(*next(text_slices(pa.array(texts)))[2:])
        return [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first, second = ["unusually Lengthy words", "", "words"], ["lengthy words", "new words unusually"]
    for texts in (first, second):
        assert encoded(texts) == [[i for w in t.lower().split() for i in library.encode(" " + w, add_special_tokens=False).ids] + [merges.size] for t in texts]
    assert split == [3, 1]


def test_chances_of_all_subwords_add_up_to_one():
    rng = np.random.default_rng(12)
    n = 600  # subwords, of which some share an output
    counts, begins = rng.integers(0, 1000, n), rng.random(n) < 0.6
    model = AttentionModel.untrained(counts, begins)
    model.weights += rng.normal(0, 0.2, len(model.weights)).astype(np.float32)
    before = rng.integers(0, 30, 40)
    ids = np.concatenate([np.append(before, i) for i in range(n)])
    token, begin = model.scores(ids, np.repeat(np.arange(n), 41))
    chance = np.exp(token[40::41])
    assert chance.sum() == pytest.approx(1, rel=1e-4)
    assert np.exp(begin[40::41]) == pytest.approx(chance[begins].sum(), rel=1e-4)
    rare = np.argsort(counts)[:5]  # all of them share an output
    model.fit_all(rare, np.zeros(5, int), Adam(model.weights), rng)
    assert np.isfinite(model.scores(rare, np.zeros(5, int))[0]).all()


def test_model_beats_word_counts_on_held_out_texts(spark, merges):
    rng = random.Random(8)
    known = words(rng, 300)
    rows = []
    for i in range(700):
        topic = rng.sample(known, 12)  # a text keeps to few words
        rows.append((i, " ".join(rng.choices(topic, k=80))))
    scores = text_scores(frame(spark, rows + rows[:20]), F.col("doc_id") % 7 != 2, merges).collect()
    held_out = [r for r in scores if r["doc_id"] % 7 == 2]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 0.2 * sum(r["n_tokens"] for r in held_out)
    by_doc = {}
    for r in scores:  # repeated rows get the same score
        assert by_doc.setdefault(r["doc_id"], r["score"]) == pytest.approx(r["score"], rel=1e-4)


def test_model_learns_from_texts_outside_the_first_fit(spark, merges, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE_TEXTS", 0)
    rng = random.Random(10)
    cycle = words(rng, 40) * 2
    rows = []
    for i in range(2100):
        at = rng.randrange(40)
        rows.append((i, " ".join(cycle[at : at + 30])))
    ordered = [(i, t) for i, t in rows if i % 7 == 2]
    mixed = [(10_000 + i, " ".join(rng.sample(t.split(), 30))) for i, t in ordered]
    scores = text_scores(frame(spark, rows + mixed), (F.col("doc_id") < 10_000) & (F.col("doc_id") % 7 != 2), merges)
    score = {r["doc_id"]: r["score"] for r in scores.collect()}
    assert sum(score[i] for i, _ in ordered) > 0.9 * sum(score[i] for i, _ in mixed)
