"""Every pipeline stage on small tables made up for the tests: null and repeated ids, empty tables, extra columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import frame, words

rng = random.Random(21)
TEXTS = [" ".join(words(rng, 80)) for _ in range(8)]
ITEM = " ".join(words(rng, 30))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    # made-up insults, for labels only
    docs = [(i, " ".join(words(rng, 20)) + (" vile" if i % 3 == 0 else "")) for i in range(600)]
    frame(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 3 == 0) for i, _ in docs], "doc_id long, toxic boolean").selectExpr("doc_id", "int(toxic) toxic").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def kept(spark, stage, rows, folder):
    docs = frame(spark, rows)
    out = stage(spark, docs, folder)
    assert sorted(out.columns) == sorted(docs.columns)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=repr)


def test_copies_go_and_different_texts_stay(spark, folder):
    a, b, c, d, *_ = TEXTS
    rows = [(1, a), (2, a.replace(" ", "\n")), (3, b), (3, c), (None, d), (None, None), (4, ""), (5, b), (6, a), (None, a), (3, b)]
    assert kept(spark, pipeline.drop_copies, rows, folder) == sorted([(1, a), (3, b), (3, c), (None, d), (4, "")], key=repr)


def test_near_copies_go_and_ids_that_name_no_single_row_stay(spark, folder):
    a, b, c, d, e, *_ = TEXTS
    rows = [(1, a), (2, a + " more"), (3, b), (3, c), (4, c + " more"), (None, d), (None, d + " more"), (5, None), (6, ""), (7, e)]
    assert kept(spark, pipeline.drop_near_copies, rows, folder) == sorted((r for r in rows if r[0] not in (2, 4)), key=repr)


def test_each_row_is_searched_for_test_items_by_its_own_text(spark, folder):
    a, b, c, *_ = TEXTS
    rows = [(1, a), (1, f"{a} {ITEM.upper()} {b}"), (None, b), (None, f"{ITEM} {c}"), (2, None), (3, "")]
    assert kept(spark, pipeline.drop_leaks, rows, folder) == sorted([(1, a), (None, b), (2, None), (3, "")], key=repr)


def test_toxic_texts_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(None, TEXTS[0]), (None, TEXTS[0] + " vile"), (900, None)]
    out = kept(spark, pipeline.drop_toxic, rows, folder)
    assert out == sorted((r for r in rows if "vile" not in (r[1] or "")), key=repr)


def test_the_whole_pipeline(spark, folder):
    out = pipeline.run(spark, folder)
    texts = {r["doc_id"]: r["text"] for r in out.collect()}
    assert set(texts) == {i for i in range(600) if i % 3} and "piece_ids" in out.columns
