"""Toxicity scores from a factorization machine over hashed terms.

A term is a lower-cased word or the beginning of one. Besides a weight, each term has
a short vector; the product of two terms' vectors is the weight of the pair, so
that terms which are harmless alone can count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardwatch.llm.arrays import LOWER, range_hashes, text_slices, word_bounds
from cardwatch.llm.tables import documents
from cardwatch.sources.tables import read_table

HASH_BITS = 20
# Lengths in bytes of the word beginnings that are terms of their own; 0 is the whole word.
BEGINNINGS = (0, 4, 5)
# The model is fitted on at most so many labelled rows, taken in the order of a hash of doc_id.
TRAINING_ROWS = 20_000
# Terms that tell the labels apart best; the others are left out of the model.
MODEL_TERMS = 1_000
LEAST_DOCUMENTS = 4
FACTORS = 4
EPOCHS = 30
BATCH = 100


def document_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashed terms of a slice of texts."""
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, offsets)
    found = []
    for k, length in enumerate(BEGINNINGS):
        upto = np.minimum(ends, starts + length) if length else ends
        term = range_hashes(data, starts, upto) * np.uint64(2 * k + 1)
        found.append((term >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    return np.tile(rows, len(BEGINNINGS)), np.concatenate(found)


@dataclass
class FactorizationMachine:
    """`term` gives each hashed term its column in the model, or -1."""

    term: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of the label 1 for each of `n_rows` texts; a text without known terms gets the bias alone."""
        column = self.term[terms]
        pairs = np.unique(rows[column >= 0] * len(self.weights) + column[column >= 0])
        row, column = np.divmod(pairs, len(self.weights))
        total = self.bias + np.bincount(row, self.weights[column], n_rows)
        for v in self.vectors.T:
            total += (np.bincount(row, v[column], n_rows) ** 2 - np.bincount(row, v[column] ** 2, n_rows)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def best_terms(found: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """The terms whose share of documents differs most between the labels, by their chi-squared statistic."""
    in_all, in_one = np.zeros((2, 1 << HASH_BITS), np.int64)
    for terms, one in zip(found, label == 1, strict=True):
        in_all[terms] += 1
        in_one[terms] += one
    share = label.mean()
    expected = in_all * share
    chi = (in_one - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9)
    chi[in_all < LEAST_DOCUMENTS] = 0
    best = np.argsort(-chi, kind="stable")[:MODEL_TERMS]
    return best[chi[best] > 0]


def fit(found: list[np.ndarray], label: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit by Adam on the logistic loss; `found` holds the distinct terms of each document."""
    column = np.full(1 << HASH_BITS, -1, np.int32)
    prior = float(np.clip(label.mean() if len(label) else 0, 1e-4, 1 - 1e-4))
    best = best_terms(found, label) if 0 < label.sum() < len(label) else np.zeros(0, np.int64)
    column[best] = np.arange(len(best))
    n = max(1, len(best))
    x = np.zeros((len(label), n), np.float32)
    for row, terms in zip(x, found, strict=True):
        at = column[terms]
        row[at[at >= 0]] = 1
    rng = np.random.default_rng(seed)
    params = [np.array([np.log(prior / (1 - prior))]), np.zeros(n), rng.normal(0, 0.05, (n, FACTORS))]
    decay = [0, 1e-4, 1e-3]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(EPOCHS if len(best) else 0):
        for chosen in np.array_split(rng.permutation(len(label)), max(1, len(label) // BATCH)):
            part, step = x[chosen], step + 1
            bias, w, v = params
            inner = part @ v.astype(np.float32)
            total = bias[0] + part @ w + ((inner**2).sum(1) - part @ (v**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - label[chosen]) / len(chosen)
            slope = error @ part
            for i, g in enumerate([np.array([error.sum()]), slope, part.T @ (error[:, None] * inner) - slope[:, None] * v]):
                g = g + decay[i] * params[i]
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g**2
                params[i] = params[i] - 0.02 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(column, float(params[0][0]), params[1], params[2])


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on the texts of `docs` that `labels` (doc_id, toxic) marks 0 or 1.

    Of contradicting labels of one document the higher counts. Without labels of
    both kinds the model knows only how frequent the label is.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # ids alone are sorted; the sample is small enough to be sent to the texts
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for first, last, data, offsets in text_slices(batch["text"]):
                rows, terms = document_terms(data, offsets)
                pairs = np.unique((rows << HASH_BITS) + terms)
                cuts = np.searchsorted(pairs, np.arange(last - first + 1) << HASH_BITS)
                lists += [(pairs[a:b] & ((1 << HASH_BITS) - 1)).astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["toxic"], pa.array(lists, pa.binary())], names=["doc_id", "toxic", "terms"])

    fitted = sample.select("doc_id", "text", "toxic").mapInArrow(terms_of, "doc_id long, toxic int, terms binary").toArrow()
    order = pc.sort_indices(fitted, [("doc_id", "ascending"), ("terms", "ascending")]).to_numpy()  # tasks end in any order
    lists = [np.frombuffer(x.as_buffer(), np.int32) for x in fitted["terms"]]
    return fit([lists[i] for i in order], fitted["toxic"].to_numpy().astype(np.float64)[order])


def with_toxicity(docs: DataFrame, model: FactorizationMachine, name: str = "toxicity") -> DataFrame:
    """`docs` with the model's probability of being toxic in column `name`, replacing a column of that name.

    Null and empty texts get the model's base rate.
    """
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(*document_terms(data, offsets), b - a) for a, b, data, offsets in text_slices(batch["text"])]
            scores = pa.array(np.concatenate([*parts, np.zeros(0)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def held_out(folds: int = 5) -> Column:
    """Whether a document is kept from the training by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = train(docs.where(~held_out()), read_table(spark, folder, "labels"))
    return with_toxicity(docs, model, "score").select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
