"""Groups of documents whose sets of word shingles are nearly equal, found exactly.

Two sets with a Jaccard similarity of at least the threshold share a token among the first
few of each, whatever order all tokens are put in. Candidates must do so under every
one of several orders, which all begin with rare tokens but break ties differently.

Documents with equal sets are linked by a digest, and one of them stands for all. Groups of
near copies would still make every pair of them a candidate. So each document is
first compared with one document for each of its first tokens only, the one that has
that token first; most near copies are then known to belong together. Only pairs of documents still
apart are looked at in full. Whole sets are fetched last, for pairs that pass every order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.arrays import LOWER, mixed, packed, range_hashes, text_slices, unpacked, word_bounds, word_hashes
from cardwatch.llm.components import components
from cardwatch.llm.tables import documents, stored
from cardwatch.operators.lookup import broadcast_if_small

# The load of a token is how often tokens with its upper hash bits occur; one byte for each value is sent to all tasks.
LOAD_BITS = 22
LOAD_PART = 1 << 16
ORDERS = 3
# Text that a task turns into shingles at a time; its arrays take about forty times as much memory.
SLICE_BYTES = 2_000_000
# Up to so many document ids are sent to all tasks, to pick texts without a shuffle; more are joined by one.
BROADCAST_IDS = 4_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row offset, rows and distinct shingles (ascending within a row) of slices of texts.

    A text of fewer than `size` words has one shingle, all of them; one without words has none.
    """
    for first, last, data, offsets in text_slices(column, SLICE_BYTES):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        begin = np.searchsorted(rows, np.arange(last - first))
        count = np.bincount(rows, minlength=last - first)
        at = np.arange(max(0, len(words) - size + 1))
        at = at[rows[at] == rows[at + size - 1]]
        short = np.flatnonzero((count > 0) & (count < size))
        row = np.concatenate([rows[at], short])
        shingle = range_hashes(words, np.concatenate([at, begin[short]]), np.concatenate([at + size, begin[short] + count[short]]))
        order = np.lexsort((shingle, row))
        row, shingle = row[order], shingle[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
        yield first, row[new], shingle[new]


def token_loads(docs: DataFrame, size: int) -> np.ndarray:
    """For each value of a token's upper bits the logarithm of how many tokens of all documents have it."""

    groups = math.isqrt(docs.rdd.getNumPartitions()) + 1
    n_parts = (1 << LOAD_BITS) // LOAD_PART

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << LOAD_BITS, np.uint32)
        for batch in batches:
            for _, _, token in shingle_sets(batch["text"], size):
                np.add.at(total, (token >> np.uint64(64 - LOAD_BITS)).astype(np.int64), 1)
        if total.any():
            # a task's table goes to one of several groups for each part, whose sums are added up after that
            shard = np.arange(n_parts) * groups + TaskContext.get().partitionId() % groups
            yield packed([(np.repeat(shard, LOAD_PART), {"loads": total})])

    def add(part: pa.Table) -> np.ndarray:
        total = np.zeros(LOAD_PART, np.uint64)
        for chunk in part["loads"].chunks:
            for loads in chunk:
                total += np.frombuffer(loads.as_buffer(), np.uint32)
        return np.minimum(total, np.iinfo(np.uint32).max)

    def add_tasks(part: pa.Table) -> pa.Table:
        shard = part["shard"][0].as_py() // groups
        return pa.table({"shard": pa.array([shard], pa.int32()), "loads": pa.array([add(part).astype(np.uint32).tobytes()], pa.binary())})

    def add_groups(part: pa.Table) -> pa.Table:
        return pa.table({"shard": part["shard"][:1], "loads": pa.array([np.round(4 * np.log2(add(part) + 1.0)).astype(np.uint8).tobytes()], pa.binary())})

    schema = "shard int, loads binary"
    sums = docs.select("text").mapInArrow(count, schema).groupBy("shard").applyInArrow(add_tasks, schema)
    parts = sums.groupBy("shard").applyInArrow(add_groups, schema).collect()
    loads = np.zeros(1 << LOAD_BITS, np.uint8)
    for part in parts:
        loads[part["shard"] * LOAD_PART : (part["shard"] + 1) * LOAD_PART] = np.frombuffer(part["loads"], np.uint8)
    return loads


def set_digests(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and, for sets that aren't empty, a 128-bit digest of every row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums = np.zeros(len(batch), np.int64), np.zeros((2, len(batch)), np.uint64)
            for first, row, token in shingle_sets(batch["text"], size):
                if len(row):
                    found, cuts = np.unique(row, return_index=True)
                    counts[first + found] = np.diff(np.append(cuts, len(row)))
                    for k in (0, 1):
                        sums[k, first + found] = np.add.reduceat(mixed(token + np.uint64(k + 1)), cuts)
            one, other = (pa.array(x.view(np.int64), mask=counts == 0) for x in sums)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), one, other], names=["doc_id", "n_shingles", "one", "other"])

    return docs.mapInArrow(rows, "doc_id long, n_shingles long, one long, other long")


def first_tokens(row: np.ndarray, token: np.ndarray, loads: np.ndarray, order: int, percent: int) -> tuple[np.ndarray, ...]:
    """Row, token, place and set size of the tokens that two similar sets can't both do without, in the given order."""
    load = loads[(token >> np.uint64(64 - LOAD_BITS)).astype(np.int64)].astype(np.uint64)
    key = (load << np.uint64(56)) | (mixed(token + np.uint64(order)) >> np.uint64(8))
    sorted_ = np.lexsort((key, row))
    row, token = row[sorted_], token[sorted_]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    size = np.bincount(row)[row] if len(row) else row
    keep = (size - place) * 100 >= percent * size
    return row[keep], token[keep], place[keep], size[keep]


def jaccard_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Documents link when their sets of lower-cased `size`-word shingles have a Jaccard
    similarity of at least `percent` / 100; component_id is the smallest doc_id reachable
    over links. Texts without words, null ones included, link with nothing. Rows
    with equal doc_id form one component, rows with a null doc_id have a null one. Other columns are ignored.
    """
    every = docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = stored(set_digests(docs, size), "jaccard_join/digests")
    same = ["n_shingles", "one", "other"]
    named = digests.where("doc_id is not null and one is not null")
    heads = named.groupBy(*same).agg(F.min("doc_id").alias("a"), F.count("*").alias("uses")).where("uses > 1").drop("uses")
    copies = stored(named.join(heads, same).where("doc_id <> a").select("a", F.col("doc_id").alias("b"), *same).distinct(), "jaccard_join/copies")
    # a doc_id that has another text as well still takes part
    others = named.join(copies.select(F.col("b").alias("doc_id"), *same), ["doc_id", *same], "left_anti").select("doc_id")
    dropped = stored(copies.select(F.col("b").alias("doc_id")).distinct().join(others, "doc_id", "left_anti"), "jaccard_join/dropped")
    docs = docs.join(broadcast_if_small(dropped, BROADCAST_IDS), "doc_id", "left_anti")
    copies = copies.select("a", "b")
    loads = docs.sparkSession.sparkContext.broadcast(token_loads(every, size))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """First tokens under the first order, and for each document one row without a token."""
        for batch in batches:
            ids = batch["doc_id"]
            for first, row, token in shingle_sets(batch["text"], size):
                row, token, place, n = first_tokens(row, token, loads.value, 0, percent)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(first + row)), pa.array(token.view(np.int64)), pa.array(place.astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["doc_id", "token", "place", "n"],
                )

    def by_row(row: np.ndarray, values: np.ndarray, rows: int) -> list[np.ndarray]:
        return np.split(values, np.searchsorted(row, np.arange(1, rows)))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size of each set and its first tokens under every order, one after the other."""
        for batch in batches:
            packed_rows = [np.zeros(1, np.uint64)] * len(batch)
            for first, row, token in shingle_sets(batch["text"], size):
                rows = int(row[-1]) + 1 if len(row) else 0
                parts = [by_row(np.arange(rows), np.bincount(row).astype(np.uint64), rows)] if rows else []
                for order in range(ORDERS if rows else 0):
                    at, found, _, _ = first_tokens(row, token, loads.value, order, percent)
                    parts.append(by_row(at, found, rows))
                packed_rows[first : first + rows] = map(np.concatenate, zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x.tobytes() for x in packed_rows], pa.binary())], names=["doc_id", "firsts"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [b""] * len(batch)
            for first, row, token in shingle_sets(batch["text"], size):
                rows = int(row[-1]) + 1 if len(row) else 0
                tokens[first : first + rows] = [x.tobytes() for x in by_row(row, token, rows)[:rows]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(tokens, pa.binary())], names=["doc_id", "tokens"])

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that share enough first tokens under every order.

        The first tokens of one set, the one whose last of them comes first in the order, can only be among the
        first tokens of the other. So the sets share no more than these have in common and the rest of one set.
        """
        for batch in batches:
            keep = []
            for values in zip(batch["firsts"], batch["other_firsts"], strict=True):
                (n, *x), (m, *y) = ((int(v[0]), *v[1:].reshape(ORDERS, -1)) for v in (np.frombuffer(v.as_buffer(), np.uint64) for v in values))
                keep.append(n > 0 and m > 0 and all(
                    len(c := np.intersect1d(p, q, assume_unique=True)) and (100 + percent) * (len(c) + max(n - len(p), m - len(q))) >= percent * (n + m)
                    for p, q in zip(x, y, strict=True)
                ))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for values in zip(batch["tokens"], batch["other_tokens"], strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in values)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def passing(pairs: DataFrame, column: str, make: Callable, test: Callable) -> DataFrame:
        """The pairs that pass `test` on what `make` derives from both texts; no other texts are read."""
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "jaccard_join/ids")
        texts = docs.join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id")
        known = stored(texts.mapInArrow(make, f"doc_id long, {column} binary"), f"jaccard_join/{column}")
        one, other = known.toDF("a", column), known.toDF("b", f"other_{column}")
        return stored(pairs.join(one, "a").join(other, "b").mapInArrow(test, "a long, b long").distinct(), "jaccard_join/passed")

    def verified(pairs: DataFrame) -> DataFrame:
        """The similar ones among `pairs`. Whole sets are made for those only that every order lets pass."""
        return passing(passing(pairs, "firsts", prefixes, agree), "tokens", sets, similar)

    def can_match(n: str, place: str, m: str, other_place: str) -> str:
        """Sizes are close enough, and enough tokens are left from the shared one on."""
        needed = f"{percent} * ({n} + {m})"
        return f"(100 + {percent}) * least({n} - {place}, {m} - {other_place}) >= {needed} and 100 * least({n}, {m}) >= {percent} * greatest({n}, {m})"

    found = docs.where("doc_id is not null").mapInArrow(postings, "doc_id long, token long, place int, n int")
    first = found.groupBy("token").agg(F.min(F.struct("place", "doc_id", "n")).alias("head"), F.count("*").alias("uses")).where("uses > 1")
    shared = stored(found.join(first, "token"), "jaccard_join/shared")
    stars = shared.where("doc_id <> head.doc_id and " + can_match("n", "place", "head.n", "head.place"))
    stars = stored(stars.select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), "jaccard_join/stars")
    links = verified(stars)

    known = components(links)
    placed = shared.select("token", "doc_id", "place", "n").join(known.toDF("doc_id", "part"), "doc_id", "left")
    placed = placed.withColumn("part", F.coalesce("part", "doc_id"))
    mixed_tokens = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("token")
    placed = stored(placed.join(mixed_tokens, "token"), "jaccard_join/apart")
    rest = (
        placed.alias("x").join(placed.alias("y"), F.expr("x.token = y.token and x.part < y.part and " + can_match("x.n", "x.place", "y.n", "y.place")))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
        .join(stars, ["a", "b"], "left_anti").join(stars.toDF("b", "a"), ["a", "b"], "left_anti")
    )
    links = links.unionByName(verified(stored(rest, "jaccard_join/rest"))).unionByName(copies)
    parts = components(links).toDF("doc_id", "component_id")
    return digests.join(parts, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(documents(spark, folder), percent=90, size=3)
