"""Finding copies of test items in training documents, edited and paraphrased ones too.

The rarest words of each item are its seeds, so many that every copy with a sufficient score
has several of them. Where a document has those in about the right distance, the passage and
the item are aligned by the algorithm of Smith and Waterman, which allows for changed, added
and missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.arrays import text_slices, word_bounds, word_hashes
from cardwatch.llm.suffix_dedup import gathered
from cardwatch.llm.tables import documents, free_name
from cardwatch.sources.tables import read_table

# Items of fewer words match nothing.
SHORTEST_ITEM = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Alignment score from which a passage is a copy, as a share of the item's score with itself.
LEAST_SCORE = 0.5
# A copy shares at least so many words with its item, or all of a shorter one.
LEAST_WORDS = 4
# Items compared at a time; their seeds are sent to every task.
ITEMS_PER_BLOCK = 20_000

# Bytes between words: all of ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def plain_words(column: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and rows of slices of texts, without punctuation."""
    for first, _, data, offsets in text_slices(column, max_bytes):
        starts, ends, rows = word_bounds(data, offsets, PUNCTUATION)
        yield first, word_hashes(data, starts, ends), rows


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each passage with its item, and where in the passage it ends.

    Rows are word hashes, filled up with 0 (passages) and 1 (items). All pairs advance together, one word of the items at a time.
    """
    width = passages.shape[1]
    kind = np.int16 if MATCH * items.shape[1] + width < 30_000 else np.int32
    words = np.ascontiguousarray(passages.T)  # pairs side by side, as numpy is fast along them
    steps = (-GAP * np.arange(width + 1)).astype(kind)[:, None]
    above, row, best = (np.zeros((width + 1, len(passages)), kind) for _ in range(3))
    for word in items.T:
        row[0] = 0
        np.add(above[:-1], np.where(words == word, kind(MATCH), kind(MISMATCH)), out=row[1:])
        above += kind(GAP)
        np.maximum(row, above, out=row)
        np.maximum(row, 0, out=row)
        row += steps
        np.maximum.accumulate(row, axis=0, out=above)  # gaps along the passage
        above -= steps
        np.maximum(best, above, out=best)
    end = best.argmax(axis=0)
    return best[end, np.arange(len(passages))].astype(np.int64), end


class TestItems:
    """Word hashes and seeds of a block of test items."""

    def __init__(self, ids: list[int], texts: pa.Array):
        self.ids = np.array(ids, np.int64)
        parts = [(words, rows) for _, words, rows in plain_words(texts, 1 << 40)] or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        self.words, rows = parts[0]
        self.size = np.bincount(rows, minlength=len(self.ids))
        self.first = np.cumsum(self.size) - self.size
        self.least_score = MATCH * np.maximum(LEAST_SCORE * self.size, np.minimum(self.size, LEAST_WORDS))
        # only shared words add to a score, so a copy has this many of them
        self.least_words = np.ceil(self.least_score / MATCH).astype(np.int64)
        self.least_seeds = np.minimum(self.least_words, 2 + self.size // 8)
        at = np.flatnonzero(self.size[rows] >= SHORTEST_ITEM)
        self.set_seeds(at[np.argsort(self.words[at], kind="stable")], rows)

    def set_seeds(self, at: np.ndarray, rows: np.ndarray) -> None:
        """Take the words at `at`, ascending by hash, as seeds."""
        self.item, self.place = rows[at], at - self.first[rows[at]]
        seed, self.low, self.count = np.unique(self.words[at], return_index=True, return_counts=True)
        # the last one ends the table and stands for no seed
        self.seed, self.low, self.count = np.append(seed, np.uint64(2**64 - 1)), np.append(self.low, 0), np.append(self.count, 0)

    def keep_rarest(self, uses: dict[int, int]) -> None:
        """Keep the words of each item that documents use least.

        A copy lacks at most `size - least_words` words of its item. With `least_seeds` more
        than that as seeds, it has at least `least_seeds` of them, whichever words it lacks.
        """
        rows = np.repeat(np.arange(len(self.ids)), self.size)
        at = self.first[self.item] + self.place
        count = np.array([uses.get(int(w), 0) for w in self.words[at].view(np.int64)], np.int64)
        order = np.lexsort((count, self.item))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(self.item[order], self.item[order])
        self.set_seeds(at[rank < (self.size - self.least_words + self.least_seeds)[self.item]], rows)

    def matches(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, item index, score share, first and last word of the passages that are copies of items."""
        bounds = np.searchsorted(rows, np.arange(rows.max(initial=0) + 2))
        known = np.searchsorted(self.seed[:-1], words)
        at = np.flatnonzero(self.seed[known] == words)
        known = known[at]
        at, use = np.repeat(at, self.count[known]), gathered(np.arange(len(self.item)), self.low[known], self.count[known])
        row, item = rows[at], self.item[use]
        # Where the item would begin, in steps of its size. Within a copy this moves by one size at most, as more added
        # words would cost too much, so that two neighbouring steps have all its seeds.
        step = (at - bounds[row] - self.place[use]) // self.size[item] + 1
        steps = step.max(initial=0) + 2
        cells, seeds = np.unique((row * len(self.ids) + item) * steps + step, return_counts=True)
        seeds[:-1] += np.where(cells[1:] == cells[:-1] + 1, seeds[1:], 0)
        pair, step = np.divmod(cells, steps)
        row, item = np.divmod(pair, max(1, len(self.ids)))
        enough = seeds >= self.least_seeds[item]
        row, item, step = row[enough], item[enough], step[enough]
        size, text_first = self.size[item], bounds[row]
        start = np.maximum(text_first + (step - 2) * size, text_first)
        stop = np.minimum(text_first + (step + 2) * size, bounds[row + 1])
        found = []
        for part in np.array_split(np.argsort(size, kind="stable"), max(1, len(size) // 500)) if len(size) else []:
            passages = np.zeros((len(part), (stop - start)[part].max()), np.uint64)
            items = np.ones((len(part), size[part].max()), np.uint64)
            for matrix, source, a, n in ((passages, words, start[part], (stop - start)[part]), (items, self.words, self.first[item[part]], size[part])):
                matrix[np.arange(matrix.shape[1]) < n[:, None]] = gathered(source, a, n)
            score, end = align(passages, items)
            copies = score >= self.least_score[item[part]]
            part, score, end = part[copies], score[copies], end[copies]
            last = start[part] + end - text_first[part]
            found.append((row[part], item[part], score / (MATCH * size[part]), np.maximum(0, last - size[part]), last))
        row, item, share, first, last = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 5
        order = np.lexsort((-share, item, row))
        row, item = row[order], item[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
        return row[new], item[new], share[order][new], first[order][new], last[order][new]


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, score, first_word and last_word for each document and each item (item_id, text) that it holds a copy of.

    The score is the best alignment's as a share of the item's with itself, from
    `LEAST_SCORE` to 1, and every passage with such a score is found; those of items under
    8 words need `LEAST_WORDS` words in common too. The words are counted without punctuation
    and show about where the copy lies. Items of fewer than `SHORTEST_ITEM` words and null or
    empty texts match nothing. Repeated rows give repeated results. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    result = None
    for block in item_blocks(items):
        found = leaks_of_block(docs, block)
        result = found if result is None else result.unionByName(found)
    return result


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` whose texts hold no copy of an item, as `leaked_items` finds them.

    Each row is judged by its own text, so rows with a null or repeated doc_id are too. Texts are read
    in place: no rows are shuffled. Null and empty texts stay.
    """
    lowered, clean = free_name(docs), docs
    for block in item_blocks(items):
        shared, slice_bytes = ranked(docs.select(F.lower("text").alias("text")), block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared, slice_bytes=slice_bytes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held = np.zeros(len(batch), bool)
                for first, words, rows in plain_words(batch[lowered], slice_bytes):
                    held[first + shared.value.matches(words, rows)[0]] = True
                yield batch.drop_columns([lowered]).filter(pa.array(~held))

        clean = clean.withColumn(lowered, F.lower("text")).mapInArrow(keep, docs.schema)
    return clean


def item_blocks(items: DataFrame) -> Iterator[TestItems]:
    n_blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).toArrow()
        yield TestItems(own["item_id"].to_pylist(), own["text"].combine_chunks())


def ranked(texts: DataFrame, items: TestItems) -> tuple[Broadcast[TestItems], int]:
    """The items with their seeds chosen by how often the texts use them, sent to every task, and the bytes of text to search at a time."""
    sparkContext = texts.sparkSession.sparkContext
    every = sparkContext.broadcast(items.seed)

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = every.value
        for batch in batches:
            total = np.zeros(len(known), np.int64)
            for _, words, _ in plain_words(batch["text"]):
                at = np.searchsorted(known[:-1], words)
                total += np.bincount(at[known[at] == words], minlength=len(total))
            some = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(known[some].view(np.int64)), pa.array(total[some])], names=["seed", "uses"])

    counted = texts.select("text").mapInArrow(uses, "seed long, uses long").groupBy("seed").agg(F.sum("uses").alias("uses"))
    items.keep_rarest({r["seed"]: r["uses"] for r in counted.collect()})
    return sparkContext.broadcast(items), 2_000_000_000 // max(500, len(items.ids))  # a word can be a seed of many items


def leaks_of_block(docs: DataFrame, items: TestItems) -> DataFrame:
    shared, slice_bytes = ranked(docs, items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, rows in plain_words(batch["text"], slice_bytes):
                row, item, score, begin, end = shared.value.matches(words, rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(first + row)), pa.array(shared.value.ids[item]), pa.array(score.astype(float)), pa.array(begin), pa.array(end)],
                    names=["doc_id", "item_id", "score", "first_word", "last_word"],
                )

    return docs.mapInArrow(search, "doc_id long, item_id long, score double, first_word long, last_word long")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the alignment score of each."""
    return leaked_items(documents(spark, folder), read_table(spark, folder, "benchmark"))
