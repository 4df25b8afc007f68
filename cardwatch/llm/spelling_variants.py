"""Grouping the spelling variants of frequent words: typing errors with the word that was meant.

Words lie as letter-count vectors in k-d trees, one for each length. A first tree, built from a sample,
deals words out to cells; in each cell a closer one finds the words whose counts differ
by one edit at most. Only these are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.arrays import LOWER, text_slices, word_bounds
from cardwatch.llm.count_tree import DIMENSIONS, MOST, Node, build, letter_counts
from cardwatch.llm.tables import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word's form is a near word at least this many times as frequent.
FORM_RATIO = 5
# The tree that deals out the words is built from about so many of them; all words are dealt out and searched.
SAMPLED_WORDS = 100_000
WORDS_PER_CELL = 40_000
LEAF_WORDS = 48
WORDS_AT_ONCE = 100_000
PAIRS_AT_ONCE = 50_000

_GAP = np.array([True, False])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of the letters A-Z, a-z and U+00C0 to U+00FF in UTF-8 bytes."""
    letter = np.zeros(len(data) + 1, np.uint8)
    upper = data & 0xDF
    letter[:-1] = (upper >= 65) & (upper <= 90) & (data < 128)
    latin = np.flatnonzero(data == 0xC3)  # the first of two bytes
    letter[latin] = letter[latin + 1] = 1
    return word_bounds(letter[:-1], offsets, _GAP)


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n of the letter runs of all texts, only A-Z in lower case; rare and short ones are left out."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"], 8_000_000):
                starts, ends, _ = letter_runs(data, offsets)
                follows = np.cumsum(np.append(0, data >> 6 == 2))  # bytes that don't begin a letter
                long = ends - starts - (follows[ends] - follows[starts]) >= least_letters
                starts, sizes = starts[long], (ends - starts)[long]
                cuts = np.append(0, np.cumsum(sizes))
                letters = LOWER[data[np.repeat(starts - cuts[:-1], sizes) + np.arange(cuts[-1])]]
                words = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(letters))
                found = pc.value_counts(words)
                yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    return docs.select("text").mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letters(words: list[str], length: int) -> np.ndarray:
    """One row of bytes for each word; every letter has a code point below 256."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of `a` is one replaced letter away from that of `b`, or one letter shorter and otherwise the same."""
    n = a.shape[1]
    if n == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    head = np.cumprod(a == b[:, :n], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    tail = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    return head + tail >= n


def near_pairs(asked: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs one edit apart; `asked` words are as long as `words` or a letter shorter."""
    radius = 2 if asked.shape[1] == words.shape[1] else 1
    points, found = letter_counts(words), []
    tree = build(points, LEAF_WORDS)
    for begin in range(0, len(asked), WORDS_AT_ONCE):
        queries = letter_counts(asked[begin : begin + WORDS_AT_ONCE])
        for leaf, rows in tree.within(queries, np.arange(len(queries)), radius):
            counts = np.ascontiguousarray(points[leaf.rows].T)
            used = np.flatnonzero(counts.any(axis=1)).tolist()
            for some in np.array_split(rows, len(rows) * len(leaf.rows) // PAIRS_AT_ONCE + 1):
                theirs = np.ascontiguousarray(queries[some].T)
                # letters that no word of the leaf has count in full
                away = np.repeat(np.delete(theirs, used, axis=0).sum(axis=0, dtype=np.int16)[:, None], len(leaf.rows), axis=1)
                for letter in used:
                    away += np.abs(theirs[letter][:, None] - counts[letter])
                i, j = np.nonzero(away <= radius)
                i, j = some[i] + begin, leaf.rows[j]
                near = one_edit_apart(asked[i], words[j])
                found.append((i[near], j[near]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _best(words: pa.Table, others: pa.Table, i: np.ndarray, j: np.ndarray) -> pa.Table:
    """Of each word in a pair (i, j): how many others it is near to, and the most frequent of them."""
    order = pc.sort_indices(others, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    best = np.full(len(words), len(order))
    np.minimum.at(best, i, rank[j])
    has = np.unique(i)
    form = others.take(order[best[has]])
    return pa.table({
        "word": words["word"].take(has), "near": pa.array(np.bincount(i, minlength=len(words))[has]),
        "form": form["word"], "form_n": form["n"],
    }).combine_chunks()


def search_cell(cell: pa.Table) -> pa.Table:
    """Near words within one cell: its own words against those that ask."""
    own = cell.filter(pc.invert(cell["asks"]))
    results = [_best(own, own, np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(own):
        length = len(own["word"][0].as_py())
        letters = _letters(own["word"].to_pylist(), length)
        for size in (length, length - 1):
            asking = cell.filter(pc.and_(cell["asks"], pc.equal(pc.utf8_length(cell["word"]), size)))
            if len(asking):
                i, j = near_pairs(_letters(asking["word"].to_pylist(), size), letters)
                results.append(_best(asking, own, i, j))
                if size < length:
                    results.append(_best(own, asking, j, i))
    return pa.concat_tables(results)


def _cells(words: DataFrame) -> dict[int, Node]:
    """For each length, a tree whose leaves are the cells; their numbers differ between lengths."""
    sizes = {length: n for length, n in words.groupBy(F.char_length("word")).count().collect()}
    total = sum(sizes.values())
    sample: dict[int, list[str]] = {length: [] for length in sizes}
    # an ordered limit would have every partition send so many words to the driver
    for (word,) in words.select("word").where(F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLED_WORDS).collect():
        sample[len(word)].append(word)
    share, number, trees = min(1.0, SAMPLED_WORDS / max(total, 1)), 0, {}
    everything = np.zeros(DIMENSIONS, np.int16), np.full(DIMENSIONS, MOST, np.int16)
    for length, some in sorted(sample.items()):
        points = letter_counts(_letters(some, length))
        trees[length] = build(points, max(1, WORDS_PER_CELL * share), box=everything)
        for leaf in trees[length].leaves():
            leaf.rows, leaf.number, number = None, number, number + 1
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, and the most frequent near word as form with its form_n, for the words that have near ones."""
    trees = _cells(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch["word"]).to_numpy()
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                points, every = letter_counts(_letters(batch["word"].take(at).to_pylist(), length)), np.arange(len(at))
                sent = [(leaf.number, False, rows) for leaf, rows in trees[length].home(points, every)]
                for longer, radius in ((0, 2), (1, 1)):
                    if length + longer in trees:
                        sent += [(leaf.number, True, rows) for leaf, rows in trees[length + longer].within(points, every, radius)]
                for number, asks, rows in sent:
                    part = batch.take(at[rows])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number, np.int64)), pa.array(np.full(len(rows), asks)), part["word"], part["n"]],
                        names=["cell", "asks", "word", "n"],
                    )

    dealt = words.select("word", "n").mapInArrow(deal, "cell long, asks boolean, word string, n long")
    found = dealt.groupBy("cell").applyInArrow(search_cell, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def with_roots(words: DataFrame) -> DataFrame:
    """`words` with the last word that is reached by following forms. Each round doubles the steps taken."""
    steps = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "spelling_variants/roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
        moved = stored(moved, "spelling_variants/roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for every frequent word of `text`.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, that has at least
    `LEAST_LETTERS` letters and occurs `LEAST_COUNT` times. Near words differ by one letter inserted,
    deleted or replaced; `n_near` counts them. `form` is the most frequent near word (then the
    first by code points) if it is `FORM_RATIO` times as frequent. `root` is the last word that
    is reached by following forms, or the word itself.

    Null and empty texts have no words. Texts and words of any length are read whole; repeated
    rows count again, and other columns are ignored. An empty table gives an empty result.
    """
    words = stored(word_counts(docs), "spelling_variants/words")
    is_form = F.col("form_n") >= F.col("n") * FORM_RATIO
    known = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    return with_roots(stored(known, "spelling_variants/near")).select("word", "form", "root", "n", "n_near", "form_n")
