"""Removal of long word sequences that occur more than once in a corpus.

Documents are parsed relative to the rest of the corpus in the manner of Lempel and
Ziv: each is covered from left to right by factors, stretches that also occur
elsewhere, and literals. Factors of at least `WINDOW` words are removed.

The reference is indexed in blocks. Every sequence of `WINDOW` words belongs to the
block that the smallest hash among its short word groups names, so equal
sequences meet in one block, and neighbouring ones mostly share theirs. A document is
thereby parsed against every block that can hold a factor of it. Factors are cut at
the borders of blocks; since every start of a sequence is looked up, also those that
lie over the end of another factor, no cut hides one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.arrays import packed, range_hashes, text_slices, unpacked, word_bounds, word_hashes
from cardwatch.llm.tables import documents, shards_for, text_bytes

WINDOW = 35
# Words in the groups whose smallest hash names the block of a sequence.
GROUP = 8
BYTES_PER_BLOCK = 8_000_000

BLOCKS = "shard int, sequences binary, piece_key binary, piece_start binary, piece_size binary, known_key binary, known_start binary, known_size binary"


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def sequences_of(column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, block hash, document key and first word of every sequence of `WINDOW` words."""
    found = []
    for first, _, data, offsets in text_slices(column):
        starts, ends, rows = word_bounds(data, offsets)
        if len(starts) < WINDOW:
            continue
        words = word_hashes(data, starts, ends)
        at = np.arange(len(words) - WINDOW + 1)
        groups = range_hashes(words, np.arange(len(words) - GROUP + 1), np.arange(GROUP, len(words) + 1))
        blocks = smallest_ahead(groups, WINDOW - GROUP + 1)
        at = at[rows[at] == rows[at + WINDOW - 1]]
        number = np.arange(len(words)) - np.searchsorted(rows, rows)
        found.append((range_hashes(words, at, at + WINDOW), blocks[at], keys[first + rows[at]], number[at]))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def runs(shard: np.ndarray, key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Neighbouring sequences of one document and block as pieces: key, first word, number of sequences."""
    new = np.ones(len(key), bool)
    new[1:] = (shard[1:] != shard[:-1]) | (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return shard[first], {"key": key[first], "start": start[first].astype(np.int32), "size": np.diff(np.append(first, len(key))).astype(np.int32)}


def blocks_of(n_blocks: int):
    """Arrow batches of (key, text) to packed blocks. Of sequences that repeat within a batch one goes on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, block, key, start = sequences_of(batch["text"], batch["key"].to_numpy())
            shard = (block % np.uint64(n_blocks)).astype(np.int32)
            order = np.argsort(sequence, kind="stable")
            new = np.ones(len(order), bool)
            new[1:] = sequence[order[1:]] != sequence[order[:-1]]
            single = new & np.append(new[1:], True)
            sent, again = np.zeros(len(order), bool), np.ones(len(order), bool)
            sent[order[new]], again[order[single]] = True, False
            piece_shard, pieces = runs(shard[sent], key[sent], start[sent])
            known_shard, known = runs(shard[again], key[again], start[again])
            yield packed([
                (shard[sent], {"sequences": sequence[sent]}),
                (piece_shard, {f"piece_{k}": v for k, v in pieces.items()}),
                (known_shard, {f"known_{k}": v for k, v in known.items()}),
            ])

    return rows


def parse_block(block: pa.Table) -> pa.Table:
    """Factors of the pieces of one block: document key, first word and number of words."""
    sequence = unpacked(block, "sequences", np.uint64)
    size = unpacked(block, "piece_size", np.int32)
    piece = np.repeat(np.arange(len(size)), size)
    order = np.argsort(sequence, kind="stable")
    same = sequence[order[1:]] == sequence[order[:-1]]
    source = np.full(len(order), -1)  # another place of the sequence, an earlier one if there is one
    source[order[:-1][same]] = order[1:][same]
    source[order[1:][same]] = order[:-1][same]
    # a factor goes on as long as its source does
    begins = source >= 0
    begins[1:] &= (source[:-1] < 0) | (source[1:] != source[:-1] + 1) | (piece[1:] != piece[:-1])
    first = np.flatnonzero(begins)
    stops = np.flatnonzero(np.r_[begins | (source < 0), True])
    length = stops[np.searchsorted(stops, first, "right")] - first
    within = first - (np.cumsum(size) - size)[piece[first]]
    key, start = (np.concatenate([a, b]) for a, b in (
        (unpacked(block, "piece_key", np.int64)[piece[first]], unpacked(block, "known_key", np.int64)),
        (unpacked(block, "piece_start", np.int32)[piece[first]] + within, unpacked(block, "known_start", np.int32)),
    ))
    words = np.concatenate([length, unpacked(block, "known_size", np.int32)]) + WINDOW - 1
    return pa.table({"key": key, "factor": (start.astype(np.int64) << 32) | words.astype(np.int64)})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """key and factors (first word * 2**32 + number of words) of the documents (key, text) with repeated passages."""
    n_blocks = shards_for(text_bytes(docs), BYTES_PER_BLOCK)
    return (
        docs.mapInArrow(blocks_of(n_blocks), BLOCKS)
        .groupBy("shard").applyInArrow(parse_block, "key long, factor long")
        .groupBy("key").agg(F.collect_list("factor").alias("factors"))
    )


def without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = []
        for text, factors in zip(batch["text"], batch["factors"], strict=True):
            words = (text.as_py() or "").encode().split()
            removed = 0
            if factors.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                start, size = np.divmod(factors.values.to_numpy(), 1 << 32)
                np.add.at(change, start, 1)
                np.add.at(change, start + size, -1)
                keep = np.cumsum(change[:-1]) == 0
                removed = len(words) - int(keep.sum())
                words = list(compress(words, keep.tolist()))
            kept = b" ".join(words)
            columns.append((len(words) + removed, removed, kept.decode()))
        counts, removed, kept = zip(*columns, strict=True) if columns else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, n_removed and kept_text, the words left with one space between them.

    A word goes when it lies in a sequence of `WINDOW` words that also starts anywhere
    else in `docs`, the same text included; every copy goes. Texts without words, null
    ones included, give an empty kept_text. Repeated rows count as further places.
    Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    passages = repeated_passages(keyed.select("key", "text"))
    return (
        keyed.join(passages.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "factors")
        .mapInArrow(without_passages, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left of it."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
