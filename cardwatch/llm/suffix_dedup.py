"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays.

Every string of `LENGTH` bytes is named by the smallest hash among its shorter strings,
its anchor. Neighbouring strings mostly share theirs and form a stretch; equal
strings have equal anchors wherever they lie. A first pass finds the anchors that
occur more than once, so that only the stretches around these are compared. Those of
one anchor meet in one shard. There, strings of a stretch that occurs again as a whole
are repeated. Differing stretches are cut down to where they may repeat, and one copy of
each piece that still differs goes into a text whose suffix array puts equal strings side
by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.arrays import packed, range_hashes, text_slices, unpacked
from cardwatch.llm.substring_dedup import smallest_ahead
from cardwatch.llm.suffix_array import suffix_array
from cardwatch.llm.tables import documents, shards_for, text_bytes

LENGTH = 200
ANCHOR = 50
BYTES_PER_SHARD = 8_000_000


def gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All `data[start:start + size]` in a row."""
    ends = np.cumsum(size)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of every stretch of a slice of texts: anchor, row, first string, number of strings and whether it has its anchor twice.

    Only a stretch with its anchor twice can hold equal strings itself.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3, np.zeros(0, bool)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hashes(data, at, at + ANCHOR)
    # upper half of the hash and place in one number, so that the first of equal ones is found
    smallest = smallest_ahead((hashes >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), LENGTH - ANCHOR + 1)
    place = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    anchor = hashes[place]
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = rows[: len(anchor)] == rows[LENGTH - 1 :]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (rows[1 : len(anchor)] != rows[: len(anchor) - 1])
    first = np.flatnonzero(new)
    stops = np.flatnonzero(np.r_[new | ~inside, True])
    size = stops[np.searchsorted(stops, first, "right")] - first
    return anchor[first], rows[first], first - offsets[rows[first]], size, place[first] != place[first + size - 1]


def anchors_of(n_shards: int):
    """Arrow batches of (key, text) to packed anchors. Of anchors that repeat within a batch one goes on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch["key"].to_numpy(), []
            for first, _, data, offsets in text_slices(batch["text"]):
                anchor, row, start, _, twice = stretches(data, offsets)
                found.append((anchor, keys[first + row], start.astype(np.int32), twice))
            anchor, key, start, twice = map(np.concatenate, zip(*found, strict=True))
            shard = (anchor % np.uint64(n_shards)).astype(np.int32)
            _, first, count = np.unique(anchor, return_index=True, return_counts=True)
            again = np.ones(len(anchor), bool)
            again[first[count == 1]] = twice[first[count == 1]]
            yield packed([
                (shard[first], {"anchor": anchor[first], "key": key[first], "start": start[first]}),
                (shard[again], {"known_key": key[again], "known_start": start[again]}),
            ])

    return rows


ANCHORS = "shard int, anchor binary, key binary, start binary, known_key binary, known_start binary"


def repeated_anchors(shard: pa.Table) -> pa.Table:
    """Key and first string of the stretches whose anchor also belongs to another."""
    anchor = unpacked(shard, "anchor", np.uint64)
    _, group, count = np.unique(anchor, return_inverse=True, return_counts=True)
    again = count[group] > 1
    key, start = unpacked(shard, "key", np.int64)[again], unpacked(shard, "start", np.int32)[again]
    return pa.table({
        "key": np.concatenate([key, unpacked(shard, "known_key", np.int64)]),
        "start": np.concatenate([start, unpacked(shard, "known_start", np.int32)]),
    })


def texts_of(n_shards: int):
    """Arrow batches of (key, text, starts) to packed stretches. Of equal ones within a batch one goes on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch["key"].to_numpy(), []
            lists = batch["starts"]
            owner = np.repeat(np.arange(len(keys)), lists.value_lengths().to_numpy())
            wanted = (owner << 32) | lists.flatten().to_numpy()
            for first, _, data, offsets in text_slices(batch["text"]):
                anchor, row, start, size, twice = stretches(data, offsets)
                keep = np.isin(((row + first) << 32) | start, wanted)
                anchor, row, start, size, twice = anchor[keep], row[keep], start[keep], size[keep], twice[keep]
                place, length = offsets[row] + start, size + LENGTH - 1
                found.append((anchor, keys[first + row], start, size, twice, range_hashes(data, place, place + length), gathered(data, place, length)))
            anchor, key, start, size, twice, content, text = map(np.concatenate, zip(*found, strict=True))
            shard = (anchor % np.uint64(n_shards)).astype(np.int32)
            _, first, count = np.unique(content, return_index=True, return_counts=True)
            first, count = first[order := np.argsort(first)], count[order]
            again = np.ones(len(anchor), bool)
            again[first[count == 1]] = False
            length = size + LENGTH - 1
            sent = gathered(text, (np.cumsum(length) - length)[first], length[first])
            yield packed([
                (shard[first], {"anchor": anchor[first], "content": content[first], "key": key[first], "start": start[first].astype(np.int32), "size": size[first].astype(np.int32), "twice": twice[first]}),
                (np.repeat(shard[first], length[first]), {"text": sent}),
                (shard[again], {"known_key": key[again], "known_span": (start[again] << 32) | length[again]}),
            ])

    return rows


TEXTS = "shard int, anchor binary, content binary, key binary, start binary, size binary, twice binary, text binary, known_key binary, known_span binary"


def repeated_strings(text: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which strings of `LENGTH` bytes occur again; `text` holds stretches of `size` strings each."""
    length = size + LENGTH - 1
    ends = np.cumsum(length)
    joined = np.zeros(len(text) + len(size), np.int64)  # a zero ends each stretch
    at = np.arange(len(text)) + np.repeat(np.arange(len(size)), length)
    joined[at] = text.astype(np.int64) + 1
    order = suffix_array(joined)
    begins = np.zeros(len(joined), bool)
    begins[gathered(np.arange(len(joined)), ends - length + np.arange(len(size)), size)] = True
    order = order[begins[order]]
    hashes = range_hashes(joined, order, order + LENGTH)
    same = hashes[1:] == hashes[:-1]
    found = np.zeros(len(joined), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found[begins]


def runs_in(again: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretch, first string in it and number of strings of each run of strings that are `again`, in stretches of `size` strings."""
    owner = np.repeat(np.arange(len(size)), size)
    new = np.r_[True, owner[1:] != owner[:-1]][: len(owner)]
    begin = np.flatnonzero(again & (new | ~np.r_[False, again[:-1]][: len(again)]))
    stops = np.flatnonzero(np.r_[~again | new, True])
    run = stops[np.searchsorted(stops, begin, "right")] - begin
    return owner[begin], begin - (np.cumsum(size) - size)[owner[begin]], run


def kinds_of(anchor: np.ndarray, content: np.ndarray, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches occur again as a whole, and one copy of each that may share strings with a differing one or with itself."""
    _, first, group, count = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    _, kind, kinds = np.unique(anchor[first], return_inverse=True, return_counts=True)
    first = first[(kinds[kind] > 1) | twice[first]]
    return count[group] > 1, first[np.argsort(anchor[first], kind="stable")]


def compare_stretches(shard: pa.Table) -> pa.Table:
    """Key and span (first byte * 2**32 + bytes) of repeated strings of one shard.

    Differing stretches are first cut down to the runs of strings whose hash occurs again. These runs
    are often equal as a whole, so that little text is left for the suffix array.
    """
    anchor, content, text = unpacked(shard, "anchor", np.uint64), unpacked(shard, "content", np.uint64), unpacked(shard, "text", np.uint8)
    key, start, size = unpacked(shard, "key", np.int64), unpacked(shard, "start", np.int32).astype(np.int64), unpacked(shard, "size", np.int32).astype(np.int64)
    twice = unpacked(shard, "twice", np.bool_)
    keys, spans = [unpacked(shard, "known_key", np.int64)], [unpacked(shard, "known_span", np.int64)]

    def found(stretch: np.ndarray, begin: np.ndarray, run: np.ndarray) -> None:
        keys.append(key[stretch])
        spans.append(((start[stretch] + begin) << 32) | (run + LENGTH - 1))

    whole, first = kinds_of(anchor, content, twice)
    found(np.flatnonzero(whole), np.zeros(whole.sum(), np.int64), size[whole])
    length = size + LENGTH - 1
    place = np.cumsum(length) - length
    strings = gathered(np.arange(len(text)), place[first], size[first])
    _, group, count = np.unique(range_hashes(text, strings, strings + LENGTH), return_inverse=True, return_counts=True)
    stretch, begin, run = runs_in(count[group] > 1, size[first])
    stretch = first[stretch]
    at, length = place[stretch] + begin, run + LENGTH - 1
    whole, first = kinds_of(anchor[stretch], range_hashes(text, at, at + length), twice[stretch])
    found(stretch[whole], begin[whole], run[whole])
    if len(first):
        part, inner, again = runs_in(repeated_strings(gathered(text, at[first], length[first]), run[first]), run[first])
        found(stretch[first[part]], begin[first[part]] + inner, again)
    return pa.table({"key": np.concatenate(keys), "span": np.concatenate(spans)})


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            removed = np.zeros(len(data), bool)
            if spans.is_valid:
                change = np.zeros(len(data) + 1, np.int64)
                start, size = np.divmod(spans.values.to_numpy(), 1 << 32)
                np.add.at(change, start, 1)
                np.add.at(change, start + size, -1)
                removed = np.cumsum(change[:-1]) > 0
            n_spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            out.append((len(data), int(removed.sum()), n_spans, data[~removed].tobytes()))
        columns = list(zip(*out, strict=True)) or [()] * 4
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the bytes left.

    A byte of the UTF-8 text goes when it lies in a string of `LENGTH` bytes that also
    starts anywhere else in `docs`, the same text included; every copy goes. What is left
    need not be valid UTF-8. A null text counts as empty. Repeated rows count as further
    places. Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    n_shards = shards_for(text_bytes(docs), BYTES_PER_SHARD)
    anchors = (
        keyed.select("key", "text").mapInArrow(anchors_of(n_shards), ANCHORS)
        .groupBy("shard").applyInArrow(repeated_anchors, "key long, start int")
        .groupBy("key").agg(F.collect_list("start").alias("starts"))
    )
    spans = (
        keyed.join(anchors.hint("shuffle_hash"), "key").select("key", "text", "starts")
        .mapInArrow(texts_of(n_shards), TEXTS)
        .groupBy("shard").applyInArrow(compare_stretches, "key long, span long")
        .groupBy("key").agg(F.collect_list("span").alias("spans"))
    )
    return (
        keyed.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "spans")
        .mapInArrow(without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat elsewhere, and a digest of what is left of it."""
    return remove_repeated_strings(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
