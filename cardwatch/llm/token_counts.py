"""Counting the byte-pair tokens of texts without building the tokens.

A batch's new words are held as one ragged array of symbols. In each pass every
word merges its pair of lowest rank, all words at once, until no word has a pair
left that merges; what remains is counted.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.tables import documents

# How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN_LIMIT = 512
# Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerges:
    """The merge rules of a byte-level vocabulary as sorted arrays."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], special: list[str]):
        self.special = special
        self.size = max(ids.values()) + 1
        self.of_byte = np.zeros(256, np.int64)
        symbols = byte_symbols()
        self.spaced = np.zeros(self.size, bool)  # pieces that begin with a space
        self.spaced[[i for piece, i in ids.items() if symbols.get(piece[0]) == 32]] = True
        for symbol, byte in symbols.items():
            self.of_byte[byte] = ids[symbol]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)

    @classmethod
    def from_json(cls, path: str) -> PairMerges:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        return cls(spec["model"]["vocab"], merges, [t["content"] for t in spec["added_tokens"]])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_RANK)

    def counts(self, words: list[str]) -> np.ndarray:
        """Symbols left of each (non-empty) word after all merges."""
        raw = [w.encode() for w in words]
        return self.merged(np.frombuffer(b"".join(raw), np.uint8), np.fromiter(map(len, raw), np.int64, len(raw)))[1]

    def merged(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of all words after all merges, and how many each has; `data` holds non-empty words of `lengths` bytes."""
        left_over = lengths.copy()
        word = np.repeat(np.arange(len(lengths)), lengths)
        symbols = self.of_byte[data]
        done = [(word[:0], symbols[:0])]
        ranks = np.full(len(symbols), NO_RANK, np.int32)  # of each symbol with the next
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.append(first, len(word)))
            left_over[word[first]] = sizes
            lowest = np.minimum.reduceat(ranks, first)
            going = np.repeat(lowest != NO_RANK, sizes)
            done.append((word[~going], symbols[~going]))
            lowest = np.repeat(lowest, sizes)[going]
            symbols, word, ranks = symbols[going], word[going], ranks[going]
            if not len(symbols):
                break
            chosen = ranks == lowest
            # of overlapping equal pairs, as in "aaa", every second one merges, from the left
            steps = np.arange(len(chosen))
            since = steps - np.maximum.accumulate(np.where(chosen, -1, steps))
            chosen &= since % 2 == 1
            at = np.flatnonzero(chosen)
            symbols[at] = self.made[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            new = (np.cumsum(stays) - 1)[at]
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            for i in (new, new[new > 0] - 1):
                i = i[i + 1 < len(word)]
                same = word[i] == word[i + 1]
                ranks[i[same]] = self.rank(symbols[i[same]], symbols[i[same] + 1])
                ranks[i[~same]] = NO_RANK
            ranks[-1] = NO_RANK
        word, symbols = map(np.concatenate, zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], left_over


def counter(merges: PairMerges) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts and remembers the words that it has seen."""
    words = regex.compile(WORDS)
    special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        totals, found = [], []
        for text in texts:
            parts = special.split(text) if special else [text]
            totals.append(len(parts) - 1)
            found.append([w for part in parts for w in words.findall(part)])
        if new := list(set().union(*found) - known.keys()):
            known.update(zip(new, merges.counts(new).tolist(), strict=True))
        return [n + sum(map(known.__getitem__, x)) for n, x in zip(totals, found, strict=True)]

    return count


def count_tokens(docs: DataFrame, merges: PairMerges, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of every row.

    A null text counts as empty and has no tokens. Special strings inside a text
    are one token each. Repeated rows are counted again; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(merges)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            # a few hundred texts at a time, so that the lists of words stay small
            tokens = [n for i in range(0, len(texts), 500) for n in count(texts[i : i + 500])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(rows, schema)


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, to plan training runs and find texts over the context length."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, folder), PairMerges.from_json(path))
