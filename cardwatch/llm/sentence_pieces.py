"""Encoding and decoding with a SentencePiece vocabulary of merged pieces.

Merging pieces from the best to the worst gives, of all ways to cut a text into pieces,
the only one in which no two neighbours would have been merged differently. So a text's
encoding is the best path through the lattice of its pieces, where a step
costs nothing between neighbours that agree and is impossible between others. Paths
over parts of a text can be found apart from each other. Long stretches are cut into
chunks; for each piece that may lie over a cut, the way through the next chunk gives a
row of a transfer matrix. Multiplied in max-plus arithmetic, the matrices tell
which piece lies over each cut, and each chunk is read back on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cardwatch.llm.arrays import range_hashes
from cardwatch.llm.tables import documents
from cardwatch.llm.token_counts import REMEMBERED_WORDS

SPACE = "▁"
CHUNK = 64
STRETCHES_AT_ONCE = 20_000
NOTHING, UNKNOWN, START = -3, -2, -1  # in place of a piece: no path, a character without a piece, the beginning
IMPOSSIBLE = -np.inf


@dataclass
class Pieces:
    """Pieces in the order of merging, single characters first."""

    ids: np.ndarray  # id in the vocabulary
    length: np.ndarray
    hashes: np.ndarray  # ascending
    of_hash: np.ndarray
    left: np.ndarray  # what each was merged from; single characters from themselves
    right: np.ndarray
    pairs: np.ndarray  # left * size + right, ascending
    of_pair: np.ndarray
    bytes_: np.ndarray  # ids of the 256 byte pieces
    texts: list[bytes]  # by id

    def __post_init__(self):
        # whether any piece's hash begins so; most strings aren't pieces and need no search
        self.begun = np.zeros(1 << 20, bool)
        self.begun[self.hashes >> np.uint64(44)] = True

    @classmethod
    def from_model(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        usual = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        usual.sort(key=lambda i: (len(names[i]) > 1, -model.get_score(i), i))
        rank = {names[i]: k for k, i in enumerate(usual)}
        left, right, pairs = list(range(len(usual))), list(range(len(usual))), {}
        for name, k in rank.items():
            for cut in range(1, len(name)):
                if (a := rank.get(name[:cut])) is not None and (b := rank.get(name[cut:])) is not None:
                    pairs[a, b] = k
        for name, k in rank.items():
            parts = [rank.get(c) for c in name]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: pairs.get((parts[i], parts[i + 1]), n))
                if (parts[best], parts[best + 1]) not in pairs:
                    break
                parts[best : best + 2] = [pairs[parts[best], parts[best + 1]]]
            if len(parts) == 2:
                left[k], right[k] = parts
        codes = [np.array([ord(c) for c in names[i]], np.uint64) for i in usual]
        ends = np.cumsum([len(c) for c in codes])
        length = np.diff(np.append(0, ends))
        hashes = range_hashes(np.concatenate(codes), ends - length, ends)
        order = np.argsort(hashes)
        keys = np.array([a * len(usual) + b for a, b in pairs], np.int64)
        by_key = np.argsort(keys)
        byte = {int(names[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        texts = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
        return cls(
            np.array(usual), length, hashes[order], order, np.array(left), np.array(right), keys[by_key],
            np.array(list(pairs.values()))[by_key], np.array([byte.get(b, model.unk_id()) for b in range(256)]), texts,
        )

    def starting(self, codes: np.ndarray) -> np.ndarray:
        """The piece that starts at each character with each length, from 1 on."""
        found = np.full((len(codes) + 1, self.length.max() + 1), NOTHING, np.int32)
        for size in range(1, min(found.shape[1], len(codes) + 1)):
            at = np.arange(len(codes) - size + 1)
            hashes = range_hashes(codes, at, at + size)
            at = np.flatnonzero(self.begun[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            same = self.hashes[place] == hashes[at]
            if size == 1:
                found[: len(hashes), size] = UNKNOWN
            found[at[same], size] = self.of_hash[place[same]]
        return found

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these two: undoes their merges, latest first, and
        looks whether an earlier merge over the border would have come before."""
        result = np.ones(len(a), bool)
        open_ = np.flatnonzero((a >= 0) & (b >= 0))
        a, b, limit = a[open_].astype(np.int64), b[open_].astype(np.int64), np.full(len(open_), len(self.ids) + 1)
        while len(open_):
            key = a * len(self.ids) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            other = (self.pairs[at] == key) & (self.of_pair[at] < limit)
            result[open_[other]] = False
            single_a, single_b = self.right[a] == a, self.left[b] == b
            undo_a = np.where(single_b, ~single_a, ~single_a & (a > b))
            limit = np.where(undo_a, a, b + 1)
            going = ~other & ~(single_a & single_b)
            a, b = np.where(undo_a, self.right[a], a)[going], np.where(undo_a, b, self.left[b])[going]
            open_, limit = open_[going], limit[going]
        return result

    def paths(self, pieces: np.ndarray, begin: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For every lane the last piece of the path to each place from `begin` to `end`, if piece `before` comes first."""
        last = np.full((len(begin), int((end - begin).max(initial=0)) + 1), NOTHING, np.int32)
        last[:, 0] = before
        for to in range(1, last.shape[1]):
            lanes = np.flatnonzero(end - begin >= to)
            for size in range(min(to, pieces.shape[1] - 1), 0, -1):
                piece, previous = pieces[begin[lanes] + to - size, size], last[lanes, to - size]
                some = np.flatnonzero((piece != NOTHING) & (previous != NOTHING))
                some = some[self.agree(previous[some], piece[some])]
                last[lanes[some], to] = piece[some]
                lanes = np.delete(lanes, some)  # no other piece can end the same path
        return last

    def size_of(self, piece: np.ndarray) -> np.ndarray:
        return np.where(piece >= 0, self.length[piece], 1)

    def encode(self, stretches: list[str]) -> list[np.ndarray]:
        """Ids of each stretch; no piece reaches from one stretch to another."""
        size = np.fromiter(map(len, stretches), np.int64, len(stretches))
        codes = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32).astype(np.uint64)
        first = np.cumsum(size) - size
        pieces = self.starting(codes)
        short = np.flatnonzero(size <= CHUNK)
        found: list = [None] * len(stretches)
        last = self.paths(pieces, first[short], first[short] + size[short], np.full(len(short), START))
        for i, path in zip(short, self.read_back(last, size[short], np.zeros(len(short), np.int64)), strict=True):
            found[i] = path
        for i in np.flatnonzero(size > CHUNK):
            found[i] = self.scan(pieces, int(first[i]), int(first[i] + size[i]))
        if not found:
            return []
        joined = np.concatenate(found)
        ends = np.cumsum(list(map(len, found)))
        ids = self.ids[np.maximum(joined, 0)].astype(np.int32)
        result = [ids[a:b] for a, b in pairwise([0, *ends.tolist()])]
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(joined < 0), "right")):
            result[i] = self.with_bytes(found[i], codes[first[i] : first[i] + size[i]])
        return result

    def read_back(self, last: np.ndarray, at: np.ndarray, down_to: np.ndarray) -> list[np.ndarray]:
        """The pieces of each lane's path that end at `at` and before."""
        lanes, at, steps = np.arange(len(at)), at.copy(), []
        while (going := at > down_to).any():
            piece = np.where(going, last[lanes, at], NOTHING)
            steps.append(piece)
            at = np.where(going, at - self.size_of(piece), at)
        table = np.array(steps[::-1], np.int32).reshape(len(steps), len(lanes)).T
        return [row[row != NOTHING] for row in table]

    def scan(self, pieces: np.ndarray, first: int, end: int) -> np.ndarray:
        """Pieces of a long stretch, found chunk by chunk."""
        cuts = [*range(first, end, CHUNK), end]
        # a state is a piece that ends at the cut or lies over it, and where it ends
        states = [[(START, first)]]
        for cut in cuts[1:-1]:
            over = [(int(p), a + n) for a in range(max(first, cut - pieces.shape[1] + 1), cut) for n, p in enumerate(pieces[a]) if p != NOTHING and cut <= a + n <= end]
            states.append(sorted(set(over)))
        lanes = [(k, p, at) for k, own in enumerate(states) for p, at in own]
        chunk, before, begin = map(np.array, zip(*lanes, strict=True))
        reach = np.minimum(np.array(cuts)[chunk + 1] + pieces.shape[1] - 2, end)
        reach[chunk == len(cuts) - 2] = end
        last = self.paths(pieces, begin, np.maximum(begin, reach), before)
        offset = np.cumsum([0, *map(len, states)])
        matrices = []
        for k, (own, other) in enumerate(pairwise(states)):
            matrix = np.full((len(own), len(other)), IMPOSSIBLE)
            for i, (p, at) in enumerate(own):
                for j, (q, to) in enumerate(other):
                    through = to >= at and last[offset[k] + i, to - at] == q and (to > at or (p, at) == (q, to))
                    if through and (to == at or to - self.size_of(np.array(q)) >= at):
                        matrix[i, j] = 0
            matrices.append(matrix)
        ends = np.array([0 if last[offset[-2] + i, end - at] != NOTHING else IMPOSSIBLE for i, (_, at) in enumerate(states[-1])])
        # what each state is worth for the rest of the stretch, from the products of the matrices after it
        worth = [ends]
        for matrix in reversed(matrices):
            worth.append((matrix + worth[-1]).max(axis=1))
        state, parts = 0, []
        for k, value in enumerate(reversed(worth)):
            if k:
                state = int(np.argmax(matrices[k - 1][state] + value))
                to = states[k][state][1]
                parts += self.read_back(last[lane : lane + 1], np.array([to - at]), np.zeros(1, np.int64))
            lane, at = offset[k] + state, states[k][state][1]
        return np.concatenate([*parts, *self.read_back(last[lane : lane + 1], np.array([end - at]), np.zeros(1, np.int64))])

    def with_bytes(self, path: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Vocabulary ids; a character without a piece becomes its bytes."""
        at = np.cumsum(self.size_of(path)) - self.size_of(path)
        parts = [[self.ids[p]] if p >= 0 else self.bytes_[list(chr(codes[i]).encode())] for p, i in zip(path, at, strict=True)]
        return np.concatenate(parts).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space put before the first word."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def encoder(pieces: Pieces):
    """A function from texts to ids that remembers the stretches it has seen."""
    # pieces have spaces at their beginning only
    stretch = regex.compile(f"{SPACE}+[^{SPACE}]*")
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[np.ndarray]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        found = [stretch.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = sorted(set().union(*found) - known.keys(), key=len)
        for i in range(0, len(new), STRETCHES_AT_ONCE):
            part = new[i : i + STRETCHES_AT_ONCE]
            known.update(zip(part, (x.tobytes() for x in pieces.encode(part)), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, x)), np.int32) for x in found]

    return encode


def with_piece_ids(docs: DataFrame, pieces: Pieces, name: str = "piece_ids") -> DataFrame:
    """`docs` with the ids of each text in column `name`, replacing a column of that name; null and empty texts have none."""
    docs = docs.drop(name)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(pieces)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                ids = encode([t or "" for t in part["text"].to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, name])

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, StructField(name, ArrayType(IntegerType()))]))


def with_decoded_text(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """`encoded` with the text of its ids in column `name`, replacing a column of that name."""
    encoded = encoded.drop(name)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch[ids]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name])

    return encoded.mapInArrow(rows, StructType([*encoded.schema.fields, *StructType().add(name, "string").fields]))


def piece_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes all documents: number of pieces, a hash of their ids, and whether the text came back unchanged."""
    pieces = Pieces.from_model(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = documents(spark, folder).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return with_decoded_text(with_piece_ids(docs, pieces), pieces).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), F.xxhash64("piece_ids").alias("ids_hash"), (F.col("decoded") == F.col("text")).alias("restored")
    )
