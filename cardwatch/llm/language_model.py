"""Log-probabilities of texts under a small causal attention model, beside a word-count baseline.

The model predicts subwords of the lower-cased words. The most frequent subwords have an
output of their own; the others share one and are told apart by how often they
occur. Those frequencies, like the baseline's word counts, come from all training
texts; the attention weights add what the context tells. They start from a fit on a
few texts and are then fitted on all, in parallel. A word's probability is a weighted mean of the attention model's, its
share in the training texts and its share in its own text so far.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.arrays import LOWER, packed, range_hashes, text_slices, unpacked, word_bounds, word_hashes
from cardwatch.llm.suffix_dedup import gathered
from cardwatch.llm.tables import documents, shards_for, stored, text_bytes
from cardwatch.llm.token_counts import PairMerges

STRIDE = 16  # tokens scored in each window
WINDOW = 32  # tokens that it sees
WIDTH = 16
OUTPUTS = 256
# Outputs that are told apart in a step of their own, once their group is chosen.
GROUP = 16
# Occurrences in the window that weigh as much as the attention layer.
COPY_DOUBT = 2.0
# Tokens of a window that each place follows.
CAUSAL = (np.arange(WINDOW) <= np.arange(WINDOW - STRIDE, WINDOW)[:, None]).astype(np.float32)
# The first fit, from which all tasks go on.
SAMPLE_TEXTS = 2_000
STEPS = 400
BATCH = 64
# Parts of the training texts after each of which the tasks' weights are averaged.
ROUNDS = 2
RATE = 0.01
# Texts of fewer bytes give a task too few steps to learn from.
LEAST_BYTES_PER_FIT = 1_000_000
# Weights of the three parts of a word's probability.
ATTENTION, SHARE, REPEATED = 0.4, 0.45, 0.15
# Words frequent enough to be sent to every task with their counts.
FREQUENT_WORDS = 1 << 16
BYTES_PER_SHARD = 25_000_000
# Words whose subwords a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


class Subwords:
    """Subword ids of the lower-cased words of texts; those of words seen before are remembered."""

    def __init__(self, merges: PairMerges):
        self.merges = merges
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, ascending
        self.first, self.count, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Remember the new ones of `words`, distinct ascending hashes of what stands at `starts`."""
        place = np.searchsorted(self.known, words)
        new = np.append(self.known, ~words[-1:])[place] != words
        size = lengths[new] + 1  # with a space before each word
        letters = np.full(size.sum(), 32, np.uint8)
        inner = np.ones(len(letters), bool)
        inner[np.cumsum(size) - size] = False
        letters[inner] = gathered(data, starts[new], size - 1)
        ids, count = self.merges.merged(letters, size)
        self.first = np.insert(self.first, place[new], len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, place[new], count)
        self.known = np.insert(self.known, place[new], words[new])
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts, with an end token after each, and how many each text has."""
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets)
        words, first, same = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        if len(words):
            self.learn(words, data, starts[first], (ends - starts)[first])
        at = np.searchsorted(self.known, words)[same]
        count = self.count[at]
        sizes = np.bincount(rows, count, len(offsets) - 1).astype(np.int64)
        return np.insert(gathered(self.ids, self.first[at], count), np.cumsum(sizes), self.merges.size), sizes + 1


def with_subwords(docs: DataFrame, merges: PairMerges) -> DataFrame:
    """doc_id, training and the packed subword ids of each text."""
    kind = np.min_scalar_type(merges.size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(merges)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch["text"]):
                ids, sizes = subwords(data, offsets)
                ends = pa.py_buffer((np.append(0, np.cumsum(sizes)) * kind.itemsize).astype(np.int32))
                packed_ids = pa.BinaryArray.from_buffers(pa.binary(), last - first, [None, ends, pa.py_buffer(ids.astype(kind))])
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["training"], packed_ids], names=["doc_id", "training", "ids"])

    return docs.select("doc_id", "training", "text").mapInArrow(encode, "doc_id long, training boolean, ids binary")


def id_slices(column: pa.Array, merges: PairMerges, max_bytes: int = 1_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """`(first row, last row + 1, subword ids, their rows)` for runs of rows of about `max_bytes`."""
    kind = np.min_scalar_type(merges.size)
    for first, last, data, offsets in text_slices(column, max_bytes):
        yield first, last, data.view(kind).astype(np.int64), np.repeat(np.arange(last - first), np.diff(offsets) // kind.itemsize)


def words_of(ids: np.ndarray, merges: PairMerges) -> tuple[np.ndarray, np.ndarray]:
    """Where the words and the ends of texts begin, and a hash of each; equal words have equal subwords."""
    begins = np.flatnonzero(np.append(merges.spaced, True)[ids])
    return begins, range_hashes(ids, begins, np.append(begins[1:], len(ids)))


def windows(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window its last token's index + 1 if it were full, and the first token of its text."""
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(row)))
    count = -(-size // STRIDE)
    begin = np.repeat(first, count)
    number = np.arange(len(begin)) - np.repeat(np.cumsum(count) - count, count)
    return begin + number * STRIDE, begin


def times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """`x @ weights` as one product of two matrices, which is faster than one for each window."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


class Adam:
    """Steps down the slopes of weights, which change in place."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.steps = weights, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def step(self, slopes: np.ndarray, rate: float) -> None:
        self.steps += 1
        self.mean += np.float32(0.1) * (slopes - self.mean)
        self.square += np.float32(0.01) * (slopes * slopes - self.square)
        size = np.sqrt(self.square * np.float32(1 / (1 - 0.99**self.steps))) + np.float32(1e-8)
        self.weights -= np.float32(rate / (1 - 0.9**self.steps)) * self.mean / size


def softmax(x: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Chances from their logarithms up to a constant in each row; in place.

    For attention, `seen` tells which tokens of each window there are; none has a chance before its place.
    """
    np.clip(x, -80, 80, out=x)  # so that no exponential overflows and none is zero
    np.exp(x, out=x)
    if seen is not None:
        x *= CAUSAL
        short = np.flatnonzero(~seen[:, 0])
        x[short] *= seen[short, None, :]
    x /= (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], np.float32)).reshape(*x.shape[:-1], 1)
    return x


def sums_by(keys: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of `values` with each key below `n`."""
    width = values.shape[-1]
    cells = np.take(np.arange(n * width).reshape(n, width), keys, 0)
    return np.bincount(cells.ravel(), values.ravel(), n * width).reshape(n, width)


@dataclass
class AttentionModel:
    """`head` gives a subword's output; `rest` its log-probability among those that share the last output.

    Outputs come in groups of `GROUP`, of which the model first chooses one and then an output in it, so that a
    token needs the chances of few outputs. All outputs of a group begin words or end the text, or none does; `begins`
    tells which part of each group's mass. The last group is the shared output alone.
    `starts` tells the same of each subword.
    What followed the same subword earlier in the window is likely to follow again.
    """

    head: np.ndarray
    rest: np.ndarray
    group_prior: np.ndarray
    prior: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, begins: np.ndarray, seed: int = 5) -> AttentionModel:
        frequent = np.argsort(-counts, kind="stable")[:OUTPUTS]
        head, groups = np.full(len(counts), -1), 0
        for own in (frequent[begins[frequent]], frequent[~begins[frequent]]):
            head[own] = groups * GROUP + np.arange(len(own))
            groups += -(-len(own) // GROUP)
        shared = head < 0
        head[shared] = groups * GROUP
        groups += 1
        smooth = counts + 1.0
        mass = np.bincount(head, smooth, groups * GROUP).reshape(groups, GROUP)
        whole = np.maximum(mass.sum(-1), 1e-9)
        rest = np.where(shared, np.log(smooth / whole[-1]), 0).astype(np.float32)
        prior = np.where(mass > 0, np.log(np.maximum(mass, 1e-9) / whole[:, None]), -1e9).astype(np.float32)
        share = np.bincount(head // GROUP, smooth * begins, groups) / whole
        model = cls(head, rest, np.log(whole / whole.sum()).astype(np.float32), prior, share.astype(np.float32), begins, np.zeros(0, np.float32))
        model.weights = np.zeros(sum(map(math.prod, model.shapes().values())), np.float32)
        rng = np.random.default_rng(seed)
        for name, part in model.named(model.weights).items():
            if name not in ("group", "out"):
                part[:] = rng.normal(0, 0.3, part.shape)
        return model

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Of the weights; of tokens, the last stands for none."""
        groups = len(self.begins)
        return {
            "token": (groups * GROUP + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
            "group": (WIDTH, groups), "out": (groups, WIDTH, GROUP),
        }

    def named(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Views of the parts of `weights`."""
        shapes = self.shapes()
        parts = np.split(weights, np.cumsum([math.prod(s) for s in shapes.values()])[:-1])
        return {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts, strict=True)}

    def inputs(self, output: np.ndarray, end: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens before those that the windows score, which of them there are, and the scored places."""
        at = end[:, None] + np.arange(STRIDE - WINDOW, STRIDE) - 1
        token = np.where(at >= begin[:, None], np.take(output, at, mode="clip"), len(self.begins) * GROUP)
        return token, at >= begin[:, None] - 1, at[:, -STRIDE:] + 1

    def forward(self, w: dict[str, np.ndarray], token: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the layers give; the last is the chance of each group."""
        x = np.take(w["token"], token, 0)
        x += w["place"]
        last = x[:, -STRIDE:].reshape(-1, WIDTH)
        query, key, value = (last @ (w["query"] / np.float32(WIDTH**0.5))).reshape(-1, STRIDE, WIDTH), times(x, w["key"]), times(x, w["value"])
        attention = softmax(query @ np.ascontiguousarray(key.transpose(0, 2, 1)), seen)
        state = (attention @ value).reshape(-1, WIDTH)
        state += last
        return x, last, query, key, value, attention, state, softmax(state @ w["group"] + self.group_prior)

    def in_groups(self, w: dict[str, np.ndarray], state: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]], np.ndarray]:
        """Places whose output isn't the shared one, by group; each group's slice of them; the chances in the group of each."""
        group = (output // GROUP).astype(np.int16)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(len(self.begins), dtype=np.int16)).tolist()
        order = order[: cuts[-1]]
        slices = [(g, a, b) for g, (a, b) in enumerate(pairwise(cuts)) if a < b]
        state, chance = state[order], self.prior[group[order]]
        for g, a, b in slices:
            chance[a:b] += state[a:b] @ w["out"][g]
        return order, slices, softmax(chance)

    def copied(self, ids: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often the token before each one came earlier in its window; how often then the same token or one that begins a word followed."""
        place = np.arange(len(ids)) - np.searchsorted(row, row)
        reach = np.minimum(place, WINDOW - STRIDE + place % STRIDE).astype(np.uint8)
        token, starts = ids.astype(np.int32), self.starts[ids]
        seen, hits, begins = np.zeros((3, len(ids)), np.uint8)
        for back in range(1, min(WINDOW, len(ids))):
            same = token[back:] == token[:-back]
            found = same[:-1] & (reach[back + 1 :] >= back)
            seen[back + 1 :] += found
            hits[back + 1 :] += found & same[1:]
            begins[back + 1 :] += found & starts[1:-back]
        return seen, hits, begins

    def scores(self, ids: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probabilities, given the tokens before, of each token and of any that begins a word or ends the text."""
        output, own, begins = self.head[ids], np.exp(self.rest[ids].astype(np.float64)), np.zeros(len(ids))
        end, begin = windows(row)
        last = np.searchsorted(row, row[begin], "right")
        w = self.named(self.weights)
        for i in range(0, len(end), 128):
            token, seen, place = self.inputs(output, end[i : i + 128], begin[i : i + 128])
            state, groups = self.forward(w, token, seen)[-2:]
            real = np.flatnonzero(place < last[i : i + 128, None])
            at, groups = place.ravel()[real], groups[real]
            own[at] *= groups[np.arange(len(at)), output[at] // GROUP]
            begins[at] = groups @ self.begins
            order, _, chance = self.in_groups(w, state[real], output[at])
            own[at[order]] *= chance[np.arange(len(order)), output[at[order]] % GROUP]
        seen, hits, starts = self.copied(ids, row)
        doubt = np.log(seen + COPY_DOUBT)
        return np.log(hits + COPY_DOUBT * own) - doubt, np.log(starts + COPY_DOUBT * begins) - doubt

    def word_scores(self, ids: np.ndarray, row: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word, whose tokens start at `first`, and of the ends of texts as words."""
        token, begins = self.scores(ids, row)
        words = np.add.reduceat(token, first) - begins[first]
        inner = np.flatnonzero(row[first[:-1]] == row[first[1:]])
        words[inner] += begins[first[inner + 1]]  # the word goes no further
        return words

    def fit(self, ids: np.ndarray, row: np.ndarray, seed: int = 5) -> None:
        """Adam on the cross-entropy of random windows."""
        output = self.head[ids]
        end, begin = windows(row)
        full = end + STRIDE <= np.searchsorted(row, row[begin], "right")
        end, begin = end[full], begin[full]
        if not len(end):
            return
        rng = np.random.default_rng(seed)
        adam = Adam(self.weights)
        w = self.named(self.weights)
        for step in range(1, STEPS + 1):
            chosen = rng.integers(0, len(end), BATCH)
            token, seen, place = self.inputs(output, end[chosen], begin[chosen])
            adam.step(self.slopes(w, token, seen, output[place], np.ones(place.shape, bool)), 0.01 * (1 - step / (STEPS + 1)))

    def fit_all(self, ids: np.ndarray, row: np.ndarray, adam: Adam, rng: np.random.Generator) -> None:
        """Steps of `adam` over every token once, windows in random order."""
        output = self.head[ids]
        end, begin = windows(row)
        last = np.searchsorted(row, row[begin], "right")
        order, w = rng.permutation(len(end)), self.named(self.weights)
        for i in range(0, len(order), BATCH):
            chosen = order[i : i + BATCH]
            token, seen, place = self.inputs(output, end[chosen], begin[chosen])
            adam.step(self.slopes(w, token, seen, np.take(output, place, mode="clip"), place < last[chosen, None]), RATE)

    def slopes(self, w: dict[str, np.ndarray], token: np.ndarray, seen: np.ndarray, target: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Slopes of the mean cross-entropy of the targets that are `real`."""
        x, last, query, key, value, attention, state, error = self.forward(w, token, seen)
        target, weight = target.ravel(), (real / np.float32(real.sum())).ravel()[:, None]
        error[np.arange(len(target)), target // GROUP] -= 1
        error *= weight
        d_state, d_group = error @ w["group"].T, state.T @ error
        order, slices, error = self.in_groups(w, state, target)
        error[np.arange(len(order)), target[order] % GROUP] -= 1
        error *= weight[order]
        chosen, d_chosen, d_out = state[order], np.empty((len(order), WIDTH), np.float32), np.zeros_like(w["out"])
        for g, a, b in slices:
            np.matmul(chosen[a:b].T, error[a:b], out=d_out[g])
            np.matmul(error[a:b], w["out"][g].T, out=d_chosen[a:b])
        d_state[order] += d_chosen
        d_windows = d_state.reshape(-1, STRIDE, WIDTH)
        d_scores = d_windows @ np.ascontiguousarray(value.transpose(0, 2, 1))
        d_scores -= np.einsum("ijk,ijk->ij", d_scores, attention)[..., None]
        d_scores *= attention
        d_query = (d_scores @ key).reshape(-1, WIDTH) / np.float32(WIDTH**0.5)
        d_key, d_value = d_scores.transpose(0, 2, 1) @ query, attention.transpose(0, 2, 1) @ d_windows
        d_x = times(d_key, w["key"].T)
        d_x += times(d_value, w["value"].T)
        d_state += d_query @ w["query"].T
        d_x[:, -STRIDE:] += d_windows
        x = x.reshape(-1, WIDTH).T
        d = {
            "token": sums_by(token, d_x, len(w["token"])), "place": d_x.sum(0), "query": last.T @ d_query,
            "key": x @ d_key.reshape(-1, WIDTH), "value": x @ d_value.reshape(-1, WIDTH), "group": d_group, "out": d_out,
        }
        return np.concatenate([d[name].ravel() for name in w], dtype=np.float32)


def fit_on_all(model: AttentionModel, encoded: DataFrame, merges: PairMerges, n_shards: int) -> AttentionModel:
    """The model with weights fitted further on every text.

    Texts are dealt out by hash and sorted, so that the weights don't depend on how the table is
    stored. Each shard's fit starts from the same weights; the results are averaged by tokens.
    """
    shard = F.pmod(F.xxhash64("doc_id", "ids"), F.lit(ROUNDS * n_shards)).alias("shard")
    for part in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def fit(texts: pa.Table) -> pa.Table:
            own = replace(shared.value, weights=shared.value.weights.copy())
            adam, rng, tokens = Adam(own.weights), np.random.default_rng(5), 0
            column = texts.sort_by([("doc_id", "ascending"), ("ids", "ascending")])["ids"].combine_chunks()
            for _, _, ids, row in id_slices(column, merges):
                own.fit_all(ids, row, adam, rng)
                tokens += len(ids)
            total = (tokens * own.weights.astype(np.float64)).tobytes()
            return pa.table({"part": pa.array([texts["shard"][0].as_py() // ROUNDS % 16], pa.int32()), "tokens": [tokens], "weights": [total]})

        def add(fits: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(w.as_buffer()) for w in fits["weights"])
            return pa.table({"part": fits["part"][:1], "tokens": [sum(fits["tokens"].to_pylist())], "weights": [total.tobytes()]})

        schema = "part int, tokens long, weights binary"
        dealt = encoded.select("doc_id", "ids", shard.cast("int").alias("shard")).where(F.col("shard") % ROUNDS == part)
        sums = dealt.groupBy("shard").applyInArrow(fit, schema).groupBy("part").applyInArrow(add, schema).orderBy("part").collect()
        if sums:
            mean = sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["tokens"] for r in sums)
            model = replace(model, weights=mean.astype(np.float32))
    return model


def corpus_counts(encoded: DataFrame, merges: PairMerges, n_shards: int) -> DataFrame:
    """Counts in all texts, packed by shard: words (hash, count); and in shard -1 the counts of all subwords."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(merges.size + 1, np.int64)
        for batch in batches:
            words = [np.zeros(0, np.uint64)]
            for _, _, ids, _ in id_slices(batch["ids"], merges):
                total += np.bincount(ids, minlength=merges.size + 1)
                begins, hashes = words_of(ids, merges)
                words.append(hashes[ids[begins] != merges.size])
            word, uses = np.unique(np.concatenate(words), return_counts=True)
            if len(word):
                yield packed([((word % np.uint64(n_shards)).astype(np.int32), {"word": word, "uses": uses.astype(np.int64)})])
        yield packed([(np.full(len(total), -1, np.int32), {"word": np.arange(len(total), dtype=np.uint64), "uses": total})])

    def add(part: pa.Table) -> pa.Table:
        word, group = np.unique(unpacked(part, "word", np.uint64), return_inverse=True)
        uses = np.bincount(group, unpacked(part, "uses", np.int64), len(word)).astype(np.int64)
        return pa.table({"shard": part["shard"][:1], "word": pa.array([word.tobytes()]), "uses": pa.array([uses.tobytes()]), "n_words": [len(word)], "n_uses": [int(uses.sum())]})

    schema = "shard int, word binary, uses binary"
    return encoded.select("ids").mapInArrow(count, schema).groupBy("shard").applyInArrow(add, schema + ", n_words long, n_uses long")


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and their counts, ascending by hash."""

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, uses in zip(batch["word"], batch["uses"], strict=True):
                word, uses = np.frombuffer(word.as_buffer(), np.int64), np.frombuffer(uses.as_buffer(), np.int64)
                best = np.argsort(-uses, kind="stable")[:FREQUENT_WORDS]
                yield pa.RecordBatch.from_arrays([pa.array(word[best]), pa.array(uses[best])], names=["word", "uses"])

    best = counts.where("shard >= 0").select("word", "uses").mapInArrow(largest, "word long, uses long")
    best = best.where("uses > 1").orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS).toPandas()
    word = best["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    return word[order], best["uses"].to_numpy(np.int64)[order]


SCORED = (
    "doc_id long, key long, n_tokens long, n_common long, common_score double, own_score double, "
    "shard int, words binary, chances binary, keys binary, sizes binary"
)
SCORED_TYPES = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, SCORED.split(", "))])


def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """`batch` with all columns of `SCORED`, null where it lacks them."""
    columns = [batch[f.name] if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in SCORED_TYPES]
    return pa.RecordBatch.from_arrays(columns, schema=SCORED_TYPES)


def logs(values: np.ndarray) -> np.ndarray:
    """Natural logarithms, minus infinity for zero."""
    return np.log(values, out=np.full(len(values), -np.inf), where=values > 0)


def repetition(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word its share among the words before it in its row."""
    order = np.lexsort((words, rows))
    new = np.flatnonzero(np.r_[len(rows) > 0, (words[order][1:] != words[order][:-1]) | (rows[order][1:] != rows[order][:-1])])
    earlier = np.zeros(len(rows))
    earlier[order] = np.arange(len(rows)) - np.repeat(new, np.diff(np.append(new, len(rows))))
    return earlier / np.maximum(1, np.arange(len(rows)) - np.searchsorted(rows, rows))


def text_scores(docs: DataFrame, training: Column, merges: PairMerges) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the lower-cased words of a text and one end. The baseline gives each the
    share of its count among the tokens of the rows where `training` holds, with one
    added to each count; n_known tokens occur there. Both scores are log10 of the
    probability of the whole text. A null text counts as empty, and has its end token
    alone. Of rows that repeat doc_id and text each is scored. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    size = text_bytes(docs)
    n_shards = shards_for(size, BYTES_PER_SHARD, 24)
    encoded = stored(with_subwords(docs, merges), "language_model/subwords")
    learnt = encoded.where("training")
    n_texts = learnt.count()
    counts = stored(corpus_counts(learnt, merges, n_shards), "language_model/counts")
    total = counts.where("shard >= 0").agg(F.sum("n_words"), F.sum("n_uses")).first()
    distinct, tokens = (total[0] or 0) + (n_texts > 0), (total[1] or 0) + n_texts
    pieces = counts.where("shard = -1").first()
    model = AttentionModel.untrained(np.frombuffer(pieces["uses"], np.int64) if pieces else np.zeros(merges.size + 1, np.int64), np.append(merges.spaced, True))
    sample = learnt.orderBy(F.xxhash64("doc_id"), "ids").limit(SAMPLE_TEXTS).select("ids").toArrow()
    for _, _, ids, row in id_slices(sample["ids"].combine_chunks(), merges, 1 << 40):
        model.fit(ids, row)
    model = fit_on_all(model, learnt, merges, min(n_shards, shards_for(size, LEAST_BYTES_PER_FIT, 1)))
    common, common_uses = frequent_words(counts)
    common, common_uses = np.append(common, np.uint64(2**64 - 1)), np.append(common_uses, 0)
    shared = docs.sparkSession.sparkContext.broadcast((model, common, common_uses))

    def split(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, known, uses = shared.value
        at = np.searchsorted(known, hashes)
        return known[at] == hashes, uses[at]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, of its ends and frequent words; the others packed by the shard of their count."""
        for batch in batches:
            keys, columns, rare = batch["key"].to_numpy(), [], []
            for first, last, ids, row in id_slices(batch["ids"], merges):
                n = last - first
                begins, hashes = words_of(ids, merges)
                words = ids[begins] != merges.size
                hashes, rows = hashes[words], row[begins]
                common, uses = np.ones(len(begins), bool), np.full(len(begins), n_texts)
                common[words], uses[words] = split(hashes)
                repeated = np.zeros(len(begins))
                repeated[words] = repetition(rows[words], hashes)
                chance = np.logaddexp(np.log(ATTENTION) + shared.value[0].word_scores(ids, row, begins), logs(REPEATED * repeated))
                found = common & (uses > 0)
                whole = np.logaddexp(chance, logs(SHARE * uses / max(1, tokens))) / np.log(10)
                columns.append((
                    np.bincount(rows, minlength=n), np.bincount(rows[found], minlength=n),
                    np.bincount(rows[common], np.log10(uses[common] + 1.0), n), np.bincount(rows[common], whole[common], n),
                ))
                rare.append((keys[first + rows[~common]], hashes[~common[words]], chance[~common]))
            if not columns:
                continue
            arrays = [pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)]
            yield filled(pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], *arrays], names=["doc_id", "key", "n_tokens", "n_common", "common_score", "own_score"]))
            key, word, chance = map(np.concatenate, zip(*rare, strict=True))
            shard = (word % np.uint64(n_shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            key, word, chance, shard = key[order], word[order], chance[order], shard[order]
            new = np.flatnonzero(np.r_[len(key) > 0, (key[1:] != key[:-1]) | (shard[1:] != shard[:-1])])
            yield filled(packed([(shard, {"words": word, "chances": chance}), (shard[new], {"keys": key[new], "sizes": np.diff(np.append(new, len(key))).astype(np.int32)})]))

    def look_up(table: pa.Table, texts: pa.Table) -> pa.Table:
        """For each text the sum over its words of this shard."""
        known, uses = np.append(unpacked(table, "word", np.uint64), np.uint64(2**64 - 1)), np.append(unpacked(table, "uses", np.int64), 0)
        word = unpacked(texts, "words", np.uint64)
        at = np.searchsorted(known, word)
        found = np.where(known[at] == word, uses[at], 0)
        key, group = np.unique(unpacked(texts, "keys", np.int64), return_inverse=True)
        group = np.repeat(group, unpacked(texts, "sizes", np.int32))
        whole = np.logaddexp(unpacked(texts, "chances", np.float64), logs(SHARE * found / max(1, tokens))) / np.log(10)
        return pa.table({
            "key": key, "n_rare": np.bincount(group[found > 0], minlength=len(key)),
            # of no words, numpy's sums would be integers
            "rare_score": np.bincount(group, np.log10(found + 1.0), len(key)).astype(float),
            "rest_score": np.bincount(group, whole, len(key)).astype(float),
        })

    keyed = encoded.select("doc_id", "ids", F.monotonically_increasing_id().alias("key"))
    # stored, so that the keys of a text's row and of its words stay the same
    scored = stored(keyed.mapInArrow(score, SCORED), "language_model/scored")
    sums = (
        counts.where("shard >= 0").select("shard", "word", "uses").groupBy("shard")
        .cogroup(scored.where("shard is not null").select("shard", "words", "chances", "keys", "sizes").groupBy("shard"))
        .applyInArrow(look_up, "key long, n_rare long, rare_score double, rest_score double")
        .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_rare", "rare_score", "rest_score")])
    )
    own = scored.where("shard is null").select("doc_id", "key", "n_tokens", "n_common", "common_score", "own_score")
    return own.join(sums, "key", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * np.log10(tokens + distinct + 1.0)).alias("base_score"),
        (F.col("own_score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"),
    )


def held_out(folds: int = 7) -> Column:
    """Whether a document is kept from the training by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2


def language_scores(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How likely each document is, to find garbled or unusual texts; a seventh is held out to test the model."""
    merges = PairMerges.from_json(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    scores = text_scores(documents(spark, folder), ~held_out(), merges)
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
