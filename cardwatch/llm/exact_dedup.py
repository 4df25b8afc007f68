"""Exact deduplication of texts against an index of the digests already seen.

The index is a minimal perfect hash, split into shards by digest: every distinct
historical digest has a slot of its own, which holds the full digest and the row
that stays for it. A new digest is looked up in its shard and compared byte by
byte with the digest in its slot; a digest that isn't there forms a new group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import documents, shards_for, stored

# Positions per key at each level of the hash; more positions mean fewer levels.
SPREAD = 2
DIGESTS_PER_SHARD = 1_000
# A group with at least this share of all rows is hot; at most 1 / HOT_SHARE groups can be.
HOT_SHARE = 0.001

GROUP = "text_sha256 binary, keep_id long, keep_chars long, group_size long"


class PerfectHash:
    """Minimal perfect hash over distinct digests (rows of a uint64 matrix).

    At each level the keys left over are hashed into twice as many positions as
    there are keys. A key alone in its position is settled there, the others go
    on. A settled key's slot is the number of settled positions before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left = keys
        while len(left):
            at = self._positions(left, len(self.levels), SPREAD * len(left))
            taken = np.bincount(at, minlength=SPREAD * len(left)) == 1
            self.levels.append(taken)
            left = left[~taken[at]]
        self.before = np.cumsum([0, *(x.sum() for x in self.levels)])
        self.ranks = [np.cumsum(x) - 1 for x in self.levels]

    @staticmethod
    def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        # the digest is uniform, so a multiply and a shift of its words give independent positions
        word = keys[:, level % keys.shape[1]] ^ (keys[:, (level + 1) % keys.shape[1]] * np.uint64(2 * level + 1))
        return ((word * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % size

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key. A key outside the index gets an arbitrary slot or -1."""
        found = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, taken in enumerate(self.levels):
            at = self._positions(keys[open_], level, len(taken))
            hit = taken[at]
            found[open_[hit]] = self.before[level] + self.ranks[level][at[hit]]
            open_ = open_[~hit]
        return found


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def merge_shard(history: pd.DataFrame, arrivals: pd.DataFrame) -> pd.DataFrame:
    """Groups of one shard: history, brought up to date with the arrivals that repeat it, and new groups."""
    if history.empty or arrivals.empty:
        return pd.concat([history, arrivals])[["text_sha256", "keep_id", "keep_chars", "group_size"]]
    keys, new = _words(history["text_sha256"]), _words(arrivals["text_sha256"])
    index = PerfectHash(keys)
    table = np.empty(len(keys), np.int64)
    table[index.slots(keys)] = np.arange(len(keys))
    slot = index.slots(new)
    row = table[slot]
    member = (slot >= 0) & (keys[row] == new).all(axis=1)
    seen, more = history.iloc[row[member]].reset_index(drop=True), arrivals[member].reset_index(drop=True)
    longer = (more["keep_chars"] > seen["keep_chars"]) | (
        (more["keep_chars"] == seen["keep_chars"]) & (more["keep_id"] < seen["keep_id"])
    )
    merged = seen.assign(
        keep_id=seen["keep_id"].where(~longer, more["keep_id"]),
        keep_chars=seen["keep_chars"].where(~longer, more["keep_chars"]),
        group_size=seen["group_size"] + more["group_size"],
    )
    untouched = np.ones(len(keys), bool)
    untouched[row[member]] = False
    return pd.concat([merged, history[untouched], arrivals[~member]])[["text_sha256", "keep_id", "keep_chars", "group_size"]]


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", ""), 256))


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the text, and the text's length in characters."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest(F.col("text")).alias("text_sha256"),
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"),
    )


def groups(keyed: DataFrame) -> DataFrame:
    """One row per digest: the row that stays (longest text, then smallest doc_id) and the group's size."""
    order = F.struct(F.col("chars"), -F.col("doc_id"))
    return keyed.groupBy("text_sha256").agg(F.max(order).alias("best"), F.count("*").alias("group_size")).select(
        "text_sha256", (-F.col("best.col2")).alias("keep_id"), F.col("best.chars").alias("keep_chars"), "group_size"
    )


def merge_groups(history: DataFrame, arrivals: DataFrame, n_shards: int) -> DataFrame:
    """History groups and arriving groups (one row per digest in each) as one set of groups."""
    shard = F.pmod(F.xxhash64("text_sha256"), F.lit(n_shards)).alias("shard")
    return (
        history.select("*", shard).groupBy("shard")
        .cogroup(arrivals.select("*", shard).groupBy("shard"))
        .applyInPandas(merge_shard, GROUP)
    )


def exact_dedup(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per row of `docs`: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are equal without white space. Of equal texts the
    one with the most characters stays, then the one with the smallest doc_id.
    Rows of `history` (doc_id, text) take part in the groups but are not
    returned; without it, the older half of `docs` by doc_id is the history.
    A null text counts as empty. Rows that repeat both doc_id and text are all
    kept when their doc_id is; of equally long texts one with a null doc_id stays last. Other
    columns are ignored, and an empty table gives an empty result.
    """
    keyed = stored(digests(docs), "exact_dedup/digests")
    if history is None:
        middle = keyed.agg(F.avg("doc_id")).first()[0] or 0
        old, new = keyed.where(F.col("doc_id") <= middle), keyed.where(~F.coalesce(F.col("doc_id") <= middle, F.lit(False)))
    else:
        old, new = digests(history), keyed
    n_shards = shards_for(keyed.count(), DIGESTS_PER_SHARD)
    merged = stored(merge_groups(groups(old), groups(new), n_shards), "exact_dedup/groups")
    return with_groups(keyed, merged)


def with_groups(keyed: DataFrame, merged: DataFrame) -> DataFrame:
    """Each row with its group. Hot groups are few by definition and broadcast, so their rows never meet in one task."""
    limit = merged.agg(F.sum("group_size") * HOT_SHARE).first()[0] or 0
    is_hot = F.col("group_size") > limit
    names = ["text_sha256", "keep_id", "group_size"]
    hot = merged.where(is_hot).select(F.col("text_sha256").alias("hot"), F.col("keep_id").alias("hot_id"), F.col("group_size").alias("hot_size"))
    flagged = keyed.join(F.broadcast(hot), F.col("text_sha256") == F.col("hot"), "left")
    in_hot = flagged.where(F.col("hot").isNotNull()).select("doc_id", "text_sha256", F.col("hot_id").alias("keep_id"), F.col("hot_size").alias("group_size"))
    rest = flagged.where(F.col("hot").isNull()).select("doc_id", "text_sha256")
    rest = rest.join(merged.where(~is_hot).select(*names), "text_sha256").select("doc_id", "text_sha256", "keep_id", "group_size")
    return in_hot.unionByName(rest).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another text, and which of each group stays."""
    return exact_dedup(documents(spark, folder))
