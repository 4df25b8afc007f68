"""Removal of lines that repeat an earlier line, but for a few characters.

Lines within `EDITS` edits of each other have at least one of `EDITS` + 1 segments in
common, at nearly the same place. The segments of each line are its index entries;
it looks for those of lines up to `EDITS` characters shorter among its own substrings
near the places where they would begin. What is found so is verified by the edit
distance, computed in a band of that width.

Lines much alike would make every pair of them a candidate. So each is first compared
with one line per segment only. Where that leaves lines with a common segment apart,
those whose characters are nearly the same, in any order, are compared too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import components
from cardwatch.llm.tables import documents, stored
from cardwatch.operators.lookup import broadcast_if_small

EDITS = 2
# Shorter lines are repeated only by equal ones: two edits may change their meaning.
LEAST_CHARS = 20
# Characters are counted by code modulo this: an edit changes two counts by one at most.
CLASSES = 16
# Ids of lines, or segments in common, that are sent to every task rather than shuffling lines or segments.
BROADCAST_HASHES = 4_000_000


def segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """Per `id`: `key`, hashes of the line's own segments (`own`) and of its substrings that may be segments of a line up to `edits` shorter.

    Each is a row before it is hashed: one short expression for all is compiled to faster code than one for each.
    """
    segments = edits + 1
    kinds = [
        F.struct(F.lit(shorter).alias("shorter"), F.lit(i).alias("i"), F.lit(shift).alias("shift"))
        for shorter in range(segments) for i in range(segments) for shift in range(-i, i + 1) if abs(shift - shorter) <= edits - i
    ]
    length = F.char_length("line")
    rows = lines.where(length >= LEAST_CHARS).select("id", "line", length.alias("length"), F.inline(F.array(*kinds)))
    rows = rows.withColumn("other", F.col("length") - F.col("shorter"))
    # the last segments take a character more each where the length can't be divided
    size, extra = F.floor(F.col("other") / segments), F.col("other") % segments - (segments - F.col("i"))
    place = F.col("i") * size + F.greatest(extra, F.lit(0)) + F.col("shift") + 1
    part = F.substring("line", place, size + (extra >= 0).cast("int"))
    return rows.select("id", F.xxhash64("other", "i", part).alias("key"), ((F.col("shorter") == 0) & (F.col("shift") == 0)).alias("own"))


def character_counts(texts: DataFrame) -> DataFrame:
    """Per `id`: how many characters of its `line` fall in each of `CLASSES` classes, as columns n0, n1, ..."""
    code = F.explode(F.transform(F.split("line", ""), lambda c: F.ascii(c) % CLASSES)).alias("class")
    return texts.select("id", code).groupBy("id").agg(*[F.count_if(F.col("class") == i).cast("int").alias(f"n{i}") for i in range(CLASSES)])


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Links (a, b) between ids of `lines` (id, line) that join all lines within `edits` edits, directly or over others."""
    entries = stored(segment_keys(lines, edits), "line_dedup/entries")
    heads = entries.groupBy("key").agg(F.min(F.when(F.col("own"), F.col("id"))).alias("head"), F.min("id").alias("low"), F.max("id").alias("high"))
    heads = stored(heads.where("head is not null and low < high").select("key", "head"), "line_dedup/heads")
    # few of all segments are in common: sent to the entries, they spare a second shuffle of those
    shared = stored(entries.join(broadcast_if_small(heads, BROADCAST_HASHES), "key").distinct(), "line_dedup/shared")
    # few enough ids are sent to the lines, whose texts then need no shuffle
    texts = lines.join(broadcast_if_small(shared.select("id").distinct(), BROADCAST_HASHES), "id").groupBy("id").agg(F.first("line").alias("line"))
    texts = stored(texts, "line_dedup/texts")

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
        return both.where(F.levenshtein("one", "other", edits) >= 0).select("a", "b")

    stars = shared.where("id <> head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
    links = stored(verified(stars), "line_dedup/links")
    placed = shared.join(components(links).toDF("id", "part"), "id", "left").select("key", "own", "id", F.coalesce("part", "id").alias("part"))
    apart = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    placed = stored(placed.join(apart, "key"), "line_dedup/apart")
    counts = character_counts(texts.join(placed.select("id").distinct(), "id"))
    placed = stored(placed.join(counts, "id"), "line_dedup/counted")
    moved = " + ".join(f"abs(x.n{i} - y.n{i})" for i in range(CLASSES))
    rest = placed.where("own").alias("x").join(placed.alias("y"), F.expr(f"x.key = y.key and x.part <> y.part and {moved} <= {2 * edits}"))
    rest = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    return links.unionByName(verified(rest.join(stars, ["a", "b"], "left_anti")))


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Per row: doc_id, n_lines, n_removed and kept_text, the lines left.

    Lines within `edits` edits of each other, and those joined by others in between, form
    a class; the first line of each class stays, by doc_id and then by place. Lines of
    fewer than `LEAST_CHARS` characters are alike only when equal. A null text counts as
    an empty one, which is one empty line. Rows that repeat doc_id and text keep the same lines.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    lines = docs.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("place", "line")).withColumn("id", F.xxhash64("line"))
    firsts = lines.groupBy("id").agg(F.min(F.struct("doc_id", "row", "place")).alias("first"))
    classes = components(similar_lines(lines.select("id", "line"), edits)).toDF("id", "class")
    firsts = firsts.join(classes, "id", "left").groupBy(F.coalesce("class", "id")).agg(F.min("first").alias("first"))
    kept = firsts.groupBy("first.row").agg(F.collect_list("first.place").alias("places"))
    places = F.sort_array(F.coalesce("places", F.array().cast("array<int>"))).alias("places")
    # split in a step of its own, or each kept line would split the text again
    parts = docs.join(kept.hint("shuffle_hash"), "row", "left").select("doc_id", F.split("text", "\n").alias("parts"), places)
    return parts.select(
        "doc_id", F.size("parts").cast("long").alias("n_lines"), (F.size("parts") - F.size("places")).cast("long").alias("n_removed"),
        F.array_join(F.transform("places", lambda i: F.get("parts", i)), "\n").alias("kept_text"),
    )


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and a digest of what is left of it."""
    return remove_repeated_lines(documents(spark, folder)).select("doc_id", "n_lines", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
