"""Repairing the turn structure of conversations at the least cost.

A good conversation begins with at most one system turn, then user and assistant take turns until an
assistant has the last word. Turns are read in order as a stream, so a conversation may be
longer than memory: what is carried from turn to turn is the cheapest way to each of four
states, and one byte a state to trace it back.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

# States of a repaired conversation by its last turn: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
TURN_TO = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT_TO = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
LEGAL = {"su", "ua", "au"}

CHANGE_COST, DELETE_COST, TRUNCATED_COST = 2, 3, 1
# Any state can do what another can for so much more; a state that costs more than that is given up.
LARGEST_LEAD = 5
EDITS = ["D", "K", "R", "IK", "IR"]
SPILL_BYTES = 1 << 24

REPAIR = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def with_faults(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, turn, role, a digest of the text, and the first fault of each turn (0: none), divided by conv_id.

    Each conv_id of `conversations` adds a row without a role.
    """
    bare = F.rtrim("text", F.lit(WHITE))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).select(
        "conv_id", "turn", "role", F.md5("text").alias("digest"),
        (bare == "").alias("blank"), F.right(bare, F.lit(1)).isin(".", "!", "?").alias("ended"),
    )
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    return (
        rows.repartition("conv_id")
        .withColumn("nth", F.row_number().over(same))
        .withColumn("fault", F.when(F.col("blank"), BLANK).when(F.col("nth") > 1, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(0))
    )


@lru_cache(maxsize=1 << 16)
def advance(costs: tuple[tuple[int, int], ...], initial: str, fault: int) -> tuple[int, tuple[tuple[int, int], ...], bytes]:
    """One turn further: what it costs at least, then (state, cost above the least) and how each state is reached.

    States are in the order of the letters of their edits so far, so equal costs are decided by it.
    """
    ways: dict[int, tuple] = {}
    for rank, (state, cost) in enumerate(costs):
        options = [("D", DELETE_COST, state)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for before, at in (("", state), ("I", TURN_TO[state])):
                so_far = extra + CHANGE_COST * len(before)
                options.append((before + "R", so_far + CHANGE_COST, TURN_TO[at]))
                if (at, initial) in KEPT_TO:
                    options.append((before + "K", so_far, KEPT_TO[at, initial]))
        for edits, more, to in options:
            way = (cost + more, rank, edits, state)
            ways[to] = min(way, ways.get(to, way))
    least = min(way[0] for way in ways.values())
    back, kept = bytearray(4), []
    for to, (cost, rank, edits, state) in ways.items():
        if cost - least <= LARGEST_LEAD:
            kept.append((rank, edits, to, cost - least))
            back[to] = state * len(EDITS) + EDITS.index(edits)
    return least, tuple((to, cost) for _, _, to, cost in sorted(kept)), bytes(back)


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.costs, self.base, self.back, self.spilled = ((START, 0),), 0, bytearray(), None

    def add(self, initial: str, fault: int) -> None:
        more, self.costs, back = advance(self.costs, initial, fault)
        self.base += more
        self.back += back
        if len(self.back) >= SPILL_BYTES:
            # scratch space of this task alone: it has no name and goes with the task
            self.spilled = self.spilled or tempfile.TemporaryFile()
            self.spilled.write(self.back)
            self.back.clear()

    def finish(self) -> tuple[int, str]:
        """The cost, and the letters of all edits."""
        ends = [(cost + CHANGE_COST * len(ENDINGS[state]), rank, state) for rank, (state, cost) in enumerate(self.costs)]
        cost, _, state = min(ends)
        parts = [ENDINGS[state]]
        for back in self._chunks():
            edits = []
            for at in range(len(back) - 4, -4, -4):
                state, edit = divmod(back[at + state], len(EDITS))
                edits.append(EDITS[edit])
            parts.append("".join(reversed(edits)))
        return self.base + cost, "".join(reversed(parts))

    def _chunks(self) -> Iterator[bytes]:
        yield bytes(self.back)
        if self.spilled:
            with self.spilled:
                for begin in range(self.spilled.tell() - SPILL_BYTES, -1, -SPILL_BYTES):
                    self.spilled.seek(begin)
                    yield self.spilled.read(SPILL_BYTES)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(begin, 1000).columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 50 + len(row[-1] or "")
        if chars > most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of every conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns count in order, those
    without a number first, equal ones by role and text. Null roles and texts count as one space. Each turn's
    first fault is counted: blank, duplicate (role and text have come before) or
    truncated (the text doesn't end a sentence). `gaps` counts missing turn numbers, `illegal`
    neighbours whose roles can't follow each other.

    `audit` has a letter for each edit, in order: K keeps a turn, R gives it the other role, D deletes it
    (blank and duplicate turns always go), I inserts an empty turn. R and I cost 2, D costs 3 and keeping a truncated
    turn 1. Of equally cheap repairs the first in alphabetical order is taken.

    Each conv_id of `conversations` gets a row even if it has no turns. A null conv_id is a conversation
    too. An empty table gives an empty result. One conversation is handled by one task, in
    constant memory but for four bytes a turn, which go to disk when they are many, and its audit.
    """
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in REPAIR.replace(",", "").split()[::2]])

    def repairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, members in groupby(rows, lambda r: r[0]):
            repair, counts, illegal, first, last, distinct, before = Repair(), [0] * 4, 0, None, None, 0, None
            for _, turn, initial, fault in members:
                if initial is None:
                    continue  # stands for the conversation itself
                repair.add(initial, fault)
                counts[fault] += 1
                illegal += before is not None and before + initial not in LEGAL
                before = initial
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            gaps = last - first + 1 - distinct if distinct else 0
            yield conv_id, gaps, *counts[1:], illegal, *repair.finish()

    ordered = with_faults(turns, conversations).sortWithinPartitions("conv_id", "turn", "role", "digest", "nth")
    rows = ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return rows.mapInArrow(lambda batches: _batches(repairs(_rows(batches)), schema), REPAIR)


def _in_order(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its turns."""
    filled = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.lit(None).cast("string").alias("audit"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    both = filled.unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", F.md5("text")).select("conv_id", "audit", "role", "text")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, members in groupby(rows, lambda r: r[0]):
        state, place = START, 0
        for edit in next(members)[1]:
            role, text = "", ""
            if edit != "I":
                _, _, role, text = next(members)
            if edit == "D":
                continue
            state = KEPT_TO[state, role[:1]] if edit == "K" else TURN_TO[state]
            yield conv_id, place, role if edit == "K" else ROLES[state], text
            place += 1


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after their `repairs`: conv_id, turn (from 0), role and text."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    rows = _in_order(turns, repairs)
    return rows.mapInArrow(lambda batches: _batches(_repaired(_rows(batches)), schema), "conv_id long, turn long, role string, text string")


def with_repaired_digest(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """`repairs` with the SHA-256 of each repaired conversation, written as lines of `role:text`."""
    schema = pa.schema([("id", pa.int64()), ("repaired_sha256", pa.string())])

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, members in groupby(_repaired(rows), lambda r: r[0]):
            value = hashlib.sha256()
            for _, place, role, text in members:
                value.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, value.hexdigest()

    found = _in_order(turns, repairs).mapInArrow(lambda batches: _batches(digests(_rows(batches)), schema), "id long, repaired_sha256 string")
    empty = F.lit(hashlib.sha256().hexdigest())
    joined = repairs.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
