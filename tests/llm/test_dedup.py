"""Deduplication of texts, passages, strings and lines against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import line_dedup, suffix_dedup
from cardwatch.llm.exact_dedup import PerfectHash, exact_dedup
from cardwatch.llm.jaccard_join import jaccard_groups
from cardwatch.llm.line_dedup import LEAST_CHARS, remove_repeated_lines
from cardwatch.llm.substring_dedup import WINDOW, parse_block, remove_repeated_passages
from cardwatch.llm.suffix_array import suffix_array
from cardwatch.llm.suffix_dedup import LENGTH, remove_repeated_strings
from tests.llm.rows import documents, frame, rows_of


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(5000))


def test_suffix_array_is_the_sorted_order():
    rng = random.Random(2)
    for _ in range(500):
        text = [rng.randrange(rng.choice((1, 2, 4))) for _ in range(rng.randint(0, 40))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("split", [None, 0, 20])
def test_exact_groups(spark, split):
    rows = documents()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    if split is None:
        found, expected = exact_dedup(frame(spark, rows)), {i for i, _ in rows}
    else:
        found = exact_dedup(frame(spark, rows[split:]), history=frame(spark, rows[:split]))
        expected = {i for i, _ in rows[split:]}
    want = sorted((i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g if i in expected)
    assert rows_of(found.drop("text_sha256")) == want


def test_repeated_passages(spark):
    rows = documents()
    split = [(t or "").split() for _, t in rows]
    count = Counter(tuple(w[i : i + WINDOW]) for w in split for i in range(len(w) - WINDOW + 1))
    want = []
    for (doc, _), w in zip(rows, split):
        gone = {j for i in range(len(w) - WINDOW + 1) if count[tuple(w[i : i + WINDOW])] > 1 for j in range(i, i + WINDOW)}
        want.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sum(x[2] for x in want) > 1000
    assert rows_of(remove_repeated_passages(frame(spark, rows))) == want


def test_first_sequence_of_a_block_recurs_within_a_piece():
    columns = {
        "sequences": np.array([5, 6, 9, 5, 6], np.uint64), "piece_key": np.array([1, 2]), "piece_start": np.array([0, 10], np.int32), "piece_size": np.array([2, 3], np.int32),
        "known_key": np.zeros(0, np.int64), "known_start": np.zeros(0, np.int32), "known_size": np.zeros(0, np.int32),
    }
    found = parse_block(pa.table({name: [values.tobytes()] for name, values in columns.items()}))
    factors = [(key, *divmod(factor, 1 << 32)) for key, factor in zip(*found.to_pydict().values())]
    assert factors == [(1, 0, WINDOW + 1), (2, 11, WINDOW + 1)]


def test_repeated_strings(spark):
    rows = documents()
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    want = []
    for (doc, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - LENGTH + 1):
            if count[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        want.append((doc, len(t), int(gone.sum()), runs, bytes(b for b, x in zip(t, gone) if not x)))
    assert want[5][2] == 700  # a text that repeats within itself
    assert [(*r[:4], bytes(r[4])) for r in rows_of(remove_repeated_strings(frame(spark, rows)))] == want


def test_pieces_that_repeat_whole_need_no_suffix_array(monkeypatch):
    rng = random.Random(12)
    passage = rng.randbytes(400).hex()[:400]  # made up, like the text around it
    texts = [rng.randbytes(150).hex() + passage + rng.randbytes(150).hex() for _ in range(3)]
    starts = [suffix_dedup.stretches(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[2].tolist() for t in texts]
    batch = pa.RecordBatch.from_pydict({"key": [1, 2, 3], "text": texts, "starts": pa.array(starts, pa.list_(pa.int32()))})
    sorted_bytes = []
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda text: sorted_bytes.append(len(text)) or suffix_array(text))
    found = suffix_dedup.compare_stretches(pa.Table.from_batches(suffix_dedup.texts_of(1)([batch])))
    covered = defaultdict(set)
    for key, span in zip(*found.to_pydict().values()):
        covered[key].update(range(span >> 32, (span >> 32) + span % (1 << 32)))
    assert covered == {key: set(range(300, 700)) for key in (1, 2, 3)}
    assert sum(sorted_bytes) == 0


@pytest.mark.parametrize("percent,size", [(90, 3), (80, 5)])
def test_similar_sets(spark, percent, size):
    rows = documents()
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    assert len(set(part.values())) < len(rows) - 20
    assert rows_of(jaccard_groups(frame(spark, rows), percent, size)) == sorted((i, len(sets[i]), part[i]) for i in sets)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_lines(spark, edits):
    rng = random.Random(edits)
    base = ["".join(rng.choices("abcé ", k=rng.randint(17, 28))) for _ in range(12)]

    def edited(line: str) -> str:
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "a", "bc"]) + line[at + rng.randint(0, 1) :]
        return line

    rows = [(i, "\n".join(edited(rng.choice(base)) for _ in range(4)) if i % 9 else None) for i in range(50)]
    lines = sorted({line for _, t in rows for line in (t or "").split("\n")})
    part = {line: line for line in lines}
    for a in lines:
        for b in lines:
            if part[a] != part[b] and min(len(a), len(b)) >= LEAST_CHARS and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits:
                old = part[a]
                part = {k: part[b] if v == old else v for k, v in part.items()}
    seen, want = set(), []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if part[line] not in seen and not seen.add(part[line])]
        want.append((i, len(own), len(own) - len(kept), "\n".join(kept)))
    assert rows_of(remove_repeated_lines(frame(spark, rows), edits)) == want


def test_segments_in_common_are_found_without_shuffling_all_again(spark, monkeypatch, capsys):
    rows, plans, stored = documents(), {}, line_dedup.stored

    def watched(df, job):
        df.explain()
        plans[job] = capsys.readouterr().out
        return stored(df, job)

    monkeypatch.setattr(line_dedup, "stored", watched)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        found = rows_of(remove_repeated_lines(frame(spark, rows)))
        assert "BroadcastHashJoin" in plans["line_dedup/shared"] and "SortMergeJoin" not in plans["line_dedup/shared"]
        monkeypatch.setattr(line_dedup, "BROADCAST_HASHES", 0)
        assert rows_of(remove_repeated_lines(frame(spark, rows))) == found
        assert "SortMergeJoin" in plans["line_dedup/shared"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("operator", [exact_dedup, remove_repeated_passages, remove_repeated_strings, jaccard_groups, remove_repeated_lines])
def test_empty_table_and_repeated_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    rows = [(1, "one two three"), (1, "one two three"), (None, "four"), (2, None)]
    assert operator(frame(spark, rows)).count() == len(rows)
