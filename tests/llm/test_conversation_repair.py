"""Repairs of made-up conversations against every possible sequence of edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from cardwatch.llm import conversation_repair
from cardwatch.llm.conversation_repair import Repair, conversation_repairs, repaired_turns, with_repaired_digest

TURNS = "conv_id long, turn long, role string, text string, audit string, nth int, fault string"
GOOD = re.compile(r"(s?(ua)+)?")
EMPTY = hashlib.sha256().hexdigest()


def cheapest(roles: str, faults: list[int]) -> tuple[int, str]:
    """Tries all edits of each turn, with up to two turns put in at every place."""
    inserted = ["", "u", "a", "ua", "au"]
    best = (99, "")
    for own in itertools.product("DKua", repeat=len(roles)):
        if any(f in (1, 2) and e != "D" for f, e in zip(faults, own, strict=True)):
            continue
        base = sum({"D": 3, "K": 0}.get(e, 2) + (f == 3 and e != "D") for f, e in zip(faults, own, strict=True))
        kept = ["" if e == "D" else r if e == "K" else e for r, e in zip(roles, own, strict=True)]
        letters = [e if e in "DK" else "R" for e in own]
        for more in itertools.product(inserted, repeat=len(roles) + 1):
            cost = base + 2 * sum(map(len, more))
            if cost <= best[0] and GOOD.fullmatch("".join(a + b for a, b in zip(more, kept + [""], strict=True))):
                audit = "".join("I" * len(a) + b for a, b in zip(more, letters + [""], strict=True))
                best = min(best, (cost, audit))
    return best


def test_cheapest_edits_equal_all_edits_tried():
    rng = random.Random(3)
    for _ in range(60):
        roles = "".join(rng.choices("suax", weights=[2, 4, 4, 1], k=rng.randint(0, 3)))
        faults = rng.choices([0, 1, 2, 3], weights=[5, 1, 1, 2], k=len(roles))
        repair = Repair()
        for role, fault in zip(roles, faults, strict=True):
            repair.add(role, fault)
        assert repair.finish() == cheapest(roles, faults), (roles, faults)


def test_backpointers_of_a_long_conversation_are_spilled(monkeypatch):
    rng = random.Random(4)
    turns = [(rng.choice("sua"), rng.choice([0, 0, 1, 3])) for _ in range(5_000)]
    results = []
    for limit in (1 << 24, 64):
        monkeypatch.setattr(conversation_repair, "SPILL_BYTES", limit)
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        results.append(repair.finish())
    assert results[0] == results[1] and len(results[0][1]) >= len(turns)


@pytest.fixture(scope="module")
def turns(spark):
    # chat turns made up for the test
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "no end"), (2, None, "assistant", " \n"),
        (3, 5, None, None), (3, 5, "user", ""), (4, 1, "assistant", "First."), (4, 2, "user", "Last?"), (None, 1, "user", "Lost."),
    ]
    return spark.createDataFrame([(*r, "a", 1, "f") for r in rows], TURNS).repartition(3)


def test_faults_repairs_and_results(spark, turns):
    everyone = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, 9, None)], "conv_id long")
    repairs = conversation_repairs(turns, everyone)
    found = {r[0]: tuple(r)[1:] for r in with_repaired_digest(turns, repairs).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!")),
        2: (2, 1, 1, 1, 1, 7, "DKDK", digest("user:One.", "assistant:no end")),
        3: (0, 2, 0, 0, 1, 6, "DD", EMPTY),
        4: (0, 0, 0, 0, 0, 4, "IKKI", digest("user:", "assistant:First.", "user:Last?", "assistant:")),
        9: (0, 0, 0, 0, 0, 0, "", EMPTY),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Lost.", "assistant:")),
    }
    texts = sorted(tuple(r) for r in repaired_turns(turns, repairs).where("conv_id = 2").collect())
    assert texts == [(2, 0, "user", "One."), (2, 1, "assistant", "no end")]


def test_no_turns(spark, turns):
    none = turns.limit(0)
    assert conversation_repairs(none).count() == 0
    assert repaired_turns(none, conversation_repairs(none)).count() == 0
