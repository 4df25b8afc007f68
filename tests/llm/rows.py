"""Document rows made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, key string, id long, shard int, token string, part string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n)]


def documents(seed: int = 1) -> list[tuple[int, str | None]]:
    """Texts with shared passages, copies, near copies, repeated lines, nulls, empty and long texts."""
    rng = random.Random(seed)
    passages = [" ".join(words(rng, 60)) for _ in range(6)]
    texts: list[str | None] = [None, "", " \t\n", "a", "A b", "=" * 700, " ".join(words(rng, 15_000)), "x\n\n\nx\ny"]
    for i in range(40):
        own = words(rng, rng.randint(5, 80))
        texts.append(" ".join(own[:10]) + " " + rng.choice(passages) + rng.choice([" ", "\n", "  "]) + " ".join(own[10:]))
        if i % 4 == 0:
            copy = texts[-1].split(" ")
            copy[rng.randrange(len(copy))] = "changed"
            texts += [" ".join(copy), texts[-1], texts[-1].replace(" ", "\n")]
    return list(enumerate(texts))


def frame(spark, rows):
    """The rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, 2, "t", None) for i, t in rows], SCHEMA).repartition(3)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())
