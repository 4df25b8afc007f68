"""Range coding of token ids with a static table (an asymmetric numeral system).

A run of ids is coded by `LANES` coders that take turns: id t belongs to lane
t % LANES. A lane's state is a 64-bit number; when it grows too large, its lower
32 bits go out as a word. The words of all lanes share one stream. Every
`CHECKPOINT_STEPS` turns the lanes' states and the place in the stream are noted,
so decoding can begin there: all stretches between checkpoints are decoded at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 64
CHECKPOINT_STEPS = 256
SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
WORD = np.uint64(32)
LOWEST = np.uint64(1 << 32)  # a state below this takes in a word


@dataclass
class Frequencies:
    """Shares of the ids that occur, in units of 1 / SCALE; every one has at least one unit."""

    ids: np.ndarray  # ascending, uint32
    shares: np.ndarray  # uint32, SCALE in all

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        counts = np.bincount(ids)
        present = np.flatnonzero(counts)
        if len(present) > SCALE // 2:
            raise ValueError(f"{len(present)} different ids in one table; at most {SCALE // 2} fit")
        shares = counts[present] * (SCALE - len(present)) // max(len(ids), 1) + 1
        if len(present):
            shares[shares.argmax()] += SCALE - shares.sum()
        return cls(present.astype(np.uint32), shares.astype(np.uint32))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.shares, dtype=np.uint64) - self.shares


@dataclass
class Coded:
    """One coded run of ids."""

    length: int
    words: np.ndarray  # uint32
    states: np.ndarray  # uint64, LANES for each checkpoint
    places: np.ndarray  # uint32: words taken before each checkpoint


def encode_runs(runs: list[np.ndarray], table: Frequencies) -> list[Coded]:
    """Each run coded on its own, all of them side by side. Every id must be in the table."""
    order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))  # the runs still going are always the first ones
    steps = np.array([-(-len(runs[i]) // LANES) for i in order], np.int64)
    if not len(steps) or not steps[0]:
        return [Coded(0, np.zeros(0, np.uint32), np.zeros(0, np.uint64), np.zeros(0, np.uint32)) for _ in runs]
    share, start = table.shares.astype(np.uint64), table.starts()
    filler = table.ids[table.shares.argmax()]  # completes a run's last turn
    padded = np.concatenate([np.append(runs[i], np.full(-len(runs[i]) % LANES, filler)) for i in order])
    place = np.zeros(int(table.ids[-1]) + 1, np.int32)
    place[table.ids] = np.arange(len(table.ids))
    symbols = place[padded].reshape(-1, LANES)
    first = np.cumsum(steps) - steps
    state = np.full((len(runs), LANES), LOWEST)
    sent = np.zeros((steps[0], len(runs)), np.uint32)
    words, owners, noted = [], [], [[] for _ in runs]
    going = np.searchsorted(-steps, -np.arange(steps[0]), "left")  # runs with more than that many turns
    for step in range(steps[0] - 1, -1, -1):
        n = going[step]
        now = symbols[first[:n] + step]
        x, f = state[:n].ravel(), share[now].ravel()  # a view of the states
        full = np.flatnonzero((x >> np.uint64(64 - SCALE_BITS)) >= f)
        large = x[full]
        words.append(large.astype(np.uint32))  # the lower half
        x[full] = large >> WORD
        owners.append(full // LANES)
        sent[step, :n] = np.bincount(owners[-1], minlength=n)
        # x = x // f * SCALE + x % f + start
        x += x // f * (np.uint64(SCALE) - f) + start[now].ravel()
        if step % CHECKPOINT_STEPS == 0:
            for i in range(n):
                noted[i].append(state[i].copy())
    owner = np.concatenate(owners[::-1])
    stream = np.concatenate(words[::-1])[np.argsort(owner, kind="stable")]
    cuts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(runs))))
    before = np.cumsum(sent, axis=0, dtype=np.uint32) - sent
    coded: list[Coded] = [None] * len(runs)
    for k, i in enumerate(order):
        states = np.concatenate(noted[k][::-1]) if noted[k] else np.zeros(0, np.uint64)
        coded[i] = Coded(len(runs[i]), stream[cuts[k] : cuts[k + 1]], states, before[: steps[k] : CHECKPOINT_STEPS, k])
    return coded


def decode_runs(coded: list[Coded], table: Frequencies) -> list[np.ndarray]:
    """The ids of each run; fails if a stretch doesn't end in the state its next checkpoint has."""
    turns = [-(-c.length // LANES) for c in coded]
    stretches = [(min(CHECKPOINT_STEPS, n - at), i, k) for i, n in enumerate(turns) for k, at in enumerate(range(0, n, CHECKPOINT_STEPS))]
    if not stretches:
        return [np.zeros(0, np.uint32) for _ in coded]
    stretches.sort(key=lambda s: -s[0])
    length = np.array([s[0] for s in stretches])
    offset = np.cumsum([0] + [len(c.words) for c in coded])
    stream = np.concatenate([c.words for c in coded] + [np.zeros(1, np.uint32)]).astype(np.uint64)
    at = np.array([offset[i] + coded[i].places[k] for _, i, k in stretches], np.int64)
    state = np.stack([coded[i].states[k * LANES : (k + 1) * LANES] for _, i, k in stretches])
    share, start = table.shares.astype(np.uint64), table.starts()
    owner_of = np.repeat(np.arange(len(table.ids), dtype=np.int32), table.shares)
    found = np.empty((length[0], len(stretches), LANES), np.int32)
    going = np.searchsorted(-length, -np.arange(length[0]), "left")
    for step in range(length[0]):
        n = going[step]
        x = state[:n].ravel()
        slot = x & np.uint64(SCALE - 1)
        now = owner_of[slot.view(np.int64)]
        found[step, :n] = now.reshape(n, LANES)
        x[:] = share[now] * (x >> np.uint64(SCALE_BITS)) + (slot - start[now])
        short = np.flatnonzero(x < LOWEST)
        run = short // LANES
        taken = np.bincount(run, minlength=n)
        places = (at[:n] - np.cumsum(taken) + taken)[run] + np.arange(len(run))
        x[short] = (x[short] << WORD) | stream[np.minimum(places, len(stream) - 1)]
        at[:n] += taken
    out = [np.empty(n * LANES, np.uint32) for n in turns]
    for j, (n, i, k) in enumerate(stretches):
        follows = coded[i].states[(k + 1) * LANES : (k + 2) * LANES]
        if not (state[j] == (follows if len(follows) else LOWEST)).all():
            raise ValueError("a coded run is damaged")
        begin = k * CHECKPOINT_STEPS * LANES
        out[i][begin : begin + n * LANES] = table.ids[found[:n, j].ravel()]
    return [ids[: c.length] for ids, c in zip(out, coded, strict=True)]
