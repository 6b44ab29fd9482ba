"""Static range asymmetric numeral system over token ids, for many blocks at once.

Every block has four interleaved states and shares one word stream among them.
Blocks are independent, so numpy codes thousands of them in step and a reader may
begin at any block.
"""

from __future__ import annotations

import numpy as np

LANES = 4
SCALE = 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
SHIFT = np.uint64(SCALE)


class FrequencyTable:
    """Shares of 2**SCALE slots for each id in proportion to its count, at least one for each that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        spare = (1 << SCALE) - len(ids)
        if spare < 0:
            raise ValueError(f"at most {1 << SCALE} different ids can be coded")
        slots = 1 + (counts.astype(np.float64) * spare / max(counts.sum(), 1)).astype(np.int64)
        if len(ids):
            slots[np.argmax(slots)] += (1 << SCALE) - slots.sum()
        size = int(ids.max()) + 1 if len(ids) else 1
        self.share, self.before = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.share[ids] = slots
        self.before[ids] = np.cumsum(slots) - slots
        self.owner = np.repeat(ids, slots)
        self.filler = int(ids[np.argmax(slots)]) if len(ids) else 0


def side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps of each block, the blocks from longest to shortest, and how many are active at each step."""
    steps = -(-lengths // LANES)
    order = np.argsort(-steps, kind="stable")
    active = np.searchsorted(-steps[order], -np.arange(steps.max() if len(steps) else 0), side="left")
    return steps, order, active


def padded_places(lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row of each block in a table of LANES columns, and where each id stands in it."""
    rows = np.cumsum(steps) - steps
    begins = np.cumsum(lengths) - lengths
    return rows, np.arange(lengths.sum()) + np.repeat(rows * LANES - begins, lengths)


def encode(ids: np.ndarray, lengths: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all blocks in turn, the number of words of each, and the states a reader begins with."""
    steps, order, active = side_by_side(lengths)
    rows, places = padded_places(lengths, steps)
    cells = np.full(int(steps.sum()) * LANES, table.filler)
    cells[places] = ids
    cells = cells.reshape(-1, LANES)
    rows = rows[order]
    states = np.full((len(lengths), LANES), LOWEST)
    words, owners = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for step in range(len(active) - 1, -1, -1):
        count = active[step]
        symbols = cells[rows[:count] + step]
        share, state = table.share[symbols], states[:count]
        full = state >= share << np.uint64(63 - SCALE)
        if full.any():
            block, lane = np.nonzero(full[:, ::-1])
            lane = LANES - 1 - lane
            words.append(state[block, lane].astype(np.uint32))
            owners.append(block)
            state = np.where(full, state >> WORD, state)
        whole = state // share
        states[:count] = (whole << SHIFT) + (state - whole * share) + table.before[symbols]
    stream, owner = np.concatenate(words)[::-1], order[np.concatenate(owners)[::-1]]
    back = np.empty_like(states)
    back[order] = states
    return stream[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths)), back


def decode(words: np.ndarray, word_counts: np.ndarray, states: np.ndarray, lengths: np.ndarray,
           table: FrequencyTable) -> np.ndarray:
    """The ids of all blocks in turn."""
    steps, order, active = side_by_side(lengths)
    rows, places = padded_places(lengths, steps)
    cells = np.zeros((int(steps.sum()), LANES), np.int64)
    words = np.append(words, 0).astype(np.uint64)
    states, rows = states[order], rows[order]
    reader = (np.cumsum(word_counts) - word_counts)[order]
    for step, count in enumerate(active):
        state = states[:count]
        slot = state & np.uint64((1 << SCALE) - 1)
        symbols = table.owner[slot.astype(np.int64)]
        cells[rows[:count] + step] = symbols
        state = table.share[symbols] * (state >> SHIFT) + slot - table.before[symbols]
        low = state < LOWEST
        taken = np.cumsum(low, axis=1)
        place = np.minimum(reader[:count, None] + taken - 1, len(words) - 1)
        states[:count] = np.where(low, (state << WORD) | words[place], state)
        reader[:count] += taken[:, -1]
    return cells.reshape(-1)[places]
