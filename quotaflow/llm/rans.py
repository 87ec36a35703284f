"""Static range asymmetric numeral system for token ids, many interleaved lanes at a time.

A frequency table gives each id a share of 2**BITS slots, or of more if there are very many ids. A lane is one coder
state; lane ``i`` of a block codes ids ``i``, ``i + lanes``, ``i + 2 * lanes``
and so on, so that numpy advances all lanes together. States stay in
[2**31, 2**63); the 32-bit words that they shed are kept in decoding order.
"""

from __future__ import annotations

import numpy as np

BITS = 18
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order and their slots, one at least each. They add up to a power of two, twice the ids or more."""
    symbols, counts = np.unique(ids, return_counts=True)
    size = 1 << max(BITS, len(symbols).bit_length() + 1)
    slots = np.maximum(1, counts * size // max(1, counts.sum()))
    excess = int(slots.sum()) - size
    order = np.argsort(-slots, kind="stable")
    while excess and len(symbols):
        # What rounding left over goes to, or comes from, the most frequent ids.
        if excess < 0:
            slots[order[0]] -= excess
            break
        spare = np.minimum(slots[order] // 2, excess)
        taken = np.minimum(spare, np.maximum(0, excess - np.concatenate([[0], np.cumsum(spare)[:-1]])))
        slots[order] -= taken
        excess -= int(taken.sum())
    return symbols, slots


class Table:
    """A frequency table in the forms that coding and decoding look up."""

    def __init__(self, symbols: np.ndarray, slots: np.ndarray):
        self.symbols = symbols
        self.slots = slots.astype(np.uint64)
        self.first = np.concatenate([[0], np.cumsum(slots)[:-1]]).astype(np.uint64) if len(slots) else self.slots
        self.bits = np.uint64(max(0, int(slots.sum()).bit_length() - 1))
        self.at_slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), slots)


def encode(ids: np.ndarray, table: Table, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Checkpoint (a state per lane, from which decoding begins) and the words of one block."""
    index = np.searchsorted(table.symbols, ids)
    states = np.full(lanes, LOW, np.uint64)
    words = []
    for start in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        at = index[start : start + lanes]
        slots = table.slots[at]
        x = states[: len(at)]
        full = x >= slots << np.uint64(63) - table.bits
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> WORD, x)
        high, low = np.divmod(x, slots)
        states[: len(at)] = (high << table.bits) + low + table.first[at]
    return states, np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")


def decode(n: int, states: np.ndarray, words: np.ndarray, table: Table) -> np.ndarray:
    """The ``n`` ids of one block."""
    states, lanes, at = states.astype(np.uint64), len(states), 0
    ids = np.empty(n, table.symbols.dtype)
    for start in range(0, n, lanes):
        x = states[: n - start]
        slot = x & np.uint64((1 << int(table.bits)) - 1)
        symbol = table.at_slot[slot]
        ids[start : start + lanes] = table.symbols[symbol]
        x = table.slots[symbol] * (x >> table.bits) + slot - table.first[symbol]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << WORD) | words[at : at + len(short)]
        at += len(short)
        states[: len(x)] = x
    return ids
