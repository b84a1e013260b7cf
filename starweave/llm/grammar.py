"""Re-Pair grammar compression of token ids, in whole-array steps.

Each round counts the neighbouring symbol pairs, gives the most frequent ones a
new symbol each and replaces them from left to right; later rounds pair the new
symbols again. The rules and the number of ids that each expands to are kept, so
any stretch of ids can be decoded without the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_COUNT = 12
LAST_ROOM = 256


@dataclass(frozen=True)
class Grammar:
    """Symbols from ``terminals`` upward stand for the two symbols of their rule."""

    terminals: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``end``, expanding only the symbols that hold them."""
        symbols = self.symbols.astype(np.int64)
        spans = np.ones(len(symbols), dtype=np.int64)
        composed = symbols >= self.terminals
        spans[composed] = self.lengths[symbols[composed] - self.terminals]
        ends = np.cumsum(spans)
        total = int(ends[-1]) if len(ends) else 0
        end = total if end is None else min(end, total)
        if start >= end:
            return np.zeros(0, dtype=np.int64)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
        offset = int(ends[first] - spans[first])
        symbols = symbols[first:last]
        while (composed := symbols >= self.terminals).any():
            where = np.flatnonzero(composed)
            pairs = self.rules[symbols[where] - self.terminals]
            at = where + np.arange(len(where))
            symbols = np.repeat(symbols, 1 + composed)
            symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
        return symbols[start - offset : end - offset]


def _frequent_pairs(keys: np.ndarray, room: int) -> np.ndarray:
    """The sorted keys of at most ``room`` pairs, the most frequent of those that reach the least count."""
    ordered = np.sort(keys)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    chosen = np.flatnonzero(counts >= LEAST_COUNT)
    if len(chosen) > room:
        chosen = np.sort(chosen[np.argpartition(counts[chosen], -room)[-room:]])
    return ordered[starts[chosen]]


def compress(ids: np.ndarray, terminals: int, most_rules: int) -> Grammar:
    """Build the grammar of ``ids``, all below ``terminals``; it has at most ``most_rules`` rules.

    Rounds go on until no pair reaches the least count or there is no room for rules.
    """
    symbols = ids.astype(np.uint32)
    rules, lengths = [np.zeros((0, 2), dtype=np.int64)], np.zeros(0, dtype=np.int64)
    bits = (terminals + most_rules - 1).bit_length()
    kind = np.uint32 if bits <= 16 else np.uint64  # the smaller keys sort faster
    while len(symbols) > 1 and len(lengths) < most_rules:
        # Later rounds need room too, for pairs of the new symbols.
        room = most_rules - len(lengths)
        room = room if room <= LAST_ROOM else room // 2
        keys = symbols[:-1].astype(kind) << kind(bits) | symbols[1:].astype(kind)
        chosen = _frequent_pairs(keys, room)
        if not len(chosen):
            break
        begins_pair = np.zeros(terminals + len(lengths), dtype=bool)
        begins_pair[chosen >> kind(bits)] = True
        at = np.flatnonzero(begins_pair[symbols[:-1]])
        number = np.minimum(np.searchsorted(chosen, keys[at]), len(chosen) - 1)
        same = chosen[number] == keys[at]
        at, number = at[same], number[same]
        # Of overlapping pairs every second one is replaced, counted from the left.
        begins = np.concatenate(([True], np.diff(at) != 1))
        order = np.arange(len(at))
        first = np.maximum.accumulate(np.where(begins, order, 0))
        free = (order - first) % 2 == 0
        at, number = at[free], number[free]
        # At least half of all places are free, so some pair keeps half the least count. Others wait.
        used = np.bincount(number, minlength=len(chosen)) >= LEAST_COUNT // 2
        kept = used[number]
        at, number = at[kept], (np.cumsum(used) - 1)[number[kept]]
        chosen = chosen[used]
        pairs = np.stack((chosen >> kind(bits), chosen & kind((1 << bits) - 1)), axis=1).astype(np.int64)
        symbols[at] = terminals + len(lengths) + number
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        known = np.concatenate((np.ones(1, dtype=np.int64), lengths))
        spans = known[np.maximum(pairs - terminals + 1, 0)].sum(axis=1)
        rules.append(pairs)
        lengths = np.concatenate((lengths, spans))
    return Grammar(terminals, symbols, np.concatenate(rules), lengths)
