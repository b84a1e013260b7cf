"""Static binary-fuse filters over 64-bit keys, built and probed with numpy.

A filter of n keys is an array of about 1.13 n sixteen-bit cells. A key maps to
three cells in neighbouring segments whose exclusive-or equals the key's own
fingerprint, so every stored key is found and a foreign key passes with
probability 2^-16. Keys are placed by peeling: a cell used by a single
remaining key settles that key, whole layers of such cells at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_MIX2 = np.uint64(0xC4CEB9FE1A85EC53)
_S33 = np.uint64(33)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> _S33)) * _MIX
    h = (h ^ (h >> _S33)) * _MIX2
    return h ^ (h >> _S33)


@dataclass(frozen=True)
class FuseFilter:
    """A built filter: plain values that fit one table row."""

    seed: int
    segment: int
    segments: int
    cells: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every stored key, and for one foreign key in 65,536."""
        if not len(self.cells):
            return np.zeros(len(keys), dtype=bool)
        slots, marks = _places(keys.astype(np.uint64), self.seed, self.segment, self.segments)
        return (self.cells[slots[0]] ^ self.cells[slots[1]] ^ self.cells[slots[2]]) == marks


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each key's three cells, and its fingerprint."""
    h = _mix(keys, seed)
    low = np.uint64(segment - 1)
    # The high half of h picks the first segment; three other bit ranges pick the cells.
    start = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    again = _mix(h, 1)
    slots = [
        ((start + np.uint64(i)) * np.uint64(segment) + ((again >> np.uint64(20 * i)) & low)).astype(np.int64)
        for i in range(3)
    ]
    return slots, (h & np.uint64(0xFFFF)).astype(np.uint16)


def build(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of keys; repeated keys count once, no keys give an empty filter."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return FuseFilter(0, 1, 0, np.zeros(0, dtype=np.uint16))
    segment = min(1 << 18, 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += 1 + segments // 8
        slots, marks = _places(keys, seed, segment, segments)
        layers = _peel(slots, n, (segments + 2) * segment)
        if layers is None:
            continue
        cells = np.zeros((segments + 2) * segment, dtype=np.uint16)
        for own, members in reversed(layers):
            value = marks[members]
            for s in slots:
                value = value ^ cells[s[members]]
            cells[own] = value  # the own cell is still zero, so it drops out of the sum
        return FuseFilter(seed, segment, segments, cells)
    raise RuntimeError("no seed placed every key")


def _peel(slots: list[np.ndarray], n: int, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of (cell, key) in the order they come free, or None when a core is left."""
    counts = np.zeros(size, dtype=np.int64)
    sums = np.zeros(size, dtype=np.int64)
    numbers = np.arange(n)
    for s in slots:
        np.add.at(counts, s, 1)
        np.add.at(sums, s, numbers)
    layers, left = [], n
    single = np.flatnonzero(counts == 1)
    while len(single):
        members, first = np.unique(sums[single], return_index=True)
        layers.append((single[first], members))
        left -= len(members)
        touched = []
        for s in slots:
            np.subtract.at(counts, s[members], 1)
            np.subtract.at(sums, s[members], members)
            touched.append(s[members])
        touched = np.unique(np.concatenate(touched))
        single = touched[counts[touched] == 1]
    return None if left else layers
