"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes decides where pieces end, so an edit only moves
the boundaries next to it. Each piece gives one character of a signature. The
block size, the average piece length, doubles with the text's length, and every
fingerprint carries the signatures of two neighbouring block sizes, so texts of
up to about double the length can be compared. Likeness is one minus the edit
distance of two signatures of the same block size, over the longer one's length.

A fingerprint reads ``block size:signature:signature at double size``. A signature
has at most 64 characters; the last one covers all that follows, however long.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
SMALLEST_BLOCK = 4
SIGNATURE = 64
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_AT_ONCE = 1 << 20


def _boundaries(data: np.ndarray, block: int) -> np.ndarray:
    """Ends of the pieces at ``block``: a superset of those at double that size."""
    found = []
    for start in range(0, len(data), _AT_ONCE):
        part = data[max(0, start - WINDOW + 1) : start + _AT_ONCE].astype(np.uint32)
        if len(part) < WINDOW:
            break
        rolling = np.zeros(len(part) - WINDOW + 1, dtype=np.uint32)
        for i in range(WINDOW):
            rolling = rolling * np.uint32(0x01000193) + part[i : i + len(rolling)]
        rolling = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        rolling ^= rolling >> np.uint32(13)
        hits = np.flatnonzero(rolling & np.uint32(block - 1) == 0)
        ends = hits + max(0, start - WINDOW + 1) + WINDOW
        found.append(np.stack([ends, (rolling[hits] & np.uint32(2 * block - 1) == 0).astype(np.int64)]))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)


def _signature(data: bytes, ends: np.ndarray, block: int) -> str:
    """One letter for each piece. Repetitive texts trigger everywhere or nowhere, so lengths have limits."""
    cuts = [0]
    for end in [*ends.tolist(), len(data)]:
        while end - cuts[-1] > 4 * block:
            cuts.append(cuts[-1] + 4 * block)
        if end - cuts[-1] >= block // 4:
            cuts.append(end)
        if len(cuts) > SIGNATURE:
            break
    cuts = cuts[:SIGNATURE]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    view = memoryview(data)
    return "".join(_LETTERS[zlib.crc32(view[a:b]) & 63] for a, b in zip(cuts, cuts[1:], strict=False))


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null and empty texts share one without signatures."""
    data = (text or "").encode("utf-8", "surrogatepass")
    block = SMALLEST_BLOCK
    while block * SIGNATURE < len(data):
        block *= 2
    ends, double = _boundaries(np.frombuffer(data, dtype=np.uint8), block)
    return f"{block}:{_signature(data, ends, block)}:{_signature(data, ends[double == 1], 2 * block)}"


def fingerprints(text: Column) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("string")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t) for t in texts], dtype=object)

    return hashed(text)


def likeness(one: Column, other: Column) -> Column:
    """Between 0 and 1 for two fingerprints; 0 when their block sizes aren't compatible."""
    a, b = F.split(one, ":"), F.split(other, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    same = F.greatest(alike(a[1], b[1]), F.when((F.length(a[2]) > 8) & (F.length(b[2]) > 8), alike(a[2], b[2])))
    return (
        F.when(one == other, 1.0)
        .when(size_a == size_b, same)
        .when(size_a == 2 * size_b, alike(a[1], b[2]))
        .when(size_b == 2 * size_a, alike(a[2], b[1]))
        .otherwise(0.0)
    )
