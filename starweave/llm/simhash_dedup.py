"""Near-duplicate documents by SimHash, linked at a small bit distance.

A document's 64-bit fingerprint takes the majority of every bit over the hashes
of all its word shingles. Linking works on distinct fingerprints only:

1. Embed each fingerprint as its bit counts in segments of three bits.
   The Manhattan distance of two embeddings never exceeds the bit distance.
2. Range-join on that grid: fingerprints at Manhattan distance two or less share
   a grid point at most one step from both, so each visits its own point and its
   neighbours. Fingerprints that meet no other one there have no partner.
3. Verify the rest exactly: two fingerprints differ in at most two bits exactly
   when one common value differs from each in at most one bit. All fingerprints
   around such a value link to the smallest, so no group is expanded into pairs.

Every step is linear in the number of distinct fingerprints. Null and empty
texts have the fingerprint zero and link like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.rows import keep_ids
from starweave.operators.components import component_stars
from starweave.session import ensure_checkpoint_dir

# First bit and size of each segment.
SEGMENTS = [(start, min(3, 64 - start)) for start in range(0, 64, 3)]
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, _HASHES_AT_ONCE):
        part = words[start : start + _HASHES_AT_ONCE + size - 1]
        shingles = zip(*(part[i:] for i in range(size)), strict=False)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) for every row, from its whole text."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _segment_counts(value: Column) -> Column:
    """Bit counts of all segments, packed into one number of two bits each."""
    packed = F.lit(0).cast("long")
    for i, (start, size) in enumerate(SEGMENTS):
        segment = F.shiftrightunsigned(value, start).bitwiseAND((1 << size) - 1)
        packed = packed + F.shiftleft(F.bit_count(segment).cast("long"), 2 * i)
    return packed


def _grid_points(counts: Column) -> Column:
    """The embedding's own grid point and every point one step away."""
    steps = [counts]
    for i, (_, size) in enumerate(SEGMENTS):
        here, one = F.shiftrightunsigned(counts, 2 * i).bitwiseAND(3), F.lit(1 << 2 * i).cast("long")
        steps += [F.when(here < size, counts + one), F.when(here > 0, counts - one)]
    return F.array_compact(F.array(*steps))


def _one_bit_around(value: Column) -> Column:
    flips = [value]
    for bit in range(64):
        mask = 1 << bit
        flips.append(value.bitwiseXOR(F.lit(mask if bit < 63 else -(1 << 63))))
    return F.array(*flips)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints within chains of two bits or fewer."""
    points = distinct.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts")).select(
        "fingerprint", F.explode(_grid_points(F.col("counts"))).alias("point")
    )
    shared = points.groupBy("point").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    near = points.join(shared, "point", "left_semi").select("fingerprint").distinct()
    around = near.select("fingerprint", F.explode(_one_bit_around(F.col("fingerprint"))).alias("centre"))
    smallest = around.groupBy("centre").agg(
        F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 1)
    linked = around.join(smallest, "centre").where(F.col("fingerprint") != F.col("b"))
    return linked.select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id it is linked to.

    Fingerprints link at two or fewer differing bits, and links chain. Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, one
    row per row of ``docs``, whatever other columns it has.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, shingle_words).checkpoint(eager=True)
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    stars = component_stars(fingerprint_links(first.select("fingerprint")))
    rooted = first.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marks.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, with all their columns."""
    found = near_duplicates(docs, shingle_words)
    return keep_ids(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))
