"""Names that differ by one or two typing errors.

Comparing every name with every other one is out of reach, so names meet through keys that
two similar ones must share:

- short names through what is left of them after up to two letters are deleted. Names that share
  such a rest are nearly always similar, so few pairs are compared in vain;
- names of more than ``SHORT`` letters, which have too many rests, through thirds: two errors leave
  one third of the shorter name unharmed, moved by at most two places.

Keys only propose pairs. The edit distance decides, so no similar pair is lost and no other one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import fold_text

MOST_EDITS = 2
# Longest name, in code points, that meets others through deletions (741 keys at most).
SHORT = 36


def _rests(name: Column) -> Column:
    """Hashes of the name without any two, one or none of its letters.

    The name is thought to end with two empty places, so that taking out two places covers all three cases.
    """
    n = F.length(name)

    def without(i: Column, j: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, j - i - 1), F.substring(name, j + 1, n)))

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.transform(F.sequence(i + 1, n + 2), lambda j: without(i, j))))
    )


def _third(name: Column, length: Column, third: int, moved: int = 0) -> Column:
    """Hash of a third of a name of ``length`` letters, looked for ``moved`` places away from where it belongs."""
    start, end = F.floor(length * third / 3).cast("int"), F.floor(length * (third + 1) / 3).cast("int")
    return F.xxhash64(length, F.lit(third), F.substring(name, start + 1 + moved, end - start))


def _close(pairs: DataFrame) -> DataFrame:
    """The pairs within the edit distance, each once, the smaller name first."""
    ordered = pairs.select(F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b"))
    edits = F.levenshtein("name_a", "name_b", MOST_EDITS)
    return ordered.withColumn("edits", edits).where(F.col("edits").between(1, MOST_EDITS))


def similar_pairs(names: DataFrame) -> DataFrame:
    """(name_a, name_b, edits) for all pairs of the distinct texts in ``name`` that are one or two edits apart."""
    name, n = F.col("name"), F.length("name")
    # The longest short name may resemble one that is two letters longer.
    rests = names.where(n <= SHORT + MOST_EDITS).select("name", F.explode(_rests(name)).alias("key"))
    short = rests.withColumnRenamed("name", "x").join(rests.withColumnRenamed("name", "y"), "key").where("x < y")

    long = names.where(n > SHORT)
    own = long.select(name.alias("x"), F.explode(F.array(*[_third(name, n, t) for t in range(3)])).alias("key"))
    looked_for = [
        _third(name, n - shorter, third, moved)
        for shorter in range(MOST_EDITS + 1)
        for third in range(3)
        for moved in range(-MOST_EDITS, MOST_EDITS + 1)
        if third or moved >= 0  # nothing lies before a name's start
    ]
    sought = long.select(name.alias("y"), F.explode(F.array_distinct(F.array(*looked_for))).alias("key"))
    return _close(short).unionByName(_close(own.join(sought, "key").where("x != y"))).distinct()


def similar_customer_names(customers: DataFrame) -> DataFrame:
    """Pairs of folded customer names one or two edits apart, with their members and common birthdays.

    ``customers`` has one row per member. A name's distinct birthdays are a bounded set, however many members share it.
    """
    names = (
        customers.select(fold_text("customer_name").alias("name"), "customer_birthday")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("members"), F.collect_set("customer_birthday").alias("birthdays"))
    )
    a, b = (names.select(*[F.col(c).alias(f"{c}_{side}") for c in names.columns]) for side in "ab")
    return similar_pairs(names.select("name")).join(a, "name_a").join(b, "name_b").select(
        "name_a",
        "name_b",
        "edits",
        "members_a",
        "members_b",
        F.size(F.array_intersect("birthdays_a", "birthdays_b")).cast("long").alias("shared_birthdays"),
    )
