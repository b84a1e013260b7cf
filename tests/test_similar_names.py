"""Names one or two edits apart, against comparing every pair."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from starweave.operators.similar_names import SHORT, similar_customer_names, similar_pairs


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def made_up_names() -> list[str]:
    """Random names and misspelt copies: empty, very short, around the length where keys change, long, beyond ASCII."""
    rng = random.Random(5)
    names = {"", "a", "ab", "é", "李小", "李大龙", "😀x"}
    for length in [1, 2, 3, 5, 9, SHORT - 2, SHORT - 1, SHORT, SHORT + 1, SHORT + 2, SHORT + 3, 90] * 3:
        name = [rng.choice("abcé李") for _ in range(length)]
        names.add("".join(name))
        for _ in range(4):
            copy = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randint(0, len(copy))
                copy[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "ß"])
            names.add("".join(copy))
    return sorted(names)


def test_similar_pairs_equal_brute_force(spark):
    names = made_up_names()
    want = {(a, b, d) for a, b in itertools.combinations(names, 2) if abs(len(a) - len(b)) <= 2 and 1 <= (d := edit_distance(a, b)) <= 2}
    got = [tuple(r) for r in similar_pairs(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert any(len(a) > SHORT + 2 for a, _, _ in want) and any(len(a) <= 2 for a, _, _ in want)


def test_members_and_birthdays_of_both_names(spark):
    # Made-up customers; case and white space at the ends don't matter.
    day, other = dt.date(1990, 1, 1), dt.date(1991, 2, 2)
    rows = [("Ann Lee", day), (" ann lee", other), ("ANN LEE", None), ("Anne Lee", day), ("anne lee", day), ("Bob", None), ("Bo", None)]
    got = similar_customer_names(spark.createDataFrame(rows, "customer_name string, customer_birthday date"))
    assert sorted(map(tuple, got.collect())) == [("ann lee", "anne lee", 1, 3, 2, 1), ("bo", "bob", 1, 1, 1, 0)]
    assert similar_customer_names(spark.createDataFrame([], "customer_name string, customer_birthday date")).isEmpty()
