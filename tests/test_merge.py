"""The generic merge and change detection against hand-built tables, including NULLs."""

from __future__ import annotations

import pytest

from starweave.operators.merge import DuplicateKeyError, detect_changes, merge_upsert

SCHEMA = "k bigint, addr string, born string, note string"


def test_merge_updates_inserts_and_keeps(spark):
    # Made-up members: 1 is updated (its address becomes NULL), 2 is untouched, 3 is new.
    target = spark.createDataFrame([(1, "A", "x", "n1"), (2, "B", "y", "n2")], SCHEMA)
    source = spark.createDataFrame([(1, None, "x2"), (3, "C", "z")], "k bigint, addr string, born string")
    got = sorted(merge_upsert(target, source, ["k"], ["addr", "born"]).collect())
    assert [tuple(r) for r in got] == [(1, None, "x2", "n1"), (2, "B", "y", "n2"), (3, "C", "z", None)]


def test_merge_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "A", "x", "n")], SCHEMA)
    source = spark.createDataFrame([(1, "B", "x"), (1, "C", "x")], "k bigint, addr string, born string")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, source, ["k"], ["addr"])


def test_detect_changes_treats_null_as_equal(spark):
    target = spark.createDataFrame([(1, None, "x", "n"), (2, "B", "y", "n")], SCHEMA)
    source = spark.createDataFrame([(1, None, "x"), (2, "B", None), (3, "C", "z")], "k bigint, addr string, born string")
    got = {r["k"]: r["change"] for r in detect_changes(target, source, ["k"], ["addr", "born"]).collect()}
    assert got == {1: "unchanged", 2: "changed", 3: "new"}
