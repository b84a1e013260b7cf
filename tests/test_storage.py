"""Table versions: readers keep theirs, rows are written once, and changes at the same time are noticed."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import types as T

from starweave.sources.storage import ConcurrentChange, TableStore

SCHEMA = T.StructType([T.StructField("v", T.LongType()), T.StructField("month", T.StringType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}"))


def frame(store, *values):
    return store.spark.createDataFrame(list(values), SCHEMA)


def test_a_reader_keeps_its_rows_while_partitions_are_replaced(store):
    store.replace("t", frame(store, (1, "2024-01"), (2, "2024-02"), (3, "2024-03")), "month")
    started = store.read("t", SCHEMA)
    staged = store.stage("t", frame(store, (9, "2024-02"), (4, "2024-04")), "month")
    assert rows(store.read("t", SCHEMA)) == [(1, "2024-01"), (2, "2024-02"), (3, "2024-03")]
    for _ in range(2):  # committing again after a stop changes nothing
        store.commit("t", staged, "month", emptied=["month=2024-03", "month=2024-04"])
    assert rows(store.read("t", SCHEMA)) == [(1, "2024-01"), (4, "2024-04"), (9, "2024-02")]
    assert rows(started) == rows(store.read("t", SCHEMA, version=1)) == [(1, "2024-01"), (2, "2024-02"), (3, "2024-03")]
    assert store.versions("t") == [1, 2] and store.superseded("t") == []
    store.replace("t", frame(store), "month")
    assert rows(store.read("t", SCHEMA)) == [] and len(store.superseded("t")) == 3


def test_logs_grow_in_place_and_missing_tables_are_empty(store):
    assert rows(store.read("log", SCHEMA)) == [] and not store.exists("log")
    for i in range(3):
        store.append("log", frame(store, (i, "x")))
    assert rows(store.read("log", SCHEMA)) == [(0, "x"), (1, "x"), (2, "x")] and store.versions("log") == [1]


def test_of_two_changes_at_once_the_second_fails(store, monkeypatch):
    store.replace("t", frame(store, (1, "2024-01")), "month")
    mine = store.stage("t", frame(store, (2, "2024-01")), "month")
    seen = store.versions("t")
    other = TableStore(store.spark, store.root)
    other.commit("t", other.stage("t", frame(other, (3, "2024-01")), "month"), "month")
    monkeypatch.setattr(store, "versions", lambda name: seen)
    with pytest.raises(ConcurrentChange, match="run this one again"):
        store.commit("t", mine, "month")
    assert rows(other.read("t", SCHEMA)) == [(3, "2024-01")]
