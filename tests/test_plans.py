"""Physical plans: no Python in the hot path, no single-task stages over whole tables,
and month filters pruned at the scan."""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime

import pytest
from table_rows import data_dir
from pyspark.sql import functions as F

from starweave.operators.facts import FACT_PARTITIONS, FACT_SCHEMA, partition_filter
from starweave.plans import queries
from starweave.sources.storage import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["customer_report", "order_detail", "sales_by_month", "craftsman_monthly_report",
     "changed_orders_since", "late_delivery_report", "customer_lifetime_summary"],
)
def test_table_sized_queries_stay_distributed_and_in_the_jvm(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan, "a stage funnels the whole table through one task"
    assert "EvalPython" not in plan, "a Python UDF sits in the query path"


def test_month_filter_reaches_the_fact_scan(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, f"plan-{uuid.uuid4().hex[:8]}"))
    rows = [
        (i, 1, 1, 1, date(2024, 1 + i % 3, 5), None, "done", datetime(2024, 6, 1), datetime(2024, 6, 1),
         f"2024-0{1 + i % 3}", i % 2, datetime(2024, 6, 1))
        for i in range(6)
    ]
    store.replace("f_order", spark.createDataFrame(rows, FACT_SCHEMA), partition_by=FACT_PARTITIONS)
    df = store.read("f_order", FACT_SCHEMA).where(partition_filter([("2024-02", 1)]))
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "2024-02" in plan and "key_bucket" in plan.split("PartitionFilters")[1]
    assert sorted(r["order_id"] for r in df.collect()) == [1]
