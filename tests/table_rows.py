"""Shared helpers: test-data folders, comparable rows and DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

FEED_TABLES = [
    "market_wide",
    "masters_products",
    "orders_customers",
    "market_orders",
    "market_craftsmen",
    "market_customers",
    "external_orders",
    "external_customers",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the feed tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def canon(value):
    """A comparable, hashable form of one cell from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(canon(v) for v in row) for row in cur.fetchall()]
    con.close()
    return cols, rows


def assert_same_rows(df, sql: str, source_dir: str, ignore: tuple[str, ...] = ()):
    """The Spark result equals the SQL result as a multiset of rows (column names too)."""
    cols, expected = duck_rows(sql, source_dir)
    assert list(df.columns) == cols, (list(df.columns), cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = Counter(tuple(r[i] for i in keep) for r in spark_rows(df))
    want = Counter(tuple(r[i] for i in keep) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
