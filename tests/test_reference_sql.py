"""Every job that has a plain-SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows, data_dir

from starweave.plans import queries
from starweave.plans.reference_sql import available, reference_sql

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", [n for n in available() if hasattr(queries, n)])
def test_job_matches_sql(spark, name, scale):
    job = getattr(queries, name)
    source_dir = data_dir(scale)
    assert_same_rows(job(spark, source_dir), reference_sql(name), source_dir)
