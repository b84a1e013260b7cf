"""Column expressions shared by the jobs. All are built-in Spark expressions,
except ``fold_text``, which needs Unicode normalisation that Spark SQL lacks."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.schemas import AVERAGE_MONEY, MEDIAN_DAYS, MONEY

# Share of an order's price that the platform keeps.
PLATFORM_FEE_RATE = Decimal("0.1")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_period(date_col: str | Column) -> Column:
    """'YYYY-MM' of a date (capital MM: lower-case mm would be minutes)."""
    return F.date_format(col(date_col), "yyyy-MM")


def completion_days(completed: str | Column, created: str | Column) -> Column:
    """Completion minus creation in whole days; negative when completion comes first."""
    return F.datediff(col(completed), col(created))


def money(c: str | Column) -> Column:
    """Round half away from zero to cents (a decimal cast rounds HALF_UP)."""
    return col(c).cast(MONEY)


def platform_fee(revenue: str | Column) -> Column:
    """The platform's share of a revenue, rounded half away from zero to cents."""
    return (col(revenue) * F.lit(PLATFORM_FEE_RATE)).cast(MONEY)


def average_money(total: str | Column, count: str | Column) -> Column:
    """total / count rounded half away from zero to cents; exact decimal division."""
    return (col(total) / col(count)).cast(AVERAGE_MONEY)


def median_days(days: str | Column) -> Column:
    """Exact median (mean of the middle two when even), rounded half up to one decimal."""
    return F.percentile(col(days), F.lit(0.5)).cast(MEDIAN_DAYS)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def most_frequent(value: str | Column) -> Column:
    """Most frequent non-NULL value in a group; ties go to the smallest value.

    Deterministic ``mode`` keeps a value-to-count map per group and merges
    partial maps, so hot groups are pre-aggregated before the shuffle.
    """
    return F.mode(col(value), True)


def most_frequent_text(value: str | Column) -> Column:
    """Most frequent text in a group, ties to the smallest in code point order;
    NULL forms its own group that loses every tie and yields NULL if it wins.

    Each value is prefixed with '1' and NULL becomes '2', an order-preserving
    encoding in which NULL sorts after every text, so deterministic ``mode``
    over the encoded strings picks the right winner.
    """
    v = col(value)
    encoded = F.when(v.isNull(), F.lit("2")).otherwise(F.concat(F.lit("1"), v))
    winner = F.mode(encoded, True)
    return F.when(winner == F.lit("2"), F.lit(None).cast("string")).otherwise(F.substring(winner, 2, 1 << 30))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a UTC timestamp without time zone."""
    return F.to_date(col(ts))


def fold_text_py(value: str | None) -> str | None:
    """NFC-normalise, strip white space at both ends, and lower-case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def _fold_text_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_text_py, na_action="ignore")


def fold_text(c: str | Column) -> Column:
    """Folded form of a name or email, for matching spelling variants of one person."""
    return _fold_text_udf(col(c))
