"""Scan the eight order-feed tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starweave.schemas import FEED_SCHEMAS


@dataclass(frozen=True)
class Feeds:
    """The raw tables of the four order feeds, as DataFrames."""

    market_wide: DataFrame
    masters_products: DataFrame
    orders_customers: DataFrame
    market_orders: DataFrame
    market_craftsmen: DataFrame
    market_customers: DataFrame
    external_orders: DataFrame
    external_customers: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **replacements: DataFrame) -> "Feeds":
        values = {name: self.table(name) for name in FEED_SCHEMAS}
        values.update(replacements)
        return Feeds(**values)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed table (``<source_dir>/<name>.parquet``) with its declared schema."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)


def read_feeds(spark: SparkSession, source_dir: str) -> Feeds:
    """Read all eight feed tables from a folder holding one Parquet dataset per table."""
    return Feeds(**{name: read_table(spark, source_dir, name) for name in FEED_SCHEMAS})


def feeds_from_frames(spark: SparkSession, frames: dict[str, object]) -> Feeds:
    """Build feeds from in-memory rows (lists of tuples or pandas frames), for small runs."""
    out = {}
    for name, schema in FEED_SCHEMAS.items():
        rows = frames.get(name, [])
        out[name] = spark.createDataFrame(rows, schema)
    return Feeds(**out)
