"""The star schema as DataFrames: staging, three dimensions and the fact.

``build_star`` computes the warehouse exactly as a full load of every staged
row would leave it, without writing anything; reports that only need the
current star read it from here. ``load_warehouse`` writes the same tables
incrementally.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from starweave.operators.dimensions import CRAFTSMAN, CUSTOMER, PRODUCT, member_view, resolve_members
from starweave.operators.facts import FACT_PUBLIC, natural_priced, order_detail, priced_facts, resolve_facts
from starweave.operators.staging import stage_order_feeds
from starweave.sources.feeds import Feeds


class Star:
    """Staged rows plus the star's tables (stored columns, with arrival stamps).

    Dimensions and facts are built on first use: surrogate ids need a sort of
    every member and fact, which reports keyed by natural values skip entirely.
    """

    def __init__(self, staged: DataFrame):
        self.staged = staged

    @cached_property
    def craftsmen(self) -> DataFrame:
        return resolve_members(self.staged, CRAFTSMAN)

    @cached_property
    def products(self) -> DataFrame:
        return resolve_members(self.staged, PRODUCT)

    @cached_property
    def customers(self) -> DataFrame:
        return resolve_members(self.staged, CUSTOMER)

    @cached_property
    def facts(self) -> DataFrame:
        return resolve_facts(self.staged, self.dims)

    def natural_priced(self, with_type: bool = True) -> DataFrame:
        """One row per fact keyed by natural values (no surrogate ids), priced and typed."""
        return natural_priced(self.staged, with_type)

    def keyed(self, *specs, with_type: bool = True) -> DataFrame:
        """Natural-key priced facts with the surrogate ids of the given dimensions attached.

        Only the dimensions a report shows are numbered; fact ids are never needed
        for reports that count facts. Leave the product type out where none is shown.
        """
        out = self.natural_priced(with_type)
        for spec in specs:
            dim = {"d_craftsman": self.craftsmen, "d_product": self.products, "d_customer": self.customers}[spec.table]
            out = out.join(dim.select(spec.id_col, spec.digest()), spec.digest_col, "inner")
        return out

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {"d_craftsman": self.craftsmen, "d_product": self.products, "d_customer": self.customers}

    def fact_view(self) -> DataFrame:
        return self.facts.select(*FACT_PUBLIC)

    def priced(self) -> DataFrame:
        return priced_facts(self.facts, self.products)

    def order_detail(self) -> DataFrame:
        return order_detail(self.facts, self.craftsmen, self.products, self.customers)

    def member_view(self, table: str) -> DataFrame:
        spec = {s.table: s for s in (CRAFTSMAN, PRODUCT, CUSTOMER)}[table]
        dim = {"d_craftsman": "craftsmen", "d_product": "products", "d_customer": "customers"}[table]
        return member_view(getattr(self, dim), spec)


def build_star_from_staged(staged: DataFrame) -> Star:
    """The star after loading ``staged`` rows at once, in arrival order."""
    return Star(staged)


def build_star(feeds: Feeds) -> Star:
    """Stage the feeds and build the star from every staged row."""
    staged = stage_order_feeds(feeds).persist()
    return build_star_from_staged(staged)
