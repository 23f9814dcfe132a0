"""Shared intermediate retail DataFrames, built lazily from raw Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from assayline.quality.rules import filter_valid_rows
from assayline.retail import (
    customers,
    delivery,
    geography,
    revenue,
    revenue_marts,
    tables,
)
from assayline.sources.manifest import standard_manifest
from assayline.sources.raw import read_raw


def apply_source_rules(df: DataFrame, source: str) -> DataFrame:
    """Filter a batch or streaming DataFrame by the source's drop rules in the standard manifest."""
    return filter_valid_rows(df, standard_manifest("retail")[source].rules)


class RetailFrames:
    """Lazy DataFrames over the tables in ``data_dir``; no rows are read until an action runs.

    Each DataFrame has its table's drop rules applied, so its rows match the published table.
    Where a dimension is optional, a variant without it lets jobs skip unnecessary joins.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        """Read a source table without applying any rules."""
        return read_raw(self._spark, self._data_dir, name)

    def bronze(self, name: str) -> DataFrame:
        """Read a source table and apply its manifest drop rules."""
        return apply_source_rules(self.raw(name), name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.bronze("raw_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.bronze("raw_order_items")

    @cached_property
    def customers(self) -> DataFrame:
        return self.bronze("raw_customers")

    @cached_property
    def addresses(self) -> DataFrame:
        return geography.normalise_customer_addresses(self.customers)

    @cached_property
    def zips(self) -> DataFrame:
        df = geography.build_zip_lookup(self.bronze("raw_geolocation"))
        return filter_valid_rows(df, tables.ZIP_LOOKUP.rules)

    @cached_property
    def customer_geo(self) -> DataFrame:
        return geography.customer_geo(self.customers, self.zips)

    @cached_property
    def seller_geo(self) -> DataFrame:
        return geography.seller_geo(self.bronze("raw_sellers"), self.zips)

    @cached_property
    def payments(self) -> DataFrame:
        df = revenue.normalise_payments(self.bronze("raw_order_payments"))
        return filter_valid_rows(df, tables.PAYMENTS.rules)

    @cached_property
    def order_payments(self) -> DataFrame:
        return revenue.aggregate_payments_per_order(self.payments)

    @cached_property
    def catalog(self) -> DataFrame:
        translations = self.bronze("raw_category_translation")
        return revenue.build_product_catalog(self.bronze("raw_products"), translations)

    @cached_property
    def lines(self) -> DataFrame:
        return filter_valid_rows(
            revenue.compute_line_revenue(self.items, self.catalog),
            tables.ORDER_LINES.rules,
        )

    @cached_property
    def uncategorised_lines(self) -> DataFrame:
        return filter_valid_rows(
            revenue.compute_line_revenue(self.items), tables.ORDER_LINES.rules
        )

    @cached_property
    def fact(self) -> DataFrame:
        return revenue.order_revenue_fact(
            self.orders, self.uncategorised_lines, self.order_payments, self.addresses
        )

    @cached_property
    def anonymous_fact(self) -> DataFrame:
        return revenue.order_revenue_fact(
            self.orders, self.uncategorised_lines, self.order_payments
        )

    @cached_property
    def revenue_by_category(self) -> DataFrame:
        return revenue_marts.revenue_by_category(
            revenue.build_order_headers(self.orders), self.lines
        )

    @cached_property
    def delivery_outcomes(self) -> DataFrame:
        return delivery.delivery_outcomes(self.orders)

    @cached_property
    def addressed_deliveries(self) -> DataFrame:
        return delivery.build_deliveries(self.orders, self.addresses)

    @cached_property
    def delivery_fact(self) -> DataFrame:
        return delivery.delivery_order_fact(self.orders, self.customer_geo)

    @cached_property
    def addressed_rollup(self) -> DataFrame:
        return self._rollup(
            geography.normalise_seller_addresses(self.bronze("raw_sellers"))
        )

    @cached_property
    def rollup(self) -> DataFrame:
        return self._rollup(self.seller_geo)

    @cached_property
    def recent_orders(self) -> DataFrame:
        totals = customers.order_totals(self.items)
        return customers.get_recent_delivered_orders(
            self.orders, totals, self.customers
        )

    @cached_property
    def buyers_orders(self) -> DataFrame:
        return filter_valid_rows(self.recent_orders, tables.BUYER_RULES)

    def _rollup(self, sellers: DataFrame) -> DataFrame:
        df = delivery.build_order_seller_rollup(self.items, sellers)
        return filter_valid_rows(df, tables.SELLER_ROLLUP.rules)
