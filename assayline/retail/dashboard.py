"""Revenue dashboard and standard reports, built only from the published gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.money import to_cents, money_sum
from assayline.operators.frames import union_all
from assayline.operators.ranking import share_within
from assayline.retail import revenue_reports, tables
from assayline.retail.revenue_marts import MONTH
from assayline.sources.warehouse import SUMMARY_STAMP, Warehouse

# Tiles in display order. Time series map to a metric column, breakdowns to (table, dimension).
TIME_SERIES = {
    "monthly_revenue": "total_revenue",
    "mom_pct": "revenue_mom_pct",
    "rolling_3m": "revenue_rolling_3m",
}
BREAKDOWNS = {
    "categories": (tables.REVENUE_BY_CATEGORY, "product_category_en"),
    "states": (tables.REVENUE_BY_STATE, "customer_state"),
    "payment_types": (tables.REVENUE_BY_PAYMENT, "primary_payment_type"),
}
TILES = [*TIME_SERIES, *BREAKDOWNS, "scorecard"]

GOLD_REPORTS = {
    "revenue_trend_report": (tables.REVENUE_MONTHLY, revenue_reports.trend_report),
    "revenue_top_growth_months": (
        tables.REVENUE_MONTHLY,
        revenue_reports.top_growth_months,
    ),
    "revenue_top_categories": (
        tables.REVENUE_BY_CATEGORY,
        revenue_reports.top_categories,
    ),
    "category_rank_movement": (
        tables.REVENUE_BY_CATEGORY,
        revenue_reports.rank_movement,
    ),
    "revenue_state_totals": (tables.REVENUE_BY_STATE, revenue_reports.state_totals),
    "revenue_payment_totals": (
        tables.REVENUE_BY_PAYMENT,
        revenue_reports.payment_totals,
    ),
}


def build_gold_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build the named ``GOLD_REPORTS`` report from its published mart."""
    table, build_report = GOLD_REPORTS[name]
    return build_report(warehouse.read(table))


def build_dashboard_tiles(warehouse: Warehouse) -> DataFrame:
    """Return one row per tile and position, in display order. Windows run only on small aggregates."""
    tiles = union_all(
        [
            _build_time_series_tiles(warehouse.read(tables.REVENUE_MONTHLY)),
            _build_breakdown_tiles(warehouse),
            _build_scorecard_tile(
                warehouse.read(tables.REVENUE_SUMMARY).drop(SUMMARY_STAMP)
            ),
        ]
    )
    return tiles.select(
        "tile", "place", "label", "value", "share", "value_text"
    ).orderBy(F.array_position(F.lit(TILES), F.col("tile")), "place")


def _row_number_within_tile(*order_by: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy("tile").orderBy(*order_by))


def _build_time_series_tiles(monthly: DataFrame) -> DataFrame:
    wide_df = monthly.select(
        MONTH, *alias_columns(label=f"date_format({MONTH}, 'yyyy-MM')", **TIME_SERIES)
    )
    long_df = wide_df.unpivot([MONTH, "label"], list(TIME_SERIES), "tile", "value")
    return long_df.withColumn("place", _row_number_within_tile(MONTH))


def _build_breakdown_tiles(warehouse: Warehouse) -> DataFrame:
    monthly_revenue = union_all(
        warehouse.read(table).select(
            "total_revenue", *alias_columns(tile=F.lit(tile), label=dimension)
        )
        for tile, (table, dimension) in BREAKDOWNS.items()
    )
    totals = monthly_revenue.groupBy("tile", "label").agg(
        money_sum("total_revenue").alias("value")
    )
    return totals.withColumns(
        {
            "place": _row_number_within_tile(F.desc("value"), "label"),
            "share": share_within(to_cents("value"), "tile"),
        }
    )


def _build_scorecard_tile(summary: DataFrame) -> DataFrame:
    def build_metric_struct(position: int, name: str, is_text: bool) -> Column:
        fields = alias_columns(
            place=F.lit(position),
            label=F.lit(name),
            value="double(NULL)" if is_text else f"double({name})",
            value_text=name if is_text else "string(NULL)",
        )
        return F.struct(*fields)

    columns = enumerate(summary.dtypes, start=1)
    metrics = (
        build_metric_struct(position, name, dtype == "string")
        for position, (name, dtype) in columns
    )
    return summary.select(F.lit("scorecard").alias("tile"), F.inline(F.array(*metrics)))
