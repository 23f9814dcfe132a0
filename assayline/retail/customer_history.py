"""Customer cohort analysis and yearly persona snapshots over the full order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.dates import month_number, utc_date
from assayline.functions.money import to_cents, money_sum
from assayline.operators.joins import lookup_join
from assayline.operators.lineage import materialize
from assayline.operators.ranking import share_within
from assayline.operators.series import TimeSeriesSpec
from assayline.retail import customers
from assayline.retail.customers import CUSTOMER_KEY
from assayline.retail.revenue_marts import MONTH, filter_dated_recognised_orders

YEAR = "order_year"
INACTIVE, NEWCOMER = "Inactive/Historical", "New"
COHORT_MONTHLY_SERIES = TimeSeriesSpec(("cohort_month",), MONTH)
CUSTOMER_YEARLY_SERIES = TimeSeriesSpec((CUSTOMER_KEY,), YEAR)


def compute_cohort_value(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by month of first purchase.

    ``lifetime_value`` is the cohort's cumulative revenue per customer. Orders are pre-aggregated by
    customer and month to avoid skew from sending all of a reseller's orders to one task.
    """
    customer_months = (
        filter_dated_recognised_orders(fact)
        .filter(f"{CUSTOMER_KEY} IS NOT NULL")
        .groupBy(CUSTOMER_KEY, MONTH)
        .agg(*alias_columns(orders="count(*)", spent=money_sum("revenue_total")))
        .withColumn(
            "cohort_month",
            F.min(MONTH).over(TimeSeriesSpec((CUSTOMER_KEY,), MONTH).whole),
        )
    )
    measures = alias_columns(
        active_customers="count(*)",
        total_orders="sum(orders)",
        total_revenue=money_sum("spent"),
    )
    cohort_activity = materialize(
        customer_months.groupBy("cohort_month", MONTH).agg(*measures)
    )
    cohort_sizes = cohort_activity.filter(f"cohort_month = {MONTH}").selectExpr(
        "cohort_month", "active_customers AS cohort_customers"
    )
    month_spine = _explode_periods(
        cohort_sizes, "cohort_month", cohort_activity.select(MONTH)
    )
    cumulative_revenue = (
        F.sum(to_cents("total_revenue")).over(COHORT_MONTHLY_SERIES.so_far) / 100
    )
    return (
        month_spine.join(cohort_activity, ["cohort_month", MONTH], "left")
        .fillna(0)
        .select(
            "cohort_month",
            MONTH,
            (month_number(MONTH) - month_number("cohort_month")).alias(
                "months_since_first"
            ),
            "cohort_customers",
            "active_customers",
            "total_orders",
            "total_revenue",
            *alias_columns(
                retention_rate="active_customers / cohort_customers",
                lifetime_value=cumulative_revenue / F.col("cohort_customers"),
            ),
        )
    )


def build_persona_history(
    orders: DataFrame, order_totals: DataFrame, customer_lookup: DataFrame
) -> DataFrame:
    """Build a year-end snapshot of customer personas for every year with a delivered order.

    All years are built at once: an order counts in its own year, and in the next if it falls within
    the twelve months before that year's last order. Existing customers with no orders in a year's
    lookback window are marked inactive.
    """
    delivered_orders = (
        orders.filter(customers.IS_DELIVERED)
        .select(
            "order_id",
            "customer_id",
            utc_date("order_purchase_timestamp").alias("bought"),
        )
        .filter("bought IS NOT NULL")
    )
    window_start = F.add_months(F.max("bought"), -customers.RECENT_MONTHS).alias(
        "opening"
    )
    year_windows = materialize(
        delivered_orders.groupBy(F.year("bought").alias(YEAR)).agg(window_start)
    )
    snapshot_orders = (
        lookup_join(
            delivered_orders.join(order_totals, "order_id", "left"),
            customer_lookup,
            "customer_id",
        )
        .filter(f"{CUSTOMER_KEY} IS NOT NULL")
        .withColumn(YEAR, F.expr("explode(array(year(bought), year(bought) + 1))"))
        # Safe to broadcast: there is only one row per year.
        .join(F.broadcast(year_windows), YEAR)
        .filter("bought >= opening")
    )
    active_personas = customers.assign_personas(
        customers.build_customer_tiers(snapshot_orders, YEAR), YEAR
    )
    active_personas = materialize(
        active_personas.select(
            CUSTOMER_KEY,
            YEAR,
            "customer_persona",
            "order_volume",
            "total_price_unique_cust",
        )
    )
    first_years = active_personas.groupBy(CUSTOMER_KEY).agg(
        F.min(YEAR).alias("first_year")
    )
    year_spine = _explode_periods(
        first_years, "first_year", year_windows.select(YEAR)
    ).drop("first_year")
    return year_spine.join(active_personas, [CUSTOMER_KEY, YEAR], "left").fillna(
        INACTIVE, "customer_persona"
    )


def compute_persona_migration(history: DataFrame) -> DataFrame:
    """Count customer transitions between personas across consecutive snapshots."""
    previous_persona = F.coalesce(
        CUSTOMER_YEARLY_SERIES.lag("customer_persona"), F.lit(NEWCOMER)
    )
    return (
        history.withColumn("from_persona", previous_persona)
        .groupBy(YEAR, "from_persona", F.col("customer_persona").alias("to_persona"))
        .agg(
            *alias_columns(
                customers="count(*)",
                order_count="sum(order_volume)",
                total_spend=money_sum("total_price_unique_cust"),
            )
        )
        .fillna(0)
        .withColumn("transition_share", share_within("customers", YEAR, "from_persona"))
    )


def _explode_periods(df: DataFrame, start_col: str, periods: DataFrame) -> DataFrame:
    """Repeat each row per distinct value of the single-column ``periods``, from ``start_col`` on."""
    (period_col,) = periods.columns
    with_periods = df.withColumn(
        period_col, periods.agg(F.collect_set(period_col)).scalar()
    )
    return with_periods.withColumn(period_col, F.explode(period_col)).filter(
        f"{period_col} >= {start_col}"
    )
