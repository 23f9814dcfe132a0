"""Customer marketing reports: spend lists, tier profiles, payment preferences and order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.money import money_sum
from assayline.functions.stats import first_by, approx_quantiles
from assayline.operators.frames import union_all
from assayline.operators.joins import lookup_join
from assayline.operators.lineage import materialize
from assayline.operators.ranking import share_within
from assayline.retail.customers import (
    CUSTOMER_KEY,
    VALUE_TIER_THRESHOLDS,
    with_volume_tier,
)
from assayline.retail.revenue import UNKNOWN

TOP_SPENDER_COUNT = 10
SPEND_PERCENTILE_RANGE = (60, 70)


def count_customer_ids(customers: DataFrame) -> DataFrame:
    """Count the ``customer_id`` records per unique customer. Null customer keys form one group."""
    return customers.groupBy(CUSTOMER_KEY).agg(*alias_columns(customer_ids="count(*)"))


def build_spend_lists(
    spend_tiers: DataFrame,
    top_n: int = TOP_SPENDER_COUNT,
    percentile_range: tuple[int, int] = SPEND_PERCENTILE_RANGE,
) -> DataFrame:
    """List the top spenders and all customers within an inclusive spend percentile range."""
    low, high = percentile_range
    spend_lists = {
        f"top_{top_n}": spend_tiers.orderBy(
            F.desc("spend_percentile"), CUSTOMER_KEY
        ).limit(top_n),
        f"band_{low}_{high}": spend_tiers.filter(
            F.col("spend_percentile").between(low / 100, high / 100)
        ),
    }
    columns = [
        CUSTOMER_KEY,
        "total_price_unique_cust",
        "spend_percentile",
        "value_segment",
    ]
    return union_all(
        df.selectExpr(f"'{name}' AS list_name", *columns)
        for name, df in spend_lists.items()
    )


def estimate_spend_cutoffs(customer_activity: DataFrame) -> DataFrame:
    """Estimate each upper value tier's minimum spend from approximate quantiles, without ranking."""
    spend_col = "total_price_unique_cust"
    spend_stats = customer_activity.agg(
        *alias_columns(
            customers=f"count({spend_col})",
            cutoffs=approx_quantiles(spend_col, list(VALUE_TIER_THRESHOLDS.values())),
        )
    )
    tier_structs = ", ".join(
        f"struct('{tier}' AS value_segment, double({threshold}) AS quantile, customers,"
        f" cutoffs[{index}] AS spend_cutoff)"
        for index, (tier, threshold) in enumerate(VALUE_TIER_THRESHOLDS.items())
    )
    return spend_stats.selectExpr(f"inline(array({tier_structs}))")


def build_volume_tier_profile(recent_orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders, spend and purchase range by volume tier, with an 'All' total."""
    customer_activity = recent_orders.groupBy(CUSTOMER_KEY).agg(
        *alias_columns(
            order_volume="count(*)",
            spend=money_sum("total_price"),
            first_purchase="min(order_purchase_timestamp)",
            last_purchase="max(order_purchase_timestamp)",
        )
    )
    return (
        with_volume_tier(customer_activity)
        .rollup("volume_segment")
        .agg(
            *alias_columns(
                customers="count(*)",
                order_count="sum(order_volume)",
                total_spend=money_sum("spend"),
                first_purchase_ts="min(first_purchase)",
                last_purchase_ts="max(last_purchase)",
            )
        )
        .fillna("All", "volume_segment")
    )


def compute_payment_preference(
    recent_orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each customer's top payment type by amount paid, breaking ties by most recent use."""
    payments_with_type = payments.filter("payment_type IS NOT NULL")
    totals_by_type = (
        lookup_join(payments_with_type, recent_orders, "order_id", how="inner")
        .groupBy(CUSTOMER_KEY, "payment_type")
        .agg(
            *alias_columns(
                paid=money_sum("payment_value"),
                last_used="max(order_purchase_timestamp)",
            )
        )
    )
    return totals_by_type.groupBy(CUSTOMER_KEY).agg(
        *alias_columns(
            preferred_payment_type=first_by(
                "payment_type", "-paid", "-unix_micros(last_used)"
            ),
            preferred_value="max(paid)",
            total_paid=money_sum("paid"),
            payment_types="count(*)",
        )
    )


def build_persona_dashboard(
    personas: DataFrame,
    recent_orders: DataFrame,
    addresses: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Aggregate personas by the state of each customer's latest order and preferred payment type."""
    latest_state = first_by(
        "customer_state", "-unix_micros(order_purchase_timestamp)", "order_id"
    )
    customer_states = (
        lookup_join(
            recent_orders,
            addresses.select("customer_id", "customer_state"),
            "customer_id",
        )
        .groupBy(CUSTOMER_KEY)
        .agg(latest_state.alias("customer_state"))
    )
    group_cols = ["customer_state", "preferred_payment_type"]
    return (
        personas.join(customer_states, CUSTOMER_KEY, "left")
        .join(compute_payment_preference(recent_orders, payments), CUSTOMER_KEY, "left")
        .fillna(UNKNOWN, group_cols)
        .groupBy(*group_cols, "customer_persona")
        .agg(
            *alias_columns(
                customers="count(*)",
                order_count="sum(order_volume)",
                total_spend=money_sum("coalesce(total_price_unique_cust, 0)"),
            )
        )
        .withColumn("persona_share", share_within("customers", *group_cols))
    )


def most_frequent_buyer(customers: DataFrame) -> Column:
    """Return a scalar subquery for the unique customer with the most ``customer_id`` records."""
    id_counts = count_customer_ids(customers).filter(f"{CUSTOMER_KEY} IS NOT NULL")
    return id_counts.agg(first_by(CUSTOMER_KEY, "-customer_ids")).scalar()


def get_order_history(
    customer_unique_id: Column,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return a customer's orders under any ``customer_id``, with raw item and payment totals.

    Orders are filtered first so that only this customer's items and payments are aggregated.
    """
    customer_records = customers.filter(F.col(CUSTOMER_KEY) == customer_unique_id)
    customer_orders = materialize(
        lookup_join(orders, customer_records, "customer_id", how="inner").select(
            CUSTOMER_KEY,
            "customer_id",
            "order_id",
            "order_status",
            "order_purchase_timestamp",
        )
    )

    def aggregate_per_order(df: DataFrame, measures: list[Column]) -> DataFrame:
        matched_df = lookup_join(df, customer_orders, "order_id", how="left_semi")
        return matched_df.groupBy("order_id").agg(*measures)

    item_measures = alias_columns(
        n_items="count(*)", total_price=money_sum("price + freight_value")
    )
    payment_measures = alias_columns(
        n_payments="count(*)", net_paid=money_sum("payment_value")
    )
    return (
        customer_orders.join(
            aggregate_per_order(items, item_measures), "order_id", "left"
        )
        .join(aggregate_per_order(payments, payment_measures), "order_id", "left")
        .fillna(0, ["n_items", "n_payments"])
        .select(
            *customer_orders.columns, "n_items", "total_price", "n_payments", "net_paid"
        )
    )
