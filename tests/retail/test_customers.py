"""Tests for customer tiers, personas and reports against hand-calculated values."""

from itertools import product

from pyspark.sql import functions as F

from assayline.retail import customer_reports, customers
from assayline.retail.customers import CUSTOMER_KEY
from tests.retail.rows import make_customer, make_item, order, make_payment
from tests.support import collect_single_row, values


def test_twelve_month_lookback_from_leap_day_starts_at_midnight(retail):
    orders = [
        order("anchor", "2024-02-29 15:00:00", "DELIVERED"),
        order("first", "2023-02-28 00:00:00"),
        order("too old", "2023-02-27 23:59:59"),
        order("padded", "2025-01-01", " delivered "),
        order("undated", None),
    ]
    recent_df = retail(orders=orders).recent_orders
    assert values(recent_df, "order_id", "order_id") == ["anchor", "first"]


def test_value_tier_percentile_lower_bounds_are_inclusive(frame):
    spends = [None, -5.0, *map(float, range(19))]
    customers_df = frame(enumerate(spends), "n INT, total_price_unique_cust DOUBLE")
    tiers = values(customers.with_value_tier(customers_df), "value_segment", "n")
    assert tiers == ["Low"] * 8 + ["Medium"] * 9 + ["High"] * 4


def test_volume_tiers(frame):
    customers_df = customers.with_volume_tier(
        frame(zip([1, 2, 6, 7]), "order_volume BIGINT")
    )
    assert values(customers_df, "volume_segment", "order_volume") == [
        "Low",
        "Medium",
        "Medium",
        "High",
    ]


def test_every_tier_combination_maps_to_a_persona(frame):
    tier_pairs = list(product(["Low", "Medium", "High"], repeat=2))
    tiers_df = frame(
        [
            (str(i), None, 0.0, 0.0, value, 1, volume)
            for i, (value, volume) in enumerate(tier_pairs)
        ],
        f"{CUSTOMER_KEY} STRING, total_price_unique_cust DOUBLE, spend_percentile DOUBLE,"
        " spend_percentile_100 DOUBLE, value_segment STRING,"
        " order_volume INT, volume_segment STRING",
    )
    casual, core = "Casual Buyer", "Core Customer"
    personas = values(
        customers.assign_personas(tiers_df), "customer_persona", CUSTOMER_KEY
    )
    assert personas == [casual, casual, core, casual, core, core, "VIP", "VIP", "VIP"]


def test_payment_preference_breaks_ties_by_most_recent_use(retail):
    frames = retail(
        orders=[order("old", "2024-01-01"), order("new", "2024-02-01")],
        customers=[make_customer("old", "kim"), make_customer("new", "kim")],
        order_payments=[
            make_payment("old", "boleto", 0.1),
            make_payment("old", "boleto", 0.2),
            make_payment("new", "voucher", 0.3),
        ],
    )
    row = collect_single_row(
        customer_reports.compute_payment_preference(
            frames.buyers_orders, frames.payments
        )
    )
    assert tuple(row.values()) == ("kim", "voucher", 0.3, 0.6, 2)


def test_order_history_covers_all_customer_ids_for_a_unique_id(retail):
    frames = retail(
        orders=[order(key) for key in "123"],
        customers=[
            make_customer("1", "kim"),
            make_customer("2", "kim"),
            make_customer("3", "lee"),
        ],
        order_items=[
            make_item("1", 5.0, 1.0),
            make_item("1", 5.0, 1.0),
            make_item("3", 9.0),
        ],
        order_payments=[
            make_payment("1", "boleto", amount) for amount in (12.0, -2.0, None)
        ],
    )
    payments_df = frames.raw("raw_order_payments")
    history_df = customer_reports.get_order_history(
        F.lit("kim"), frames.customers, frames.orders, frames.items, payments_df
    )
    metrics_df = history_df.orderBy("order_id").select(
        "n_items", "total_price", "n_payments", "net_paid"
    )
    assert metrics_df.collect() == [(2, 12, 3, 10), (0, None, 0, None)]
