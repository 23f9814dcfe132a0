"""Tests for retail reports against hand-calculated values, covering ties, nulls and gaps."""

import pytest

from assayline.retail.queries import customers, delivery, revenue
from tests.retail.rows import (
    make_customer,
    make_item,
    order,
    make_payment,
    make_product,
)
from tests.support import day, parse_utc_timestamp, write_raw_tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a runner: ``report(job, orders=[...])`` collects the job's rows for those sources."""

    def run_report(job, **sources):
        tables = {f"raw_{name}": rows for name, rows in sources.items()}
        return job(spark, write_raw_tables(tmp_path, **tables)).collect()

    return run_report


def test_rank_movement_keeps_ties_and_resets_previous_rank_after_gap(report):
    sales = [
        ("01", "a", 5),
        ("01", "b", 15),
        ("02", "a", 7),
        ("02", "b", 7),
        ("04", "a", 1),
    ]
    rows = report(
        revenue.category_rank_movement,
        orders=[order(month, f"2024-{month}-10") for month in ("01", "02", "04")],
        order_items=[
            make_item(month, price, product=name) for month, name, price in sales
        ],
        products=[make_product(name, name) for name in "ab"],
    )
    assert [(row[0].month, *row[1:]) for row in rows] == [
        (1, "b", 1, 75, None),
        (1, "a", 2, 25, None),
        (2, "a", 1, 50, 2),
        (2, "b", 1, 50, 1),
        (4, "a", 1, 100, None),
    ]


def make_delivery_sources():
    """Build source rows for the delivery reports.

    Two sellers in one state share a late and an early order. A third, on-time order belongs
    to a seller missing from the sellers table.
    """
    delivery_dates = {
        "late": "2024-01-30",
        "early": "2024-01-18",
        "punctual": "2024-01-20",
    }
    orders = [
        order(name, promised="2024-01-20", received=date)
        for name, date in delivery_dates.items()
    ]
    orders[0]["order_delivered_carrier_date"] = parse_utc_timestamp("2024-01-15")
    deadlines = {
        "s1": parse_utc_timestamp("2024-01-14"),
        "s2": parse_utc_timestamp("2024-01-15"),
    }
    items = [
        make_item(name, 1.0, freight, seller=seller) | {"shipping_limit_date": deadline}
        for name, freight in [("late", 2.0), ("early", 4.0)]
        for seller, deadline in deadlines.items()
    ]
    return {
        "orders": orders,
        "order_items": [*items, make_item("punctual", 1.0, seller="stranger")],
        "customers": [make_customer(name) for name in delivery_dates],
        "sellers": [{"seller_id": name, "seller_state": "BB"} for name in deadlines],
    }


def test_equally_late_sellers_share_a_rank(report):
    assert sorted(
        report(delivery.seller_delivery_scorecard, **make_delivery_sources())
    ) == [
        ("s1", "BB", 2, 4, 0.5, 0.5, 1, 1),
        ("s2", "BB", 2, 4, 0.5, 0.5, 0, 1),
        ("stranger", None, 1, 0, 0, 0, None, 1),
    ]


def test_corridor_counts_distinct_orders_and_requires_both_states(report):
    (corridor,) = report(delivery.delivery_by_corridor_month, **make_delivery_sources())
    assert corridor[1:] == ("BB", "AA", 2, 2, 4, -2, 14, 3, 0.5, 0.5, 1)


def test_persona_dashboard_uses_customer_state_from_latest_order(report):
    rows = report(
        customers.persona_dashboard,
        orders=[order("a1"), order("a2"), order("b"), order("c")],
        order_items=[make_item("a1", 60.0), make_item("a2", 40.0), make_item("b", 5.0)],
        order_payments=[
            make_payment("a1", "boleto", 60.0),
            make_payment("b", "boleto", 5.0),
        ],
        customers=[
            make_customer("a1", "a", "BB"),
            make_customer("a2", "a", "CC"),
            make_customer("b", state="BB"),
            make_customer("c", state=None),
        ],
    )
    assert sorted(rows) == [
        ("BB", "boleto", "Casual Buyer", 1, 1, 5, 0.5),
        ("BB", "boleto", "VIP", 1, 2, 100, 0.5),
        ("unknown", "unknown", "Casual Buyer", 1, 1, 0, 1),
    ]


def make_purchase_sources(*purchases):
    """Build source rows from (customer unique ID, purchase date, amount) tuples."""
    return {
        "orders": [
            order(str(i), purchased_at)
            for i, (_, purchased_at, _) in enumerate(purchases)
        ],
        "order_items": [
            make_item(str(i), amount) for i, (*_, amount) in enumerate(purchases)
        ],
        "customers": [
            make_customer(str(i), unique_id)
            for i, (unique_id, *_) in enumerate(purchases)
        ],
    }


def test_cohort_has_row_for_each_later_month_with_orders_from_any_customer(report):
    sources = make_purchase_sources(
        ("a", "2024-01-05", 10.0),
        ("b", "2024-01-06", 30.0),
        ("c", "2024-02-01", 7.0),
        ("a", "2024-04-01", 1.0),
        ("a", "2024-04-02", 3.0),
    )
    rows = sorted(report(customers.customer_lifetime_value, **sources))
    assert rows[0].cohort_month == day("2024-01-01")
    assert [row[2:] for row in rows] == [
        (0, 2, 2, 2, 40, 1, 20),
        (1, 2, 0, 0, 0, 0, 20),
        (3, 2, 1, 2, 4, 0.5, 22),
        (0, 1, 1, 1, 7, 1, 7),
        (2, 1, 0, 0, 0, 0, 7),
    ]


def test_customers_churn_and_reactivate_across_year_without_orders(report):
    sources = make_purchase_sources(
        ("a", "2020-01-05", 50.0),
        ("b", "2020-06-01", 10.0),
        ("c", "2021-06-01", 5.0),
        ("a", "2023-03-01", 2.0),
    )
    assert sorted(report(customers.customer_persona_migration, **sources)) == [
        (2020, "New", "Casual Buyer", 1, 1, 10, 0.5),
        (2020, "New", "VIP", 1, 1, 50, 0.5),
        (2021, "Casual Buyer", "VIP", 1, 1, 10, 1),
        (2021, "New", "Casual Buyer", 1, 1, 5, 1),
        (2021, "VIP", "Inactive/Historical", 1, 0, 0, 1),
        (2023, "Casual Buyer", "Inactive/Historical", 1, 0, 0, 1),
        (2023, "Inactive/Historical", "Casual Buyer", 1, 1, 2, 1),
        (2023, "VIP", "Inactive/Historical", 1, 0, 0, 1),
    ]


def test_month_with_empty_sample_is_reported_only_if_it_has_sales(report):
    months = range(1, 13)
    rows = report(
        revenue.revenue_sample_estimate,
        orders=[order(str(month), f"2024-{month:02}-10") for month in months],
        order_items=[make_item(str(month), 10.0) for month in months[:8]],
    )
    assert sorted((row.sample_pct, row[1].month) for row in rows) == [
        (pct, month) for pct in (10, 50) for month in months[:8]
    ]
    assert {row[2:] for row in rows if row.sample_pct == 50} == {(0, 0), (1, 20)}
