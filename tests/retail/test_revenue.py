"""Tests for revenue facts and marts against hand-calculated values."""

from assayline.retail import revenue_marts
from assayline.retail.revenue_marts import MONTH
from tests.retail.rows import (
    make_customer,
    make_item,
    order,
    make_payment,
    make_product,
)
from tests.support import collect_by_key, collect_single_row, values


def test_primary_payment_type_comes_from_largest_single_payment(retail):
    payments = [
        make_payment("o", " VOUCHER ", 30.0),
        make_payment("o", "voucher", 30.0),
        make_payment("o", None, 50.0),
        make_payment("o", "credit_card", 50.0, installments=6),
        make_payment("o", "boleto", -20.0),
        make_payment("o", "boleto", None),
    ]
    row = collect_single_row(retail(order_payments=payments).order_payments)
    assert tuple(row.values()) == ("o", 160, 4, 6, "credit_card,voucher", "credit_card")


def test_categories_fall_back_to_original_name_then_unknown(retail):
    frames = retail(
        products=[
            make_product("1", "livros"),
            make_product("2", " livros"),
            make_product("3", None),
        ],
        category_translation=[
            {
                "product_category_name": "livros",
                "product_category_name_english": "books",
            }
        ],
        order_items=[make_item("o", 1.0, product=key) for key in "1234"],
    )
    categories = values(frames.lines, "product_category_en", "product_id")
    assert categories == ["books", " livros", "unknown", "unknown"]


def test_fact_excludes_orphans_and_joins_items_and_payments_without_fan_out(retail):
    frames = retail(
        orders=[order("sold"), order("unpaid", status=" CANCELED "), order("empty")],
        order_items=[
            make_item("sold", 10.0, 0.1),
            make_item("sold", 10.0, 0.2),
            make_item("unpaid", 5.0),
        ],
        order_payments=[
            make_payment(key, None, 10.15) for key in ("sold", "sold", "empty", "ghost")
        ],
        customers=[make_customer("sold")],
    )
    rows_by_order = collect_by_key(frames.fact, "order_id")
    metric_columns = (
        "revenue_total",
        "n_payments",
        "payment_reconciliation_delta",
        "is_revenue_recognised",
    )
    assert {
        key: [row[name] for name in metric_columns]
        for key, row in rows_by_order.items()
    } == {
        "sold": [20.3, 2, 0, 1],
        "unpaid": [5, None, 5, 0],
    }
    assert rows_by_order["sold"]["customer_state"] == "AA"


def test_fact_schema_is_unchanged_without_customers(retail):
    frames = retail(
        orders=[order("o")],
        order_items=[make_item("o", 1.0)],
        customers=[make_customer("o")],
    )
    assert frames.anonymous_fact.dtypes == frames.fact.dtypes
    assert collect_single_row(frames.anonymous_fact)["customer_state"] is None


def test_growth_is_null_after_missing_or_zero_revenue_month(retail):
    revenue = {"2023-01": 100.0, "2023-02": 150.0, "2023-12": 0.0, "2024-01": 300.0}
    frames = retail(
        orders=[order(month, f"{month}-15") for month in revenue],
        order_items=[make_item(*sale) for sale in revenue.items()],
    )
    monthly = (
        revenue_marts.revenue_monthly(frames.anonymous_fact).orderBy(MONTH).toArrow()
    )
    assert monthly["revenue_mom_pct"].to_pylist() == [None, 50, None, None]
    assert monthly["revenue_yoy_pct"].to_pylist() == [None, None, None, 200]
    assert monthly["revenue_rolling_3m"].to_pylist() == [100, 250, 250, 450]


def test_equal_revenues_share_a_rank_despite_floating_point_error(retail):
    sales = [("a", 0.1), ("a", 0.2), ("b", 0.3), ("c", 0.15)]
    frames = retail(
        orders=[order("o")],
        products=[make_product(name, name) for name in "abc"],
        order_items=[make_item("o", price, product=name) for name, price in sales],
    )
    rows = (
        frames.revenue_by_category.orderBy("product_category_en").drop(MONTH).collect()
    )
    assert rows == [
        ("a", 1, 0.3, 0.4, 1),
        ("b", 1, 0.3, 0.4, 1),
        ("c", 1, 0.15, 0.2, 2),
    ]


def test_summary_compares_consecutive_365_day_windows(retail):
    sales = {"2023-12-31": 1.0, "2023-01-01": 2.0, "2022-12-31": 4.0, "2022-01-01": 8.0}
    sales |= {"2021-12-31": 16.0, None: 32.0}
    frames = retail(
        orders=[order(str(purchased_at), purchased_at) for purchased_at in sales],
        order_items=[
            make_item(str(purchased_at), price) for purchased_at, price in sales.items()
        ],
    )
    fact_df = frames.fact
    marts = revenue_marts.build_revenue_by_state(
        fact_df
    ), revenue_marts.build_revenue_by_payment(fact_df)
    summary = collect_single_row(
        revenue_marts.build_revenue_summary(fact_df, frames.revenue_by_category, *marts)
    )
    assert tuple(summary.values()) == (6, 63, 3, 12, 10.5, -75, "unknown", None, None)
