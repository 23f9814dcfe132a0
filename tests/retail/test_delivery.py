"""Tests for geolocation, delivery facts and marts against hand-calculated values."""

from assayline.retail import delivery_marts
from tests.retail.rows import make_customer, make_item, order, make_geolocation
from tests.support import (
    collect_by_key,
    parse_utc_timestamp,
    collect_single_row,
    values,
)

ESTIMATED_DELIVERY_DATE = "2024-01-20"


def test_geolocation_joins_on_zip_and_state_without_fan_out(retail):
    frames = retail(
        geolocation=[
            make_geolocation("00100", " aa ", "10"),
            make_geolocation("100", "AA", "20"),
            make_geolocation("100", "AA", "99,9"),
            make_geolocation("100", "BB", "50"),
            make_geolocation("100", None, "70"),
        ],
        customers=[
            make_customer("1", state="aa"),
            make_customer("2", state="CC"),
            make_customer("3", state=None),
        ],
    )
    assert values(frames.customer_geo, "customer_lat", "customer_id") == [
        15,
        None,
        None,
    ]


def test_assigns_every_delivery_status_bucket(retail):
    delivery_dates = {
        "early": "2024-01-19 23:59:59",
        "on_time": "2024-01-20 23:59:59",
        "late_1_3_days": "2024-01-23",
        "late_4_7_days": "2024-01-27",
        "late_8_plus_days": "2024-01-28",
        "delivery_timestamp_missing": None,
    }
    orders = [
        *(
            order(name, promised=ESTIMATED_DELIVERY_DATE, received=date)
            for name, date in delivery_dates.items()
        ),
        order("estimated_timestamp_missing", received=ESTIMATED_DELIVERY_DATE),
        order(
            "not_delivered",
            status="canceled",
            promised=ESTIMATED_DELIVERY_DATE,
            received=ESTIMATED_DELIVERY_DATE,
        ),
        order(
            "no status",
            status=None,
            promised=ESTIMATED_DELIVERY_DATE,
            received=ESTIMATED_DELIVERY_DATE,
        ),
    ]
    deliveries_df = retail(orders=orders).delivery_fact
    rows_by_order = collect_by_key(deliveries_df, "order_id")
    assert rows_by_order.pop("no status")["delivery_status_bucket"] is None
    assert [row["delivery_status_bucket"] for row in rows_by_order.values()] == list(
        rows_by_order
    )
    late_flags = [
        rows_by_order[key]["is_late"]
        for key in ("on_time", "late_1_3_days", "not_delivered")
    ]
    assert late_flags == [0, 1, None]

    summary = collect_single_row(delivery_marts.build_delivery_summary(deliveries_df))
    assert tuple(summary.values()) == (5, 3.4, 3, 13.4, None, 10, 0.6, 0.4, 0.2, 0.2)


def test_rollup_keeps_negative_prices_and_unmatched_sellers_but_drops_null_sellers(
    retail,
):
    items = [
        make_item("o", 10.0, None, "p", "s"),
        make_item("o", -4.0, None, "p", "s"),
        make_item("o", None, None, None, "s"),
        make_item("o", 99.0, 1.0, "p", None),
    ]
    row = collect_single_row(retail(order_items=items).rollup)
    assert tuple(row.values())[:6] == ("o", "s", 3, 1, 6, None)
    assert row["seller_state"] is None


def test_states_with_equal_delay_share_a_rank(retail):
    delivery_dates = {"AA": "2024-01-25", "BB": "2024-01-25", "CC": "2024-01-15"}
    frames = retail(
        orders=[
            order(state, promised=ESTIMATED_DELIVERY_DATE, received=date)
            for state, date in delivery_dates.items()
        ],
        customers=[make_customer(state, state=state) for state in delivery_dates],
    )
    hotspots_df = delivery_marts.rank_delay_hotspots(frames.addressed_deliveries)
    assert values(hotspots_df, "hotspot_rank", "customer_state") == [1, 1, 2]


def test_uses_latest_valid_review_and_breaks_ties_by_lowest_score(retail):
    answer_dates = {
        1: None,
        5: "2024-02-01",
        4: "2024-02-02",
        3: "2024-02-02",
        10: "2024-02-03",
    }
    reviews = [
        {"review_id": "r", "order_id": "o", "review_score": score}
        | {"review_answer_timestamp": answered_at and parse_utc_timestamp(answered_at)}
        for score, answered_at in answer_dates.items()
    ]
    frames = retail(orders=[order("o"), order("silent")], order_reviews=reviews)
    scores_df = delivery_marts.aggregate_review_scores(
        frames.delivery_outcomes, frames.raw("raw_order_reviews")
    )
    assert scores_df.collect() == [("delivery_timestamp_missing", 2, 1, 3, 0)]
