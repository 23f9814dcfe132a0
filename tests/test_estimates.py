"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from assayline.market import distributions
from assayline.market.queries import approx_return_tails
from assayline.quality.statements import statement
from assayline.retail import revenue_reports
from assayline.retail.queries.customers import approx_spend_cutoffs
from assayline.retail.queries.revenue import (
    approx_active_customers,
    revenue_sample_estimate,
)
from tests.support import assert_same_rows, collect_by_key, collect_single_row, run_sql


def query_exact_rows(name, data_dir):
    return run_sql(statement(name), data_dir).to_pylist()


def get_dated_revenue_orders(data_dir):
    orders = query_exact_rows("order_revenue_fact", data_dir)
    return [
        row
        for row in orders
        if row["is_revenue_recognised"] and row["order_purchase_month"]
    ]


def assert_is_quantile(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    tolerance = 1 + len(sorted_values) / 10_000
    assert min_rank <= max_rank, "the value does not occur"
    assert min_rank <= target_rank + tolerance and max_rank >= target_rank - tolerance


def test_return_tails(spark, data_dir):
    groups = defaultdict(list)
    for row in query_exact_rows("market_daily_returns", data_dir):
        if row["daily_return_pct"] is not None:
            groups[row["index_category"], row["trade_year"]].append(row)
    tails = collect_by_key(
        approx_return_tails(spark, data_dir), "index_category", "trade_year"
    )

    assert tails.keys() == groups.keys()
    for key, rows in groups.items():
        returns = sorted(row["daily_return_pct"] for row in rows)
        assert tails[key]["n_returns"] == len(rows)
        assert tails[key]["n_indices"] == len({row["index_name"] for row in rows})
        for label, quantile in distributions.TAIL_QUANTILES.items():
            assert_is_quantile(tails[key][f"percentile_{label}"], returns, quantile)


def test_return_tails_stay_accurate_when_many_sketches_merge(spark):
    count = 400_009
    returns_df = spark.range(count, numPartitions=16).selectExpr(
        "'sector' AS index_category",
        "2024 AS trade_year",
        "date_add('2024-01-01', int(id % 250)) AS trade_date",
        "string(id DIV 250) AS index_name",
        f"double(id * 7919 % {count}) AS daily_return_pct",
    )
    tails = collect_single_row(distributions.return_tails(returns_df))
    for label, quantile in distributions.TAIL_QUANTILES.items():
        assert_is_quantile(tails[f"percentile_{label}"], range(count), quantile)


def test_spend_cutoffs(spark, data_dir):
    customers = query_exact_rows("customer_spend_percentile", data_dir)
    spends = sorted(
        s for row in customers if (s := row["total_price_unique_cust"]) is not None
    )
    cutoffs = collect_by_key(approx_spend_cutoffs(spark, data_dir), "value_segment")

    assert {tier: row["quantile"] for tier, row in cutoffs.items()} == {
        "Medium": 0.4,
        "High": 0.85,
    }
    for row in cutoffs.values():
        assert row["customers"] == len(spends)
        if spends:
            assert_is_quantile(row["spend_cutoff"], spends, row["quantile"])
        else:
            assert row["spend_cutoff"] is None


def test_active_customers(spark, data_dir):
    customers_by_group = defaultdict(list)
    for row in get_dated_revenue_orders(data_dir):
        month = row["order_purchase_month"]
        state = row["customer_state"]
        if state is not None and row["customer_unique_id"] is not None:
            for group_key in [
                ("month_state", month, state),
                ("month", month, None),
                ("state", None, state),
                ("all", None, None),
            ]:
                customers_by_group[group_key].append(row["customer_unique_id"])
    estimates = collect_by_key(
        approx_active_customers(spark, data_dir),
        "grain",
        "order_purchase_month",
        "customer_state",
    )

    assert estimates.keys() == customers_by_group.keys()
    for group_key, customer_ids in customers_by_group.items():
        distinct_count = len(set(customer_ids))
        assert estimates[group_key]["total_orders"] == len(customer_ids)
        assert abs(estimates[group_key]["approx_customers"] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_active_customers_are_deduplicated_across_months(spark):
    fact_df = spark.range(600_000).selectExpr(
        "1 AS is_revenue_recognised",
        "make_date(2024, int(id % 7) + 1, 1) AS order_purchase_month",
        "'AA' AS customer_state",
        "string(id % 200000) AS customer_unique_id",
    )
    overall = collect_single_row(
        revenue_reports.estimate_active_customers(fact_df).filter("grain = 'all'")
    )
    assert math.isclose(overall["approx_customers"], 200_000, rel_tol=0.03)


def test_sampled_revenue(spark, data_dir):
    totals_by_month = defaultdict(list)
    for row in get_dated_revenue_orders(data_dir):
        totals_by_month[row["order_purchase_month"]].append(row["revenue_total"])
    estimates_df = revenue_sample_estimate(spark, data_dir)
    estimates = collect_by_key(estimates_df, "sample_pct", "order_purchase_month")

    assert estimates.keys() == {
        (percent, month) for percent in (50, 10) for month in totals_by_month
    }
    for (percent, month), row in estimates.items():
        totals, fraction = totals_by_month[month], percent / 100
        count_std_error = math.sqrt(len(totals) * fraction * (1 - fraction))
        revenue_std_error = math.sqrt(
            sum(total**2 for total in totals) * (1 - fraction) / fraction
        )
        assert (
            abs(row["sampled_orders"] - len(totals) * fraction)
            <= 5 * count_std_error + 5
        )
        abs_error = abs(row["estimated_revenue"] - sum(totals))
        assert abs_error <= 5 * (revenue_std_error + max(totals) / fraction)


def test_sampled_revenue_is_reproducible(spark, awkward_dir):
    first_df, second_df = (
        revenue_sample_estimate(spark, awkward_dir) for _ in range(2)
    )
    assert_same_rows(first_df, second_df)
