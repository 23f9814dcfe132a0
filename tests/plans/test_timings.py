"""Tests that the timing job covers every variant."""

from assayline.plans.revenue_timings import revenue_build_timings
from tests.support import collect_by_key


def test_every_variant_is_timed(spark, awkward_dir):
    timings = collect_by_key(
        revenue_build_timings(spark, awkward_dir), "variant", "step"
    )
    variants = ["sample_10_pct", "sample_50_pct", "full", "cached"]
    rows_10_pct, rows_50_pct, rows_full, rows_cached = (
        timings[name, "revenue_monthly"]["rows_in"] for name in variants
    )
    assert 0 < rows_10_pct < rows_50_pct < rows_full == rows_cached
    join_variants = ["catalog_shuffled", "catalog_broadcast_if_small"]
    assert {name for name, _ in timings} == {*variants, "cache_fill", *join_variants}
    assert all(row["seconds"] > 0 for row in timings.values())
