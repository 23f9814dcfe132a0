"""Test time series operators against pure Python reference implementations."""

import statistics
from random import Random

import numpy as np
import pytest

from assayline.operators.series import SMOOTHING_BLOCK_SIZE, TimeSeriesSpec
from tests.support import day, values

SERIES = TimeSeriesSpec(("name",), "step")
SORT_COLUMNS = ["name", "step"]


@pytest.fixture
def series(frame):
    def build_series(**values_by_name):
        rows = [
            (name, *point)
            for name, xs in values_by_name.items()
            for point in enumerate(xs)
        ]
        Random(0).shuffle(rows)
        return frame(rows, "name STRING, step INT, x DOUBLE")

    return build_series


def generate_noise(count, null_share=0.0):
    rng = Random(count)
    return [
        None if rng.random() < null_share else rng.gauss(0, 2) for _ in range(count)
    ]


def get_rolling_windows(xs, window_size):
    windows = (xs[max(0, end - window_size) : end] for end in range(1, len(xs) + 1))
    return [[x for x in window if x is not None] for window in windows]


def assert_close(actual, expected, tolerance):
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=tolerance
    )
    assert [x is None for x in actual] == [x is None for x in expected]


def test_lag_and_lead_are_partitioned_by_series(series):
    df = series(a=[1, 2, 3], b=[10, 20]).withColumns(
        {"before": SERIES.lag("x"), "after": SERIES.lead("x", 2)}
    )
    assert values(df, "before", SORT_COLUMNS) == [None, 1, 2, None, 10]
    assert values(df, "after", SORT_COLUMNS) == [3, None, None, None, None]


@pytest.mark.parametrize("rows", [1, 2, 9, 17, 252])
def test_rolling_max(series, rows):
    a = generate_noise(600, null_share=0.2)
    b = generate_noise(5)
    actual = values(
        SERIES.with_rolling_max(series(a=a, b=b), "x", rows, "top"), "top", SORT_COLUMNS
    )
    assert actual == [
        max(window, default=None)
        for xs in (a, b)
        for window in get_rolling_windows(xs, rows)
    ]


def test_rolling_stddev_with_split_and_unsplit_windows(series):
    a = [None] * 9 + generate_noise(200, null_share=0.3)
    b = generate_noise(3)
    window_sizes = {
        f"over_{window_size}": window_size for window_size in (2, 13, 20, 21, 63)
    }
    result_df = SERIES.with_rolling_stddev(series(a=a, b=b), "x", window_sizes)
    assert result_df.columns == ["name", "step", "x", *window_sizes]
    table = result_df.orderBy(SORT_COLUMNS).toArrow()
    for column, window_size in window_sizes.items():
        windows = get_rolling_windows(a, window_size) + get_rolling_windows(
            b, window_size
        )
        expected = [
            statistics.stdev(window) if len(window) > 1 else None for window in windows
        ]
        assert_close(table[column].to_pylist(), expected, 1e-12)


def test_rolling_stddev_is_numerically_stable_with_large_offset_and_after_spike(series):
    offset_values = [1e6 + x for x in generate_noise(80)]
    spike_values = [1e12] + [0.0] * 79
    result_df = SERIES.with_rolling_stddev(
        series(a=offset_values, b=spike_values), "x", {"s": 63}
    )
    offset_stddev, post_spike_stddev = values(
        result_df.filter("step = 79"), "s", SORT_COLUMNS
    )
    assert offset_stddev == pytest.approx(
        statistics.stdev(offset_values[-63:]), rel=1e-9
    )
    assert post_spike_stddev == 0


@pytest.mark.parametrize("rows", [2, 14, SMOOTHING_BLOCK_SIZE + 1])
def test_wilder_average_matches_recurrence_across_blocks(series, rows):
    xs = [1e40] + [abs(x) for x in generate_noise(3 * SMOOTHING_BLOCK_SIZE)]
    expected = [None] * (rows - 1) + [statistics.fmean(xs[:rows])]
    for x in xs[rows:]:
        expected.append(((rows - 1) * expected[-1] + x) / rows)
    result_df = SERIES.with_wilder_average(series(a=xs, b=[5]), "x", rows, "smooth")
    assert_close(values(result_df, "smooth", SORT_COLUMNS), [*expected, None], 1e-11)


def test_months_earlier_uses_calendar_offsets(frame):
    months = [
        None,
        day("2023-01-01"),
        day("2023-11-01"),
        day("2023-12-01"),
        day("2024-01-01"),
    ]
    monthly_spec = TimeSeriesSpec((), "month")
    df = frame(zip(months, range(5)), "month DATE, x INT").withColumns(
        {
            "month_ago": monthly_spec.months_earlier("x", 1),
            "year_ago": monthly_spec.months_earlier("x", 12),
        }
    )
    assert values(df, "month_ago", "x") == [None, None, None, 2, 3]
    assert values(df, "year_ago", "x") == [None, None, None, None, 1]


def test_run_includes_terminating_row(series):
    df = series(a=[0, -1, -2, 0, 0, -3]).withColumn("run", SERIES.run_number("x = 0"))
    assert values(df, "run", SORT_COLUMNS) == [0, 1, 1, 1, 2, 3]
