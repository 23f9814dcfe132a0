"""Test parsing, date, money and aggregate expressions against manually computed values."""

import math

import pytest
from pyspark.sql import functions as F

from assayline.functions import dates, money, parsing, stats
from assayline.functions.columns import alias_columns, quote_identifier
from assayline.functions.geo import great_circle_km
from tests.support import (
    collect_by_key,
    day,
    parse_utc_timestamp,
    collect_single_row,
    values,
)


@pytest.fixture
def read(frame):
    def apply_parser(parser, texts):
        df = frame(enumerate(texts), "position INT, text STRING")
        return dict(
            zip(texts, values(df.withColumn("x", parser("text")), "x", "position"))
        )

    return apply_parser


def test_decimal_number(read):
    valid_cases = {
        "12": 12,
        " -1.50  ": -1.5,
        "+2E3": 2000,
        "5.": 5,
        ".5": 0.5,
        "1e308": 1e308,
    }
    # Synthetic malformed values, several of which a plain cast would accept.
    invalid_inputs = [
        None,
        "",
        "-",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1,204.55",
        "0x1p3",
        "2d",
        "\t1",
        "1\n",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert read(parsing.decimal_number, expected) == expected


def test_whole_number(read):
    valid_cases = {"7": 7, " 00100 ": 100, "-3": -3, "+3": 3, "2147483647": 2**31 - 1}
    # Synthetic malformed values.
    invalid_inputs = [None, "", "1a", "1.0", "4471-200", "2147483648", "\t1", "٣"]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert read(parsing.whole_number, expected) == expected


def test_iso_date(read):
    # Synthetic malformed dates.
    invalid_inputs = [
        None,
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "29/02/2024",
        "2024",
        "0000-01-01",
    ]
    expected = {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid_inputs)
    assert read(parsing.iso_date, expected) == expected


def test_string_normalization_preserves_accents(read):
    assert read(parsing.lower_trimmed, [" SÃO Jó ", None]) == {
        " SÃO Jó ": "são jó",
        None: None,
    }
    assert read(parsing.upper_trimmed, [" kv "]) == {" kv ": "KV"}


def test_utc_date_and_month_ignore_session_time_zone(frame):
    timestamps = [
        parse_utc_timestamp("1969-12-31 23:59:59.5"),
        parse_utc_timestamp("2024-03-01 00:00:00"),
    ]
    df = frame(zip(timestamps), "ts TIMESTAMP").withColumns(
        {
            "day": dates.utc_date("ts"),
            "month": dates.utc_midnight(dates.utc_month("ts")),
        }
    )
    assert values(df, "day", "ts") == [day("1969-12-31"), day("2024-03-01")]
    assert values(df, "month", "ts") == [
        parse_utc_timestamp("1969-12-01"),
        parse_utc_timestamp("2024-03-01"),
    ]


def test_calendar_parts(frame):
    dates_df = frame(
        zip(map(day, ["2023-01-01", "2024-02-29", "2024-03-31"])), "d DATE"
    )
    parts_by_date = collect_by_key(
        dates_df.select("d", *dates.calendar_parts("d")), "d"
    )
    assert [tuple(row.values())[1:] for row in parts_by_date.values()] == [
        (2023, 1, 1, 52, 1, False, False),
        (2024, 2, 1, 9, 5, True, False),
        (2024, 3, 1, 13, 1, True, True),
    ]


def test_cyclical_encoding_wraps_at_period(spark):
    months_df = spark.range(1, 13).selectExpr("int(id) AS m")
    encoded = collect_by_key(
        months_df.select("m", *dates.cyclical_encoding("m", 12, "x")), "m"
    )
    assert (encoded[3]["x_sin"], encoded[3]["x_cos"]) == (1, 0)
    assert (encoded[12]["x_sin"], encoded[12]["x_cos"]) == (0, 1)
    assert math.copysign(1, encoded[9]["x_cos"]) == 1


def test_money_arithmetic_is_exact_to_the_cent(frame):
    amounts_df = frame([(0.1,), (0.2,), (None,)], "x DOUBLE")
    assert amounts_df.agg(money.money_sum("x")).first()[0] == 0.3
    assert amounts_df.filter("x IS NULL").agg(money.money_sum("x")).first()[0] is None
    assert (
        amounts_df.select(money.money_difference("0.1D + 0.2D", "0.3D")).first()[0] == 0
    )


def test_exact_five_percent_difference_is_outside_tolerance(frame):
    cases = [(1, -1.0, 20.2), (2, 1.01, 20.2), (3, 0.04, 0.0), (4, 0.05, 0.0)]
    df = frame(cases, "n INT, gap DOUBLE, revenue DOUBLE")
    result_df = df.select(
        "n", *alias_columns(fine=money.is_within_tolerance("gap", "revenue"))
    )
    assert values(result_df, "fine", "n") == [True, False, True, False]


def test_aggregates_handle_ties_and_nulls(frame):
    df = frame(
        [("b", 4), ("a", 4), ("c", 1), ("d", 2), ("e", None)], "name STRING, x INT"
    )
    aggregations = alias_columns(
        top=stats.first_by("name", "-x", where="x IS NOT NULL"),
        nobody=stats.first_by("name", "x", where="x > 9"),
        share=stats.share_where("x > 1"),
        median=stats.lower_median("x"),
    )
    assert collect_single_row(df.agg(*aggregations)) == {
        "top": "a",
        "nobody": None,
        "share": 0.75,
        "median": 2,
    }


def test_percent_change_from_zero_is_null(frame):
    df = frame([(110.0, 0.0), (110.0, 100.0)], "now DOUBLE, before DOUBLE")
    changes_df = df.withColumn("x", stats.percent_change("now", "before"))
    assert values(changes_df, "x", "before") == [None, 10]


def test_nearest_rank_avoids_floating_point_error(spark):
    # In floating point, 0.07 * 100 is slightly above 7.
    assert spark.range(100, 101).select(stats.nearest_rank(7, "id")).first()[0] == 7


def test_great_circle_distance(frame):
    routes_df = frame([(0.0,), (90.0,), (180.0,), (None,)], "lng DOUBLE")
    distances_km = values(
        routes_df.withColumn("km", great_circle_km("0", "0", "0", "lng")), "km", "lng"
    )
    assert distances_km == pytest.approx([None, 0, 6371 * math.pi / 2, 6371 * math.pi])


def test_quote_identifier_escapes_special_characters(spark):
    name = "Div `Yield`. %"
    assert (
        spark.range(1)
        .select(F.lit(5).alias(name))
        .selectExpr(quote_identifier(name))
        .first()[0]
        == 5
    )
