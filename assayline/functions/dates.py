"""Date expressions. Timestamps convert to UTC dates regardless of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns

SECONDS_PER_DAY = 86_400
CYCLE_DECIMALS = 12


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
    )


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(date: Column) -> Column:
    """Return the timestamp at which a date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def month_number(date: str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.expr(f"year({date}) * 12 + month({date})")


def calendar_parts(date: str) -> list[Column]:
    """Extract year, month, quarter, ISO week, weekday (Sunday = 1) and calendar period-end flags."""
    return alias_columns(
        trade_year=f"year({date})",
        trade_month=f"month({date})",
        trade_quarter=f"quarter({date})",
        trade_week=f"weekofyear({date})",
        day_of_week=f"dayofweek({date})",
        is_month_end=f"{date} = last_day({date})",
        is_quarter_end=f"{date} = last_day({date}) AND month({date}) IN (3, 6, 9, 12)",
    )


def cyclical_encoding(position: str, period: int, prefix: str) -> list[Column]:
    """Encode a cyclical feature as ``<prefix>_sin`` and ``<prefix>_cos`` so it wraps around.

    An integer position has only ``period`` possible angles, so the values are precomputed.
    """
    lookup_index = F.expr(f"pmod({position}, {period})")
    angles = [math.tau * index / period for index in range(period)]
    columns = []
    for trig_func in (math.sin, math.cos):
        # Adding 0.0 normalizes any negative zero produced by rounding.
        values = [round(trig_func(angle), CYCLE_DECIMALS) + 0.0 for angle in angles]
        columns.append(
            F.get(F.lit(values), lookup_index).alias(f"{prefix}_{trig_func.__name__}")
        )
    return columns
