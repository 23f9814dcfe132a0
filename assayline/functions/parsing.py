"""Strict parsers for string columns. Invalid values become null instead of raising.

A plain cast is too permissive for landed files: it accepts ``NaN``, ``0x1p3`` and ``2d`` as numbers
and ``2024-1`` as a date. Each parser therefore validates the format with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def _cast_if_matches(cell: str, pattern: str, data_type: str) -> str:
    return f"IF({cell} RLIKE r'{pattern}', try_cast({cell} AS {data_type}), NULL)"


def decimal_number(cell: str) -> Column:
    """Parse a finite decimal as a double, allowing a sign, exponent and surrounding spaces."""
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN. Unlike
    # a comparison, it references the value only once, so the string is not parsed twice.
    return F.expr(
        f"nanvl({_cast_if_matches(cell, DECIMAL_PATTERN, 'DOUBLE')} % double('Infinity'), NULL)"
    )


def whole_number(cell: str) -> Column:
    """Parse a 32-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    return F.expr(_cast_if_matches(cell, INTEGER_PATTERN, "INT"))


def iso_date(cell: str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.expr(_cast_if_matches(cell, ISO_DATE_PATTERN, "DATE"))


def lower_trimmed(cell: str) -> Column:
    """Trim and lowercase a value to normalize statuses, payment types and cities."""
    return F.lower(F.trim(cell))


def upper_trimmed(cell: str) -> Column:
    """Trim and uppercase a value to normalize state codes."""
    return F.upper(F.trim(cell))
