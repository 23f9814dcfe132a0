"""Helpers for writing expressions as either SQL strings or ``Column`` objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a ``Column``; pass a ``Column`` through."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression to its keyword name, for unpacking into ``select`` or ``agg``."""
    return [
        F.expr(f"({expr}) AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def sql_in_list(column: str, values: tuple[str, ...]) -> str:
    """Build a SQL ``IN`` predicate. Values must be simple strings that need no SQL escaping."""
    return f"{column} IN ({', '.join(repr(value) for value in values)})"


def quote_identifier(name: str) -> str:
    """Quote and escape a column name from a source file for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"
