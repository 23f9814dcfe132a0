"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from assayline.sources.files import HadoopFileSystem
from assayline.sources.manifest import standard_manifest
from assayline.sources.raw import get_raw_schema
from assayline.sources.warehouse import Table, Warehouse

RAW_TABLES = (*standard_manifest("market"), *standard_manifest("retail"))

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def get_sample_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR, or skip the test if it is unset."""
    base_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return str(Path(base_dir) / name)


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_raw_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named raw schema, filling missing columns with null."""
    fields = (column.split() for column in get_raw_schema(name).split(","))
    schema = pa.schema([(field, ARROW_TYPES[data_type]) for field, data_type in fields])
    return pa.Table.from_pylist(list(rows), schema)


def write_raw_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every raw table as Parquet; tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_csv(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> None:
    """Write an RFC 4180 CSV file with quoted values and unquoted empty fields for nulls."""

    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            value = value.strftime("%Y-%m-%d %H:%M:%S")
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [",".join(header), *(",".join(map(format_field, row)) for row in rows)]
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_landing_tables(landing_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write raw tables as the CSV files that the standard manifests expect."""
    sources = standard_manifest("market") | standard_manifest("retail")
    for name, rows in tables.items():
        if name != "index_quotes":
            columns = make_raw_table(name, []).column_names
            csv_rows = ([*map(row.get, columns)] for row in rows)
            write_csv(landing_dir / sources[name].path, columns, csv_rows)

    with_volume, without_volume = sources["index_quotes"].layouts
    has_volume = {
        row["source_file"]: row["has_volume"]
        for row in tables.get("index_registry", [])
    }
    quotes = tables.get("index_quotes", [])
    for file in {row["source_file"] for row in quotes}:
        header = (with_volume if has_volume.get(file, True) else without_volume).cells
        csv_rows = (
            [*map(row.get, header)] for row in quotes if row["source_file"] == file
        )
        write_csv(landing_dir / sources["index_quotes"].path / file, header, csv_rows)
    return str(landing_dir)


def index(name: str, category: str = "sector", has_volume: bool = True) -> dict:
    """Build an index registry row."""
    return {
        "source_file": f"{name}.csv",
        "index_name": name,
        "index_category": category,
        "has_volume": has_volume,
    }


def make_quote(
    name: str,
    trade_date: object,
    close: object,
    landed: str = "2024-01-01",
    **overrides: object,
) -> dict:
    """Build a raw quote row; open, high and low default to the close price."""
    fields = {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "date": trade_date,
    } | overrides
    text_fields = {
        f"{field}_text": None if x is None else str(x) for field, x in fields.items()
    }
    return {
        "source_file": f"{name}.csv",
        "landed_at": parse_utc_timestamp(landed),
        **text_fields,
    }


def values(df: DataFrame, column: str, order_by: str | Sequence[str]) -> list:
    """Collect a column's values into a list, sorted by the `order_by` columns."""
    return df.orderBy(order_by).select(column).toArrow().column(0).to_pylist()


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows as dicts indexed by the key columns, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {
        tuple(row[name] for name in key) if len(key) > 1 else row[key[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding error."""
    actual_table, expected_table = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual_table), _get_sorted_rows(expected_table), strict=True
    ):
        for name, actual_value, expected_value in zip(
            actual_table.column_names, actual_row, expected_row, strict=True
        ):
            assert _values_equal(
                actual_value, expected_value
            ), f"{name} is {actual_value!r} instead of {expected_value!r} in {actual_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> Iterable[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return zip(*(column.to_pylist() for column in columns), strict=True)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


@contextmanager
def stopping_before(victim: Table) -> Iterator[None]:
    """Simulate a crash after the given table's files are written but before they are published."""
    original_announce = Warehouse._announce

    def announce_or_raise(warehouse, tables, *args):
        if victim in tables:
            raise InterruptedError
        return original_announce(warehouse, tables, *args)

    with patch.object(Warehouse, "_announce", announce_or_raise), pytest.raises(
        InterruptedError
    ):
        yield


@contextmanager
def stopping_after_moves(count: int) -> Iterator[None]:
    """The job in the block dies while publishing, when it has moved that many folders."""
    original_move = HadoopFileSystem.move
    remaining_moves = iter(range(count))

    def move_or_raise(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with patch.object(HadoopFileSystem, "move", move_or_raise), pytest.raises(
        InterruptedError
    ):
        yield


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    """Return the paths of the table's current Parquet files."""
    return set(Path(warehouse.location(table)).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action on `df`, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]
