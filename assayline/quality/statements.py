"""Reference DuckDB queries that define the expected output of the Spark jobs in tests.

Each statement is stored as ``sql/<name>.sql`` next to its job's code. A statement declares its
dependencies at the top of the file, as in ``-- uses: market_daily_returns``.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = tuple(sorted(Path(__file__).resolve().parents[1].glob("*/sql")))
USES_DIRECTIVE = "-- uses:"


def find_statement_files(folders: Sequence[Path] = SQL_FOLDERS) -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        path.stem: path for folder in folders for path in sorted(folder.glob("*.sql"))
    }


def statement(name: str, folders: Sequence[Path] = SQL_FOLDERS) -> str:
    """Return the named statement as one query over the raw tables, with its dependencies as CTEs."""
    files = find_statement_files(folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text("utf-8")
        for line in sql.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
