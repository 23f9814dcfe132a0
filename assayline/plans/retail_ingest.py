"""Ingest the marketplace's landed CSV sources as typed, validated tables or as raw strings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns, quote_identifier
from assayline.operators.frames import union_all
from assayline.session import run_concurrently
from assayline.sources.landing import (
    NO_EXTRA_FIELDS_RULE,
    EXTRA_FIELDS_COLUMN,
    read_as_text,
    read_typed,
)
from assayline.sources.manifest import Manifest, Source, load_manifest
from assayline.sources.warehouse import (
    BRONZE,
    INGESTION_STAMP,
    PublishResult,
    Table,
    Warehouse,
)

TEXT_LAYER = "text"
LINEAGE_COLUMNS = ("source_file", "ingest_ts")


def bronze_table(source: Source) -> Table:
    """Return the bronze table definition for a source, using the source's name and rules."""
    rules = (*source.rules, NO_EXTRA_FIELDS_RULE)
    return Table(
        BRONZE,
        source.name,
        rules,
        stamp=INGESTION_STAMP,
        unstored=(EXTRA_FIELDS_COLUMN,),
    )


def publish_bronze(
    warehouse: Warehouse, manifest: Manifest, landing_dir: str
) -> dict[str, PublishResult]:
    """Load every source into bronze. Nothing is written if any source has no data rows."""
    spark = warehouse.spark
    sources = manifest.values()
    source_dfs = run_concurrently(
        spark, *(partial(read_typed, spark, s, landing_dir) for s in sources)
    )
    write_tasks = (
        partial(warehouse.replace, bronze_table(source), df)
        for source, df in zip(sources, source_dfs, strict=True)
    )
    return dict(zip(manifest, run_concurrently(spark, *write_tasks), strict=True))


def ingest_retail(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Load bronze only, and return row counts (read, dropped, kept) and null counts per source."""
    manifest = load_manifest(spark, "retail", manifest_path)
    return _build_ingest_summary(
        publish_bronze(Warehouse(spark, output_dir), manifest, landing_dir)
    )


def _build_ingest_summary(results: Mapping[str, PublishResult]) -> DataFrame:
    def summarize_table(name: str, result: PublishResult) -> DataFrame:
        quoted_cols = [
            quote_identifier(column)
            for column in result.rows.drop(INGESTION_STAMP).columns
        ]
        return result.rows.agg(
            *alias_columns(
                table_name=F.lit(name),
                rows_read=f"bigint({result.tally.rows_read})",
                rows_dropped=f"bigint({result.tally.rows_dropped})",
                rows_kept="count(*)",
                null_cells=" + ".join(
                    f"count_if({column} IS NULL)" for column in quoted_cols
                ),
            )
        )

    return union_all(summarize_table(name, result) for name, result in results.items())


def land_retail_text(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Store every source as raw strings, and return a completeness profile for each column.

    Intended for initial profiling of a new export: it needs no schema, drops nothing, and records
    each row's source file and ingestion time.
    """
    manifest = load_manifest(spark, "retail", manifest_path)
    warehouse = Warehouse(spark, output_dir)

    def load_and_profile(source: Source) -> DataFrame:
        table = Table(
            TEXT_LAYER,
            source.name,
            (NO_EXTRA_FIELDS_RULE,),
            "ingest_ts",
            unstored=(EXTRA_FIELDS_COLUMN,),
        )
        published = warehouse.publish(table, read_as_text(spark, source, landing_dir))
        return _profile_columns(source.name, published)

    return union_all(
        run_concurrently(
            spark, *(partial(load_and_profile, s) for s in manifest.values())
        )
    )


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    columns = df.drop(*LINEAGE_COLUMNS).columns
    non_empty_counts = ", ".join(
        f"count_if({quote_identifier(name)} <> '')" for name in columns
    )
    totals = df.selectExpr(
        "count(*) AS row_count",
        f"array({non_empty_counts}) AS filled",
        "count(DISTINCT source_file) AS source_files",
    )
    return totals.selectExpr(
        "*", "posexplode(filled) AS (position, filled_count)"
    ).select(
        *alias_columns(
            table_name=F.lit(table_name),
            column_name=F.get(F.lit(columns), "position"),
            column_position="position + 1",
        ),
        "row_count",
        "filled_count",
        "source_files",
    )
