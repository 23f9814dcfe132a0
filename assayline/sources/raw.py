"""Readers for raw feeds already stored as Parquet, one ``<name>.parquet`` per manifest source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.sources.manifest import standard_manifest

# Landed index files provide these via file name and modification time; Parquet rows store them.
UPLOAD_COLUMNS = "source_file STRING, landed_at TIMESTAMP"


def get_raw_schema(name: str) -> str:
    """Return the DDL schema of a raw feed."""
    source = (standard_manifest("market") | standard_manifest("retail"))[name]
    return f"{UPLOAD_COLUMNS}, {source.schema}" if source.layouts else source.schema


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed with its explicit schema, without applying data quality rules."""
    return spark.read.schema(get_raw_schema(name)).parquet(f"{data_dir}/{name}.parquet")


def stream_raw(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a raw feed from the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.schema(get_raw_schema(name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
