"""Helpers for combining DataFrames and creating small ones from local data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def append_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame using a scalar subquery instead of a join."""
    subquery = single_row_df.selectExpr("struct(*)").scalar()
    return df.withColumn("_packed", subquery).selectExpr(
        "* EXCEPT (_packed)", "_packed.*"
    )
