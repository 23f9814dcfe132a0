"""DataFrame materialization, to avoid recomputation across branches of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayline.session import new_scratch_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a new scratch directory under the shared directory and read it back.

    Unlike a cache, the copy survives executor loss. It also gives the planner accurate size
    statistics and allows column pruning for each reader. The scratch directory is deleted when
    the application exits.
    """
    scratch = new_scratch_folder(df.sparkSession, "scratch")
    materialized = scratch.store(df)
    scratch.discard_on_exit()
    return materialized
