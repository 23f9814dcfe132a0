"""Test joins, unions, sampling and DataFrame materialization."""

from assayline.operators.frames import append_scalar_columns, union_all
from assayline.operators.joins import (
    broadcast_if_small,
    lookup_join,
    null_safe_join,
    find_orphan_keys,
)
from assayline.operators.lineage import materialize
from assayline.operators.sampling import in_sample
from assayline.session import get_shared_folder, temporary_settings
from tests.support import assert_same_rows, get_physical_plan, values


def test_null_keys_match_in_null_safe_join_but_not_lookup_join(frame):
    fact_df = frame([(1, "a"), (2, None), (3, ""), (4, "z")], "n INT, k STRING")
    dimension_df = frame(
        [("a", "A"), (None, "NULL"), ("", "EMPTY")], "k STRING, label STRING"
    )
    joined_df = lookup_join(fact_df, dimension_df, "k")
    assert joined_df.columns == ["n", "k", "label"]
    assert values(joined_df, "label", "n") == ["A", None, "EMPTY", None]
    null_safe_df = null_safe_join(fact_df, dimension_df, ["k"], "left")
    assert values(null_safe_df, "label", "n") == ["A", "NULL", "EMPTY", None]


def test_finds_orphan_keys_when_parent_has_null_keys(frame):
    child_df = frame(zip(["a", "x", "x", None]), "k STRING")
    parent_df = frame(zip(["a", "a", None]), "k STRING")
    assert find_orphan_keys(child_df, parent_df, "k").collect() == [("x", 2)]


def test_broadcasts_only_within_row_limit(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        within_limit_plan, over_limit_plan = (
            get_physical_plan(
                spark.range(100).join(broadcast_if_small(spark.range(10), limit), "id")
            )
            for limit in (10, 9)
        )
    assert "BroadcastHashJoin" in within_limit_plan
    assert "Broadcast" not in over_limit_plan


def test_union_fills_missing_columns_with_null(frame):
    union_df = union_all(
        [frame([(1, 5.0)], "n INT, volume DOUBLE"), frame([(2,)], "n INT")]
    )
    assert values(union_df, "volume", "n") == [5, None]


def test_appends_scalar_columns_to_every_row(spark):
    summary_df = spark.range(5).selectExpr("count(*) AS n", "max(id) AS top")
    assert append_scalar_columns(spark.range(2), summary_df).collect() == [
        (0, 5, 4),
        (1, 5, 4),
    ]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_ids(num_partitions, seed):
        keys_df = spark.range(20_000, numPartitions=num_partitions)
        return values(keys_df.filter(in_sample("id", 0.1, seed)), "id", "id")

    assert 1800 < len(sample_ids(1, 42)) < 2200
    assert sample_ids(1, 42) == sample_ids(7, 42) != sample_ids(7, 43)


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(10))
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, spark.range(10))
