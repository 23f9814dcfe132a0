"""Tests for session defaults, the shared directory, temporary settings and concurrent steps."""

from types import SimpleNamespace

import pytest

from assayline.session import (
    new_scratch_folder,
    run_concurrently,
    get_shared_folder,
    temporary_settings,
)


def test_defaults_do_not_override_explicit_config(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_folder(spark, "test").path for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_settings_are_restored(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.files.minPartitionNum": "3",
    }
    original_values = [spark.conf.get(name, None) for name in overrides]
    with temporary_settings(spark, overrides):
        assert [spark.conf.get(name) for name in overrides] == ["17", "3"]
    assert [spark.conf.get(name, None) for name in overrides] == original_values


def test_run_concurrently_preserves_order_and_waits_for_all_steps_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(2).count())
        )
    assert finished == [2]
