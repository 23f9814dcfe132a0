"""Shared fixtures: a session-scoped SparkSession and synthetic datasets."""

from __future__ import annotations

from functools import partial

import pytest

from assayline.operators.frames import small_frame
from assayline.session import build_session
from assayline.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import get_sample_dir, write_raw_tables

# Test inputs are too small to justify the overhead of the JVM's optimising (C2) compiler.
JVM_C1_ONLY_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_C1_ONLY_OPTIONS,
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory, ``frame(rows, ddl)``, that creates a small DataFrame."""
    return partial(small_frame, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over realistic, edge-case (ties and malformed values) and empty tables."""
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")
