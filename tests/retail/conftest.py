"""Fixture for building retail DataFrames from a few hand-written rows."""

import pytest

from assayline.retail.frames import RetailFrames
from tests.support import write_raw_tables


@pytest.fixture
def retail(spark, tmp_path):
    """Return a factory: ``retail(orders=[...], order_items=[...])``. Omitted sources are empty."""

    def build_frames(**sources):
        tables = {f"raw_{name}": rows for name, rows in sources.items()}
        return RetailFrames(spark, write_raw_tables(tmp_path / "raw", **tables))

    return build_frames
