"""Fixture for building market DataFrames from hand-written quotes."""

import pytest

from assayline.market.frames import MarketFrames
from tests.support import index, write_raw_tables


@pytest.fixture
def market(spark, tmp_path):
    """Return a ``MarketFrames`` factory, called as ``market(quotes)``.

    If no registry is given, the benchmark is registered as a broad index and all others as sectors.
    """

    def build_market_frames(quotes, registry=None, vix=()):
        index_names = {quote["source_file"].removesuffix(".csv") for quote in quotes}
        default_registry = [
            index(name, "broad" if name == "CORE 50" else "sector")
            for name in index_names
        ]
        data_dir = write_raw_tables(
            tmp_path / "raw",
            index_quotes=quotes,
            index_registry=registry or default_registry,
            vix_quotes=[
                {"date_text": trade_date, "close_text": str(close)}
                for trade_date, close in vix
            ],
        )
        return MarketFrames(spark, data_dir)

    return build_market_frames
