"""Address normalisation and geocoding for customers and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.parsing import (
    decimal_number,
    lower_trimmed,
    upper_trimmed,
    whole_number,
)
from assayline.operators.joins import lookup_join


def build_zip_lookup(geolocation: DataFrame) -> DataFrame:
    """Build a lookup with one location per zip prefix and state, to avoid join fan-out.

    Uses the alphabetically first city name. The table's rules later drop unparseable zip prefixes.
    """
    keys = alias_columns(
        zip_code_prefix=whole_number("geolocation_zip_code_prefix"),
        geo_state=upper_trimmed("geolocation_state"),
    )
    return geolocation.groupBy(*keys).agg(
        *alias_columns(
            avg_lat=F.avg(decimal_number("geolocation_lat")),
            avg_lng=F.avg(decimal_number("geolocation_lng")),
            geo_city=F.min(lower_trimmed("geolocation_city")),
        )
    )


def normalise_customer_addresses(customers: DataFrame) -> DataFrame:
    """Select the customer IDs and zip prefix, and normalise the city and state."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        *alias_columns(
            customer_city_std=lower_trimmed("customer_city"),
            customer_state=upper_trimmed("customer_state"),
        ),
    )


def normalise_seller_addresses(sellers: DataFrame) -> DataFrame:
    """Normalise seller city and state, and parse the zip prefix as a number (null if invalid)."""
    return sellers.select(
        "seller_id",
        *alias_columns(
            seller_zip_code_prefix=whole_number("seller_zip_code_prefix"),
            seller_city_std=lower_trimmed("seller_city"),
            seller_state=upper_trimmed("seller_state"),
        ),
    )


def customer_geo(customers: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Normalise customer addresses and look up their coordinates by zip prefix and state."""
    return _with_coordinates(
        normalise_customer_addresses(customers), zip_lookup, "customer"
    )


def seller_geo(sellers: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Normalise seller addresses and look up their coordinates by zip prefix and state."""
    return _with_coordinates(normalise_seller_addresses(sellers), zip_lookup, "seller")


def _with_coordinates(
    addresses: DataFrame, zip_lookup: DataFrame, prefix: str
) -> DataFrame:
    locations = zip_lookup.selectExpr(
        f"zip_code_prefix AS {prefix}_zip_code_prefix",
        f"geo_state AS {prefix}_state",
        f"avg_lat AS {prefix}_lat",
        f"avg_lng AS {prefix}_lng",
    )
    return lookup_join(
        addresses, locations, f"{prefix}_zip_code_prefix", f"{prefix}_state"
    )
