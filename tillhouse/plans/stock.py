"""Validate stock level readings and select the latest for each store and product."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.columns import all_not_null_sql
from tillhouse.functions.parsing import parse_and_filter
from tillhouse.operators.rows import latest_per_key

STORE_PRODUCT_KEYS = ("store_id", "product_id")
IS_LOW_STOCK = "(stock_level <= reorder_threshold) IS TRUE"
# Sort order for the readings of a store and product. The highest values identify the latest reading.
READING_ORDER = ("event_timestamp", "event_id", "stock_level", "reorder_threshold")


def filter_valid_readings(inventory: DataFrame) -> DataFrame:
    """Filter to inventory events with a store, product, stock level and valid timestamp. Duplicates are retained."""
    readings = parse_and_filter(
        inventory.filter(all_not_null_sql(*STORE_PRODUCT_KEYS, "stock_level")),
        "event_timestamp IS NOT NULL",
    )
    return readings.select(
        *STORE_PRODUCT_KEYS,
        "event_id",
        "stock_level",
        "reorder_threshold",
        "event_timestamp",
    )


def get_latest_readings(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest reading for each combination of store, product and any ``extra_keys``."""
    return latest_per_key(
        readings,
        [*STORE_PRODUCT_KEYS, *extra_keys],
        [name for name in READING_ORDER if name not in extra_keys],
    )
