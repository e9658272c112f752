"""Gold dimension tables, and master data views deduplicated to one row per join key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators.history import open_versions
from tillhouse.operators.rows import latest_per_key
from tillhouse.plans.histories import OPEN_PARTITIONS

CUSTOMER_HISTORY = "silver_customers_scd2"


def publish_customers(lake: Lakehouse) -> None:
    """Overwrite the customer dimension with the current SCD2 versions if the history has changed."""
    lake.table("gold_dim_customers").derive(
        lake.read(CUSTOMER_HISTORY, OPEN_PARTITIONS), open_versions
    )


def publish_products(lake: Lakehouse) -> None:
    """Overwrite the product dimension with the silver products if they have changed."""
    lake.table("gold_dim_products").derive(lake.read("silver_products"))


def publish_stores(lake: Lakehouse) -> None:
    """Overwrite the store dimension with the silver stores if they have changed. Duplicates are retained."""
    lake.table("gold_dim_stores").derive(lake.read("silver_stores"))


def latest_documents(snapshots: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest document for each key, including keys missing from later snapshots."""
    documents = snapshots.filter(f"{key} IS NOT NULL").select(
        key, "snapshot_at", "_id", *columns
    )
    return latest_per_key(documents, [key], ["snapshot_at", "_id"]).select(
        key, *columns
    )


def latest_stores(stores: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each store."""
    order_columns = ["_ingested_at", "store_name", "store_region", "country"]
    valid_stores = stores.filter("store_id IS NOT NULL").select(
        "store_id", *order_columns
    )
    return latest_per_key(valid_stores, ["store_id"], order_columns).drop(
        "_ingested_at"
    )
