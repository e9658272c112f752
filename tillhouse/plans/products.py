"""The product master table and list price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.lineage import INGESTED_AT
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.table import Table
from tillhouse.operators.history import END_AT, START_AT, build_scd2
from tillhouse.plans.histories import TIE_BREAK
from tillhouse.schemas import PRODUCT
from tillhouse.streaming.runs import for_each_load

MASTER = "silver_product_master"


def merge_into_master(lake: Lakehouse, snapshots: DataFrame, load: str) -> None:
    """Upsert product snapshots into the master table. Snapshots may arrive in any order.

    Products missing from the latest snapshot are marked inactive rather than deleted, so historical sales still join.
    """
    master = lake.table(MASTER)
    is_active = F.unix_micros("last_seen") == F.lit(
        _update_latest_snapshot_time(master, snapshots)
    )

    def get_latest_documents(df: DataFrame) -> DataFrame:
        document = F.struct(
            "last_seen", *(name for name in PRODUCT.names if name != "product_id")
        )
        return (
            df.groupBy("product_id")
            .agg(
                F.max(document).alias("newest"), F.min("first_seen").alias("first_seen")
            )
            .select("*", "newest.*")
            .select(
                *PRODUCT.names, "first_seen", "last_seen", is_active.alias("is_active")
            )
        )

    def find_newly_inactive(existing_df: DataFrame, _: DataFrame) -> DataFrame:
        return existing_df.filter(F.col("is_active") & ~is_active)

    valid_df = snapshots.filter("product_id IS NOT NULL")
    changes = valid_df.selectExpr(
        *PRODUCT.names, "snapshot_at AS first_seen", "snapshot_at AS last_seen"
    )
    master.merge(
        load,
        changes,
        get_latest_documents,
        lake.by_key("product_id"),
        find_newly_inactive,
    )


def update_master(lake: Lakehouse, bronze_df: DataFrame) -> None:
    """Merge unprocessed snapshots from the bronze product stream into the master table."""
    snapshots = bronze_df.withColumnRenamed(INGESTED_AT, "snapshot_at")
    for_each_load(
        snapshots,
        lake.table(MASTER),
        lambda batch_df, load: merge_into_master(lake, batch_df, load),
    )


def price_history(snapshots: DataFrame) -> DataFrame:
    """Return the SCD2 history of each product's list price and cost."""
    tracked_columns = ["product_retail_price", "product_cost"]
    documents = snapshots.select("product_id", "_id", "snapshot_at", *tracked_columns)
    versions = build_scd2(
        documents, ["product_id"], "snapshot_at", TIE_BREAK, tracked_columns
    )
    previous_price = F.lag("product_retail_price").over(
        Window.partitionBy("product_id").orderBy(START_AT)
    )
    return versions.withColumn("previous_price", previous_price).selectExpr(
        "product_id",
        f"{START_AT} AS valid_from",
        f"{END_AT} AS valid_to",
        *tracked_columns,
        "previous_price",
    )


def _update_latest_snapshot_time(master: Table, snapshots: DataFrame) -> int | None:
    """Update and return the high-water mark of snapshot timestamps, in microseconds.

    It is stored in a separate state file because the latest snapshot may not contribute any rows to the table.
    """
    state_file = master.state / "newest_snapshot.json"
    timestamps = (
        state_file.read_json(),
        snapshots.agg(F.unix_micros(F.max("snapshot_at"))).first()[0],
    )
    latest_micros = max((ts for ts in timestamps if ts is not None), default=None)
    state_file.write_json(latest_micros)
    return latest_micros
