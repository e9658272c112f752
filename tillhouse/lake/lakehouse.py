"""Access to the tables shared by all jobs in a deployment."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import Period
from tillhouse.lake.catalog import Partitioning
from tillhouse.lake.scratch import create_scratch_folder
from tillhouse.lake.table import Table
from tillhouse.operators.rows import union_all
from tillhouse.settings import Settings

LAYERS = ("bronze", "silver", "gold", "audit")

# Stored as table comments in the catalog.
DESCRIPTIONS = {
    "bronze_transactions": "Till lines as they landed, all text, with file lineage.",
    "bronze_returns": "Returned products as they landed, all text, with file lineage.",
    "bronze_stores": "Stores as they landed, all text, with file lineage.",
    "bronze_regions": "Regions as they landed, all text, with file lineage.",
    "bronze_calendar": "Calendar days as they landed, all text, with file lineage.",
    "bronze_customers": "The customer collection at its last load.",
    "bronze_products": "The product collection at its last load.",
    "bronze_customers_log": "Every snapshot of the customer collection, told apart by its load time.",
    "bronze_products_log": "Every snapshot of the product collection, told apart by its load time.",
    "bronze_orders": "One decoded row per message of the orders topic.",
    "bronze_inventory": "One decoded row per message of the inventory topic.",
    "bronze_orders_raw": "Unparsed messages of the orders topic, with their positions.",
    "bronze_inventory_raw": "Unparsed messages of the inventory topic, with their positions.",
    "bronze_dead_letters": "Messages that decoding turns wholly or partly into nulls, with their original bytes.",
    "bronze_held_files": "Landed files that were not loaded because their header differs from the stored schema.",
    "silver_transactions": "Typed till lines. Rows that fail a quality rule are counted, not dropped.",
    "silver_orders": "Typed web order events. Rows that fail a quality rule are counted, not dropped.",
    "silver_inventory": "Typed stock events. Rows that fail a quality rule are counted, not dropped.",
    "silver_returns": "Typed returns. Rows that fail a quality rule are counted, not dropped.",
    "silver_stores": "Every delivered store row, without lineage.",
    "silver_calendar": "Every delivered calendar row, without lineage.",
    "silver_products": "The newest product snapshot, without lineage.",
    "silver_customers_scd2": "One row per version of a customer, valid from __start_at until before __end_at.",
    "silver_customers_sightings": "When each customer was seen in a snapshot, which places late snapshots.",
    "silver_products_scd2": "One row per version of a product, valid from __start_at until before __end_at.",
    "silver_products_sightings": "When each product was seen in a snapshot, which places late snapshots.",
    "silver_product_master": "The last known state of every product ever listed, discontinued ones included.",
    "silver_valid_orders": "Typed order events that satisfy every quality rule.",
    "silver_quarantined_orders": "Typed order events that break a quality rule, with the rules they break.",
    "silver_current_orders": "The newest event of each web order.",
    "silver_enriched_orders": "Order events with the brand, region and loyalty tier current at their load.",
    "silver_alert_readings": "The stock readings from which reorder alerts are derived.",
    "silver_edge_readings": "The first and last stock reading of each store, product and month, a batch behind.",
    "silver_low_stock_events": "The orders and low-stock reports that later arrivals may still match.",
    "gold_dim_customers": "The open version of each customer.",
    "gold_dim_products": "The products of the newest snapshot.",
    "gold_dim_stores": "The stores, as delivered.",
    "gold_fact_sales": "Units, revenue and lines per day, store and product, over tills and web shop.",
    "gold_fact_returns": "Units, refunds and returns per day, store and product.",
    "gold_hourly_store_sales": "Web orders, units and revenue per store and hour of event time.",
    "gold_inventory_position": "The current stock of each store and product.",
    "gold_reorder_alerts": "The readings at which a stock fell to its reorder threshold.",
    "gold_low_stock_orders": "Orders paired with the low-stock reports that followed them.",
    "gold_customer_sessions": "Each customer's web orders, grouped into shopping sessions.",
    "audit_log": "One row per status change of a job run.",
    "audit_rule_metrics": "Passes and failures per quality rule, for every load into silver.",
    "audit_daily_rule_metrics": "Passes and failures per quality rule and load day.",
    "audit_table_sizes": "The size of each silver and gold table after a refresh.",
    "audit_file_checks": "The header verdict of every file seen by the strict CSV load.",
}


class Lakehouse:
    """Provides access to a deployment's tables. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self._tables: dict[str, Table] = {}
        self._tables_lock = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession, **settings: Any) -> Lakehouse:
        """Create an empty lakehouse in scratch storage, with a unique catalog schema, for a one-off run."""
        schemas = dict.fromkeys(LAYERS, f"tillhouse_{uuid.uuid4().hex}")
        return cls(
            spark,
            Settings(
                root=create_scratch_folder(spark).uri, schemas=schemas, **settings
            ),
        )

    def table(self, key: str, description: str | None = None) -> Table:
        """Return the table for a key such as ``silver_orders``. Standard tables have a default description."""
        with self._tables_lock:
            if key not in self._tables:
                layer, _, dataset = key.partition("_")
                description = description or DESCRIPTIONS.get(
                    key, f"The {layer} table of {dataset}."
                )
                self._tables[key] = Table(self.spark, self.settings, key, description)
            return self._tables[key]

    def read(self, key: str, partition_filter: Period | str | None = None) -> DataFrame:
        """Read a table, with optional partition pruning. See ``Table.read``."""
        return self.table(key).read(partition_filter)

    def stream(self, key: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return self.table(key).stream()

    def stream_snapshots(self, collection: str) -> DataFrame:
        """Stream a collection's snapshot log, falling back to its bronze table, where other loaders may append."""
        log_table = self.table(f"bronze_{collection}_log")
        return (
            log_table.stream()
            if log_table.exists()
            else self.stream(f"bronze_{collection}")
        )

    def row_counts(self, keys: Sequence[str]) -> DataFrame:
        """Return each table's ``table_name`` and ``row_count``, using a single job that reads no column data."""
        table_dfs = [
            self.read(key).selectExpr(f"'{key}' AS table_name", "1 AS weight")
            for key in keys
        ]
        names_df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(keys))).alias("table_name")
        )
        return (
            union_all([names_df, *table_dfs])
            .groupBy("table_name")
            .agg(F.count("weight").alias("row_count"))
        )

    def by_key(self, *keys: str) -> Partitioning:
        """Return hash partitioning, for tables with few rows per entity where updates can affect any key."""
        return Partitioning(
            "key_bucket",
            f"pmod(xxhash64({', '.join(keys)}), {self.settings.key_buckets})",
        )

    def by_period(self, date_sql: str) -> Partitioning:
        """Return partitioning on a SQL date expression, for time-series tables where updates affect few periods."""
        period = self.settings.partition_period
        return Partitioning(
            "period_start",
            date_sql if period == "day" else f"trunc({date_sql}, '{period}')",
            period,
        )
