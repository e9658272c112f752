"""Streaming job entry points. Each processes all available data in a folder of raw tables and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.retail_data import RawData
from tillhouse.streaming import inventory, orders, rule_monitor


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each web order."""
    return orders.upsert_orders(
        Lakehouse.temporary(spark), RawData(spark, data_dir).stream("order_events")
    )


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web sales per store and hour."""
    return orders.aggregate_hourly_sales(
        Lakehouse.temporary(spark), RawData(spark, data_dir).stream("order_events")
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's shopping sessions."""
    return orders.track_sessions(
        Lakehouse.temporary(spark), RawData(spark, data_dir).stream("order_events")
    )


def stream_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders enriched with brand, store region and loyalty tier."""
    data = RawData(spark, data_dir)
    return orders.enrich_orders(
        Lakehouse.temporary(spark),
        data.stream("order_events"),
        products=data.latest_products("product_brand"),
        stores=data.latest_stores(),
        customers=data.latest_customers("member_card"),
    )


def stream_inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock level per store and product."""
    return inventory.track_positions(
        Lakehouse.temporary(spark), RawData(spark, data_dir).stream("inventory_events")
    )


def stream_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings where a stock level fell to its reorder threshold."""
    events_df = RawData(spark, data_dir).stream("inventory_events")
    return inventory.raise_reorder_alerts(Lakehouse.temporary(spark), events_df)


def stream_orders_low_stock_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders joined to the low-stock reports that followed within 24 hours."""
    data = RawData(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    return inventory.match_low_stock(
        lake, data.stream("order_events"), data.stream("inventory_events")
    )


def stream_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule failures per load date for the sales and inventory streams, flagging high failure rates."""
    bronze = RawData(spark, data_dir).bronze()
    streams = {
        dataset: bronze.stream(f"bronze_{dataset}")
        for dataset in rule_monitor.MONITORED_DATASETS
    }
    return rule_monitor.monitor_rules(Lakehouse.temporary(spark), streams)
