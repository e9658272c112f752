"""Queries for the silver and gold tables and their underlying sales views.

Queries that take a ``data_dir`` run the production job on a directory of raw tables, write to a temporary lakehouse
and return the stored result. Queries that take a ``source`` are read-only and also accept a lakehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.lineage import drop_lineage
from tillhouse.functions.parsing import parse_columns
from tillhouse.functions.times import Period
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.plans import (
    dimensions,
    fact,
    histories,
    medallion,
    products,
    returns,
    sales,
    silver,
)
from tillhouse.retail_data import RawData, Source, open_data

JULY_2025 = Period(date(2025, 7, 1), date(2025, 7, 31))


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and return row counts, rule failures and totals for all silver and gold tables."""
    lake = Lakehouse.temporary(spark)
    medallion.refresh(lake, RawData(spark, data_dir).bronze())
    return medallion.table_report(lake)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed POS lines, including those that fail a quality rule."""
    return _build_silver_lakehouse(spark, data_dir, "transactions").read(
        "silver_transactions"
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed order events, including those that fail a quality rule."""
    return _build_silver_lakehouse(spark, data_dir, "orders").read("silver_orders")


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed inventory events, including those that fail a quality rule."""
    return _build_silver_lakehouse(spark, data_dir, "inventory").read(
        "silver_inventory"
    )


def silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar as ingested, without lineage columns."""
    return _build_silver_lakehouse(spark, data_dir, "calendar").read("silver_calendar")


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer version, with its validity interval."""
    return _build_history_lakehouse(spark, data_dir).read(dimensions.CUSTOMER_HISTORY)


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, containing the current version of each customer."""
    lake = _build_history_lakehouse(spark, data_dir)
    dimensions.publish_customers(lake)
    return lake.read("gold_dim_customers")


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, built from the latest snapshot."""
    lake = Lakehouse.temporary(spark)
    silver.replace_silver_products(
        lake, RawData(spark, data_dir).bronze().read("bronze_products")
    )
    dimensions.publish_products(lake)
    return lake.read("gold_dim_products")


def gold_dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension, containing every ingested store row."""
    lake = _build_silver_lakehouse(spark, data_dir, "stores")
    dimensions.publish_stores(lake)
    return lake.read("gold_dim_stores")


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact: units, revenue and line count by day, store and product across both channels."""
    lake = Lakehouse.temporary(spark)
    fact.replace_fact(lake, RawData(spark, data_dir).sale_lines())
    return lake.read(fact.FACT)


def gold_fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns fact: units and refunds by day, store and product, at the price paid on the receipt."""
    bronze = RawData(spark, data_dir).bronze()
    lake = Lakehouse.temporary(spark)
    returns.refresh_returns(
        lake, bronze.stream("bronze_returns"), bronze.read("bronze_transactions")
    )
    return lake.read(returns.RETURNS_FACT)


def fact_sales_backfill(
    spark: SparkSession, data_dir: str, period: Period = JULY_2025
) -> DataFrame:
    """Return the sales fact after backfilling ``period`` from deduplicated source rows."""
    data = RawData(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    fact.replace_fact(lake, data.sale_lines())
    fact.repair_fact(
        lake, data.read("pos_transactions"), data.read("order_events"), period
    )
    return lake.read(fact.FACT).withColumn(
        "rebuilt", period.contains().eqNullSafe(True)
    )


def fact_sales_catalog_priced(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales fact with missing prices filled from the list price on the day of sale."""
    data = open_data(spark, source)
    return fact.build_catalog_priced_fact(data.sale_lines(), data.states("products"))


def union_sales_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Union all POS lines and web orders into a common schema."""
    return open_data(spark, source).sale_lines().drop("sale_id")


def sales_line_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, cost, profit and margin for every sale line with a positive quantity."""
    data = open_data(spark, source)
    lines = (
        data.sale_lines().drop("customer_id").withColumnRenamed("unit_price", "price")
    )
    return sales.with_line_metrics(
        sales.with_unit_cost(lines, data.latest_products("product_cost"))
    )


def sales_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and profit per store across both channels."""
    data = open_data(spark, source)
    lines = data.sale_lines().selectExpr(
        "store_id", "product_id", "quantity", "unit_price AS price"
    )
    return sales.store_totals(
        sales.with_line_metrics(
            sales.with_unit_cost(lines, data.latest_products("product_cost"))
        )
    )


def sales_flat_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return POS lines with profit estimated as a flat share of revenue, since they have no cost data."""
    lines = parse_columns(
        drop_lineage(open_data(spark, source).read("pos_transactions"))
    )
    return sales.with_flat_margin(lines, price="product_price")


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SCD2 history of each product's list price and cost."""
    return products.price_history(open_data(spark, source).states("products"))


def customer_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive customer snapshots."""
    return histories.build_change_feed(
        open_data(spark, source).read("customer_snapshots")
    )


def _build_silver_lakehouse(
    spark: SparkSession, data_dir: str, dataset: str
) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    silver.update_silver(
        lake, dataset, RawData(spark, data_dir).bronze().stream(f"bronze_{dataset}")
    )
    return lake


def _build_history_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    snapshots = RawData(spark, data_dir).bronze().read("bronze_customers")
    histories.CollectionHistory(lake, "customers").merge(snapshots, "all-snapshots")
    return lake
