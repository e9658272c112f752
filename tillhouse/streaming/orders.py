"""Streaming jobs that maintain tables from bronze order events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_columns, filter_parsed
from tillhouse.functions.times import shift_timestamp, time_bucket_start, utc_day_sql
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.scratch import materialize, materialize_with_metrics
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.rows import union_all
from tillhouse.plans.sales import REVENUE
from tillhouse.schemas import ORDER_EVENT
from tillhouse.session import run_concurrently
from tillhouse.streaming.runs import for_each_load, merge_stream

_REVENUE = f"{REVENUE} AS revenue"

# Deduplication sort order: the event that ranks highest on these columns is the order's current version.
_DEDUP_ORDER = (
    "event_timestamp",
    "_ingested_at",
    "quantity",
    "unit_price",
    "transaction_date",
    "stock_date",
    "product_id",
    "customer_id",
    "store_id",
)


def upsert_orders(lake: Lakehouse, orders_df: DataFrame) -> DataFrame:
    """Upsert the latest row per order, handling duplicate, amended and late events, and return the table.

    Orders are partitioned by the period of their first ingestion, so a batch rewrites only the current partition
    and those of amended orders. Bucketing by random order id would rewrite every bucket each time. To locate those
    partitions without a table scan, the streaming state holds just the ingestion days of each order id.
    """
    table = lake.table("silver_current_orders")
    partitioning = lake.by_period(utc_day_sql("first_ingested_at"))

    def get_latest_orders(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("order_id").agg(
            F.max(F.struct(*_DEDUP_ORDER)).alias("newest"),
            F.min("first_ingested_at").alias("first_ingested_at"),
        )
        return latest_df.select("order_id", "newest.*", "first_ingested_at")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        # Evaluating the batch updates the streaming state, so materialize it to evaluate it only once.
        batch_df = materialize(batch_df)
        affected_days_df = batch_df.select(
            F.explode("load_days").alias("first_ingested_at")
        )
        table.merge(
            load_id,
            batch_df.filter("load_days IS NULL").drop("load_days"),
            get_latest_orders,
            partitioning,
            lambda *_: affected_days_df,
        )

    events_df = parse_columns(orders_df).filter("order_id IS NOT NULL")
    changes_df = events_df.selectExpr(
        "order_id", *_DEDUP_ORDER, "_ingested_at AS first_ingested_at"
    )
    load_days = F.collect_set(
        time_bucket_start("_ingested_at", timedelta(days=1))
    ).alias("load_days")
    for_each_load(
        union_all([changes_df, events_df.groupBy("order_id").agg(load_days)]),
        table,
        write_batch,
    )
    return table.read().select(*ORDER_EVENT.names, "first_ingested_at")


def aggregate_hourly_sales(lake: Lakehouse, orders_df: DataFrame) -> DataFrame:
    """Aggregate web sales per store and event-time hour, and return the table. Late orders update their own hour."""

    def sum_by_store_hour(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("order_count", "units", "revenue"))
        return df.groupBy("store_id", "hour_start").agg(*sums)

    events_df = _parse_timestamped_orders(orders_df).withColumn(
        "hour_start", time_bucket_start("event_timestamp", timedelta(hours=1))
    )
    changes_df = events_df.selectExpr(
        "store_id", "hour_start", "1L AS order_count", "quantity AS units", _REVENUE
    )
    table = lake.table("gold_hourly_store_sales")
    merge_stream(
        changes_df, table, sum_by_store_hour, lake.by_period(utc_day_sql("hour_start"))
    )
    return table.read()


def track_sessions(
    lake: Lakehouse, orders_df: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each customer's orders and return the table. A session ends after more than ``gap`` of inactivity.

    Each order starts as its own session and is merged with those within ``gap``, so a late order can extend an
    existing session or bridge two.
    """

    def find_affected_sessions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        per_customer_df = new_df.groupBy("customer_id").agg(
            F.min(shift_timestamp("session_start", -gap)).alias("reach_start"),
            F.max(shift_timestamp("session_end", gap)).alias("reach_end"),
        )
        bounds_df, metrics = materialize_with_metrics(
            per_customer_df, start=F.unix_micros(F.min("reach_start"))
        )
        # A literal bound can be pushed down, letting the scan skip files of sessions that ended earlier.
        recent_df = existing_df.filter(
            F.col("session_end") >= F.timestamp_micros(F.lit(metrics["start"]))
        )
        affected_df = recent_df.join(bounds_df, "customer_id").filter(
            "session_end >= reach_start AND session_start <= reach_end"
        )
        return affected_df.select(*existing_df.columns)

    changes_df = _parse_timestamped_orders(
        orders_df.filter("customer_id IS NOT NULL")
    ).selectExpr(
        "customer_id",
        "event_timestamp AS session_start",
        "event_timestamp AS session_end",
        "1L AS order_count",
        _REVENUE,
    )
    table = lake.table("gold_customer_sessions")
    partitioning = lake.by_period(utc_day_sql("session_start"))
    merge_stream(
        changes_df,
        table,
        partial(join_sessions, gap=gap),
        partitioning,
        find_affected_sessions,
    )
    return table.read()


def join_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's sessions that are at most ``gap`` apart.

    Sessions that start in the same ``gap``-sized time bucket always merge. Pre-aggregating them limits the window
    to one row per bucket, even under heavy skew such as one customer placing a third of all orders.
    """

    def aggregate_sessions(df: DataFrame, group_col: str) -> DataFrame:
        totals_df = df.groupBy("customer_id", group_col).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
        return totals_df.drop(group_col)

    bucketed_df = aggregate_sessions(
        sessions.withColumn("slot", time_bucket_start("session_start", gap)), "slot"
    )
    window = Window.partitionBy("customer_id").orderBy("session_start")
    previous_expiry = F.max(shift_timestamp("session_end", gap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "after_pause", F.col("session_start") > previous_expiry
    )
    return aggregate_sessions(
        flagged_df.withColumn("session_no", F.count_if("after_pause").over(window)),
        "session_no",
    )


def enrich_orders(
    lake: Lakehouse,
    orders_df: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Append orders enriched with brand, region and loyalty tier, and return the table.

    The three dimensions must have one row per id. Each is computed once per run, not once per micro-batch.
    """
    dimensions = run_concurrently(
        lake.spark,
        [
            partial(
                Lookup, products.select("product_id", "product_brand"), ["product_id"]
            ),
            partial(Lookup, stores.select("store_id", "store_region"), ["store_id"]),
            partial(
                Lookup, customers.select("customer_id", "member_card"), ["customer_id"]
            ),
        ],
    )
    table = lake.table("silver_enriched_orders")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        for dimension in dimensions:
            batch_df = dimension.attach(batch_df)
        table.append(load_id, batch_df)

    join_keys = ("store_id", "product_id", "customer_id")
    events_df = parse_columns(orders_df).selectExpr(
        "order_id", "event_timestamp", *join_keys, "quantity", _REVENUE
    )
    for_each_load(events_df, table, write_batch)
    return table.read()


def _parse_timestamped_orders(orders_df: DataFrame) -> DataFrame:
    """Parse the order columns and keep rows with a valid event timestamp."""
    return filter_parsed(parse_columns(orders_df), "event_timestamp IS NOT NULL")
