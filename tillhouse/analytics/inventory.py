"""Inventory analytics: stock valuation, days of cover, stockouts and restock times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.parsing import parse_columns, filter_parsed
from tillhouse.functions.times import (
    Period,
    trunc_to_month,
    calendar_months_between,
    seconds_between,
    utc_day,
)
from tillhouse.lake.scratch import materialize
from tillhouse.operators.as_of import join_as_of_day, join_as_of_time
from tillhouse.operators.timelines import Timeline, apply_over_timelines
from tillhouse.plans.sales import filter_to_period
from tillhouse.plans.stock import IS_LOW_STOCK, STORE_PRODUCT_KEYS, get_latest_readings


def compute_month_end_value(
    readings: DataFrame, product_snapshots: DataFrame, period: Period
) -> DataFrame:
    """Value each store's stock at cost for every month end in a period, forward-filling the latest readings.

    Readings before the period are assigned to its first month, so each store-product pair keeps at most one reading
    per month of the period.
    """
    first_day = F.lit(period.first)
    month_count = calendar_months_between(first_day, F.lit(period.last)) + 1
    month_index = F.greatest(
        calendar_months_between(first_day, utc_day("event_timestamp")), F.lit(0)
    )
    indexed_readings = filter_parsed(
        readings.withColumn("month_no", month_index), F.col("month_no") < month_count
    )
    next_reading_month = F.coalesce(
        F.lead("month_no").over(
            Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("month_no")
        ),
        month_count,
    )
    month_end_stock = (
        get_latest_readings(indexed_readings, "month_no")
        .withColumn("next_read", next_reading_month)
        .selectExpr(
            *STORE_PRODUCT_KEYS,
            "greatest(stock_level, 0) AS stock",
            "explode(sequence(month_no, next_read - 1)) AS month",
        )
        .withColumn("month_end", F.last_day(F.add_months(first_day, "month")))
    )
    stock_with_cost = join_as_of_day(
        month_end_stock, "month_end", product_snapshots, "product_id", "product_cost"
    )
    return stock_with_cost.groupBy("store_id", "month_end").agg(
        F.count("*").alias("products"),
        F.sum("stock").alias("units"),
        sum_or_zero("stock * product_cost").alias("stock_value"),
        F.count_if(F.isnull("product_cost")).alias("products_without_cost"),
    )


def stockout_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock readings per store and product, each ending at the next in-stock reading."""
    return _find_episodes(readings, "stock_level <= 0")


def compute_restock_times(readings: DataFrame) -> DataFrame:
    """Compute, per store and month, how long stock stayed at or below its reorder threshold and how often it ran out.

    Episodes are attributed to the month in which they started. Open episodes have a null duration. Null thresholds
    are forward-filled within each store-product pair.
    """

    def forward_fill_thresholds(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.fill_forward(
            get_latest_readings(df, "event_timestamp"), "reorder_threshold"
        )

    episodes = _find_episodes(
        materialize(
            apply_over_timelines(
                readings, STORE_PRODUCT_KEYS, "event_timestamp", forward_fill_thresholds
            )
        ),
        IS_LOW_STOCK,
    )
    return episodes.groupBy(
        "store_id", trunc_to_month(utc_day("started_at")).alias("alert_month")
    ).agg(
        F.count("*").alias("alerts"),
        F.count("ended_at").alias("restocked"),
        F.expr("count_if(lowest_level <= 0) AS ran_out"),
        F.avg("duration_hours").alias("mean_hours"),
        F.max("duration_hours").alias("longest_hours"),
    )


def compute_days_of_cover(
    readings: DataFrame, purchases: DataFrame, period: Period
) -> DataFrame:
    """Compute days of cover per store and product: the period's closing stock divided by its average daily unit sales."""
    closing_stock = get_latest_readings(
        filter_parsed(readings, utc_day("event_timestamp") <= period.last)
    )
    units_sold = (
        filter_to_period(purchases, period)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(F.sum("quantity").alias("units"))
    )
    return closing_stock.join(units_sold, list(STORE_PRODUCT_KEYS), "left").selectExpr(
        *STORE_PRODUCT_KEYS,
        "stock_level",
        "event_timestamp AS read_at",
        f"coalesce(units, 0) AS units_{period.days}d",
        f"{period.days}D * greatest(stock_level, 0) / units AS days_of_cover",
    )


def with_stock_at_order_time(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join orders to stock readings and flag orders that exceed the available stock.

    Each order matches the latest reading for its store and product at or before the order time.
    """
    parsed_orders = parse_columns(orders).select(
        "order_id", *STORE_PRODUCT_KEYS, "quantity", "event_timestamp"
    )
    orders_with_stock = join_as_of_time(
        parsed_orders,
        readings.withColumn("read_at", F.col("event_timestamp")),
        STORE_PRODUCT_KEYS,
        "event_timestamp",
    )
    return orders_with_stock.selectExpr(
        *parsed_orders.columns,
        "stock_level",
        "read_at",
        "quantity > stock_level AS is_short",
    )


def _find_episodes(readings: DataFrame, condition: str) -> DataFrame:
    """Find runs of consecutive readings that satisfy a SQL condition per store and product (gaps and islands).

    Each matching reading is backward-filled with the timestamp of the next non-matching reading, which identifies
    its episode.
    """

    def aggregate_episodes(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated_df = get_latest_readings(df, "event_timestamp")
        boundaries_df = deduplicated_df.withColumn(
            "ended_at", F.expr(f"IF({condition}, NULL, event_timestamp)")
        )
        by_episode = (
            timeline.fill_forward(boundaries_df.drop("event_id"), "ended_at")
            .filter(condition)
            .groupBy(*STORE_PRODUCT_KEYS, "ended_at")
        )
        return by_episode.agg(
            F.min("event_timestamp").alias("started_at"),
            F.count("*").alias("readings"),
            F.min("stock_level").alias("lowest_level"),
        )

    episodes = apply_over_timelines(
        readings,
        STORE_PRODUCT_KEYS,
        "event_timestamp",
        aggregate_episodes,
        backwards=True,
    )
    duration_hours = (seconds_between("started_at", "ended_at") / 3600).alias(
        "duration_hours"
    )
    return episodes.select(
        *STORE_PRODUCT_KEYS,
        "started_at",
        "ended_at",
        duration_hours,
        "readings",
        "lowest_level",
    )
