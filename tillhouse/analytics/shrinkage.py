"""Inventory shrinkage: stock decreases that sales do not account for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null_sql, sum_or_zero
from tillhouse.functions.parsing import parse_and_filter
from tillhouse.functions.times import trunc_to_month, utc_day
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.operators.timelines import Timeline, apply_over_timelines
from tillhouse.plans.stock import STORE_PRODUCT_KEYS


def compute_shrinkage(
    inventory: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile stock decreases between consecutive readings with sales, per store, product and month.

    Intervals in which stock increased, or that end with a restock, are excluded because their shrinkage is unknown.
    Sales have no time of day, so they are assigned to the interval ending at the first reading on or after their date.
    """
    events = parse_and_filter(
        inventory.filter(all_not_null_sql(*STORE_PRODUCT_KEYS)),
        "event_timestamp IS NOT NULL",
    )
    events = events.select(
        *STORE_PRODUCT_KEYS,
        "event_timestamp",
        "event_id",
        "stock_level",
        "restock_flag",
    )
    sales = purchases.selectExpr(
        *STORE_PRODUCT_KEYS, "transaction_date AS day", "quantity"
    )
    movement_dfs = [
        apply_over_timelines(
            events, STORE_PRODUCT_KEYS, "event_timestamp", _with_stock_decrease
        ),
        lookup_join(
            sales,
            inventory.select(*STORE_PRODUCT_KEYS).distinct(),
            STORE_PRODUCT_KEYS,
            "left_semi",
        ),
    ]
    daily_totals = (
        union_all(movement_dfs)
        .groupBy(*STORE_PRODUCT_KEYS, "day")
        .agg(
            F.count("fall").alias("intervals"),
            F.sum("fall").alias("fall"),
            F.bool_or("takes_sales").alias("takes_sales"),
            F.sum("quantity").alias("units"),
        )
    )
    reading_day = F.when(F.isnotnull("takes_sales"), F.struct("day", "takes_sales"))
    interval_end = F.last(reading_day, ignorenulls=True).over(
        Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy(F.desc("day"))
    )
    monthly_totals = (
        daily_totals.withColumn("closing", interval_end)
        .groupBy(
            *STORE_PRODUCT_KEYS, trunc_to_month("closing.day").alias("stock_month")
        )
        .agg(
            F.sum("intervals").alias("intervals"),
            F.sum("fall").alias("stock_fall"),
            sum_or_zero("IF(closing.takes_sales, units, 0)").alias("units_sold"),
        )
    )
    shrinkage = monthly_totals.filter("intervals > 0").withColumn(
        "shrink_units", F.col("stock_fall") - F.col("units_sold")
    )
    shrinkage_with_cost = lookup_join(
        shrinkage, products.select("product_id", "product_cost"), ["product_id"]
    )
    return shrinkage_with_cost.selectExpr(
        *shrinkage.columns, "shrink_units * product_cost AS shrink_cost"
    )


def _with_stock_decrease(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute ``fall``, the stock decrease since the previous reading, or null if the interval is excluded."""
    deduplicated = events.groupBy(*STORE_PRODUCT_KEYS, "event_timestamp").agg(
        F.expr(
            "max(IF(stock_level IS NULL, NULL, struct(event_id, stock_level))).stock_level AS level"
        ),
        F.expr("bool_or(restock_flag IS TRUE) AS refilled"),
    )
    readings = deduplicated.filter("level IS NOT NULL").withColumn(
        "day", utc_day("event_timestamp")
    )
    valid_interval_sql = "(level <= previous.level AND NOT refilled) IS TRUE"
    return timeline.with_previous(readings, ["level", "day"]).selectExpr(
        *STORE_PRODUCT_KEYS,
        "day",
        f"IF({valid_interval_sql}, CAST(previous.level AS BIGINT) - level, NULL) AS fall",
        f"{valid_interval_sql} AND previous.day < day AS takes_sales",
    )
