"""Estimates of sales lost to stockouts.

The observation window for a store-product pair runs from the start of the day of its first stock reading to the end
of the as-of date. A stockout lasts from an out-of-stock reading until the next in-stock reading.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.parsing import filter_parsed
from tillhouse.functions.times import utc_day, utc_day_sql
from tillhouse.lake.scratch import materialize
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.operators.timelines import Timeline, apply_over_timelines
from tillhouse.plans.sales import REVENUE
from tillhouse.plans.stock import STORE_PRODUCT_KEYS, get_latest_readings

_SECONDS_PER_DAY = 86_400


def estimate_lost_sales(
    readings: DataFrame, purchases: DataFrame, as_of: date, prior_days: float = 28
) -> DataFrame:
    """Estimate units and revenue lost to stockouts per store and product, through the end of ``as_of``.

    Demand is the daily sales rate while in stock. Sales are sparse for most store-product pairs, so the rate is
    smoothed with a prior of ``prior_days`` at the product's rate across all stores. Lost units are the demand during
    stockouts minus any units sold on days with no recorded stock, and are valued at the product's average selling price.
    ``still_empty`` flags stockouts that are still open at ``as_of``, whose losses may keep growing.
    """
    readings = filter_parsed(readings, utc_day("event_timestamp") <= as_of)
    exposure = materialize(
        _compute_exposure(_aggregate_store_product_days(readings, purchases), as_of)
    )
    product_stats = exposure.groupBy("product_id").agg(
        F.expr("sum(units_in_stock) / greatest(sum(days_in_stock), 1) AS product_rate"),
        F.expr("try_divide(sum(revenue), sum(priced_units)) AS average_price"),
    )
    demand_sql = f"(units_in_stock + {prior_days} * product_rate) / greatest(days_in_stock + {prior_days}, 1)"
    return (
        lookup_join(exposure.filter("stockout_days > 0"), product_stats, ["product_id"])
        .withColumn("daily_demand", F.expr(demand_sql))
        .withColumn(
            "lost_units",
            F.expr("greatest(daily_demand * stockout_days - units_out_of_stock, 0)"),
        )
        .withColumn(
            "lost_revenue", F.expr("IF(lost_units = 0, 0, lost_units * average_price)")
        )
        .select(
            *STORE_PRODUCT_KEYS,
            "stockouts",
            "stockout_days",
            "daily_demand",
            "lost_units",
            "lost_revenue",
            "still_empty",
        )
    )


def _with_stockout_transitions(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute each reading's state transition as ``step``: 1 when a stockout starts, -1 when it ends, otherwise 0."""
    stock_levels = get_latest_readings(readings, "event_timestamp").withColumn(
        "empty", F.expr("IF(stock_level <= 0, 1, 0)")
    )
    return timeline.with_previous(stock_levels, ["empty"]).selectExpr(
        *STORE_PRODUCT_KEYS,
        f"{utc_day_sql('event_timestamp')} AS day",
        "empty - coalesce(previous.empty, 0) AS step",
        f"{_SECONDS_PER_DAY} - pmod(unix_seconds(event_timestamp), {_SECONDS_PER_DAY}) AS seconds_left",
    )


def _aggregate_store_product_days(
    readings: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate readings and purchases by store, product and day, excluding store-product pairs with no readings."""
    sales = purchases.selectExpr(
        *STORE_PRODUCT_KEYS,
        "transaction_date AS day",
        "quantity",
        f"IF(unit_price > 0, {REVENUE}, NULL) AS paid",
    )
    event_dfs = [
        apply_over_timelines(
            readings, STORE_PRODUCT_KEYS, "event_timestamp", _with_stockout_transitions
        ),
        lookup_join(
            sales,
            readings.select(*STORE_PRODUCT_KEYS).distinct(),
            STORE_PRODUCT_KEYS,
            "left_semi",
        ),
    ]
    daily_groups = union_all(event_dfs).groupBy(*STORE_PRODUCT_KEYS, "day")
    return daily_groups.agg(
        F.sum("step").alias("step"),
        F.expr("count_if(step = 1) AS stockouts"),
        sum_or_zero("step * seconds_left").alias("stepped_seconds"),
        sum_or_zero("quantity").alias("units"),
        F.sum("paid").alias("revenue"),
        F.expr("sum(quantity) FILTER (WHERE paid IS NOT NULL) AS priced_units"),
    )


def _compute_exposure(daily_totals: DataFrame, as_of: date) -> DataFrame:
    """Split each store-product pair's observed time and sales into in-stock and out-of-stock totals."""
    store_product_window = Window.partitionBy(*STORE_PRODUCT_KEYS)
    preceding_days_window = store_product_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reading_day = F.expr("IF(step IS NULL, NULL, day)")
    observed_days = (
        daily_totals.withColumn(
            "starts_empty",
            F.coalesce(F.sum("step").over(preceding_days_window), F.lit(0)),
        )
        .withColumns(
            {
                "first_day": F.min(reading_day).over(store_product_window),
                "last_day": F.lit(as_of),
            }
        )
        .filter("day BETWEEN first_day AND last_day")
        .withColumn(
            "empty_all_day",
            F.expr(
                f"starts_empty * {_SECONDS_PER_DAY} + stepped_seconds = {_SECONDS_PER_DAY}"
            ),
        )
    )
    # A stockout adds the time remaining in the observation window; a restock subtracts the time remaining at that point.
    stockout_days_sql = f"sum(stepped_seconds + coalesce(step, 0) * {_SECONDS_PER_DAY} * datediff(last_day, day)) / {_SECONDS_PER_DAY}"
    return observed_days.groupBy(*STORE_PRODUCT_KEYS).agg(
        F.sum("stockouts").alias("stockouts"),
        F.expr("sum(step) = 1 AS still_empty"),
        F.expr(f"{stockout_days_sql} AS stockout_days"),
        F.expr(
            f"datediff(max(last_day), min(day)) + 1 - {stockout_days_sql} AS days_in_stock"
        ),
        F.expr("sum(IF(empty_all_day, 0, units)) AS units_in_stock"),
        F.expr("sum(IF(empty_all_day, units, 0)) AS units_out_of_stock"),
        F.sum("revenue").alias("revenue"),
        F.sum("priced_units").alias("priced_units"),
    )
