"""Store sales analytics: channel mix, daily trends and anomaly detection.

All window functions run on daily aggregates, so even the largest store contributes only one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.parsing import parse_date
from tillhouse.functions.times import trunc_to_month
from tillhouse.plans.sales import REVENUE


def compute_channel_mix(purchases: DataFrame) -> DataFrame:
    """Compare in-store and online sales per store and month, and count the customers who use one channel or both."""
    customer_totals = purchases.groupBy(
        "store_id",
        trunc_to_month("transaction_date").alias("sales_month"),
        "customer_id",
    ).agg(
        F.expr(f"sum({REVENUE}) FILTER (WHERE channel = 'store') AS store_revenue"),
        F.expr(f"sum({REVENUE}) FILTER (WHERE channel = 'online') AS online_revenue"),
        F.expr("sum(IF(channel = 'store', quantity, 0)) AS store_units"),
        F.expr("sum(IF(channel = 'online', quantity, 0)) AS online_units"),
    )
    return customer_totals.groupBy("store_id", "sales_month").agg(
        sum_or_zero("store_revenue").alias("store_revenue"),
        sum_or_zero("online_revenue").alias("online_revenue"),
        F.expr(
            "sum(online_units) / sum(store_units + online_units) AS online_unit_share"
        ),
        F.expr(
            "count(customer_id) FILTER (WHERE online_units = 0) AS store_only_customers"
        ),
        F.expr(
            "count(customer_id) FILTER (WHERE store_units = 0) AS online_only_customers"
        ),
        F.expr(
            "count(customer_id) FILTER (WHERE store_units > 0 AND online_units > 0) AS both_customers"
        ),
    )


def compute_daily_trend(
    purchases: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute zero-filled daily revenue per store, with rolling seven-day, period-to-date and prior-week values."""
    daily_revenue = purchases.groupBy(
        "store_id", F.col("transaction_date").alias("calendar_date")
    ).agg(F.expr(f"sum({REVENUE}) AS revenue"))
    series = _build_store_date_spine(stores, calendar).join(
        daily_revenue, ["store_id", "calendar_date"], "left"
    )
    series = series.selectExpr(
        "store_id", "calendar_date", "fiscal_period", "coalesce(revenue, 0) AS revenue"
    )

    date_window = Window.partitionBy("store_id").orderBy(F.unix_date("calendar_date"))
    period_window = Window.partitionBy("store_id", "fiscal_period").orderBy(
        "calendar_date"
    )
    return series.select(
        "*",
        F.sum("revenue").over(date_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(period_window).alias("period_to_date"),
        F.sum("revenue")
        .over(date_window.rangeBetween(-7, -7))
        .alias("revenue_week_before"),
    )


def _build_store_date_spine(stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one row per store and calendar date. Only distinct dates are collected, a set bounded by four-digit years."""
    valid_calendar = calendar.withColumn(
        "calendar_date", parse_date("calendar_date")
    ).filter("calendar_date IS NOT NULL")
    exploded_dates = F.explode(
        valid_calendar.select(F.collect_set("calendar_date")).scalar()
    )
    spine = (
        stores.filter("store_id IS NOT NULL")
        .select("store_id")
        .distinct()
        .withColumn("calendar_date", exploded_dates)
    )
    fiscal_periods = valid_calendar.groupBy("calendar_date").agg(
        F.max("fiscal_period").alias("fiscal_period")
    )
    return spine.join(fiscal_periods, "calendar_date")


def detect_sales_anomalies(
    purchases: DataFrame, min_samples: int = 8, mad_threshold: float = 5
) -> DataFrame:
    """Return the days on which a store's unit sales are outliers relative to its median for that weekday.

    Distance is measured in median absolute deviations (MAD), which are robust to a duplicated or missing file.
    """
    daily_groups = purchases.filter("store_id IS NOT NULL").groupBy(
        "store_id", "transaction_date"
    )
    weekday_window = Window.partitionBy("store_id", "weekday")
    return (
        daily_groups.agg(F.sum("quantity").alias("units"))
        .withColumn("weekday", F.weekday("transaction_date"))
        .withColumns(
            {
                "peers": F.count("*").over(weekday_window),
                "median_units": F.median("units").over(weekday_window),
            }
        )
        .withColumn("deviation", F.expr("abs(units - median_units)"))
        .withColumn("median_deviation", F.median("deviation").over(weekday_window))
        .filter(
            f"peers >= {min_samples} AND median_deviation > 0 AND deviation > {mad_threshold} * median_deviation"
        )
        .withColumn("direction", F.expr("IF(units > median_units, 'high', 'low')"))
        .select(
            "store_id",
            "transaction_date",
            "units",
            "median_units",
            "median_deviation",
            "direction",
        )
    )
