"""Non-additive metrics the sales fact cannot provide: distinct customers, receipt quantiles and frequent products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null_sql
from tillhouse.functions.parsing import parse_columns, filter_parsed
from tillhouse.functions.times import trunc_to_month
from tillhouse.lake.scratch import materialize
from tillhouse.operators.lookup import lookup_join


def estimate_distinct_customers(purchases: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the number of distinct purchasing customers per store and month, per store, per month and overall.

    One HyperLogLog sketch is built per store and month, and the sketches are merged for the coarser grains. The
    standard error is about ``1.04 / sqrt(2 ** precision)``, which is 1.1% by default.
    """
    sketches = (
        purchases.filter("store_id IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("store_id", trunc_to_month("transaction_date").alias("sales_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", precision).alias("customers"),
        )
    )
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'store_month' WHEN 1 THEN 'store' WHEN 2 THEN 'month' ELSE 'total' END"
    cube_df = sketches.cube("store_id", "sales_month").agg(
        F.expr(grain_sql).alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
    )
    return cube_df.select(
        "grain", "store_id", "sales_month", "line_count", "customers_estimate"
    )


def estimate_receipt_value_quantiles(
    transactions: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate each store's p50, p90 and p99 receipt value, with a relative rank error of ``1 / accuracy``."""
    lines = parse_columns(transactions).filter(
        all_not_null_sql("store_id", "transaction_id")
    )
    return (
        filter_parsed(lines, "product_price IS NOT NULL AND quantity > 0")
        .groupBy("store_id", "transaction_id")
        .agg(F.expr("sum(quantity * product_price) AS value"))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("receipts"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "store_id", "receipts", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def find_frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the products that account for at least ``min_share`` of their channel's sale lines.

    The counts are exact. Each task emits one partial count per product, and these are merged in parallel across
    executors, whereas per-task sketches would all have to be merged on a single executor per channel.
    """
    product_lines = lines.filter("product_id IS NOT NULL")
    product_counts = materialize(
        product_lines.groupBy("channel", "product_id").agg(
            F.count("*").alias("lines_estimate")
        )
    )
    channel_totals = product_counts.groupBy("channel").agg(
        F.sum("lines_estimate").alias("channel_lines")
    )
    frequent_products = lookup_join(
        product_counts,
        channel_totals,
        ["channel"],
        "inner",
        where=f"lines_estimate >= {min_share} * channel_lines",
    )
    return frequent_products.select(
        "channel", "product_id", "channel_lines", "lines_estimate"
    )
