"""Reconciliation of product returns with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.parsing import parse_columns, filter_parsed
from tillhouse.functions.times import trunc_to_month
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.rows import union_all


def compute_net_units(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute sold, returned and net units per product and month. Returns count in the month of the return date."""
    valid_returns = filter_parsed(
        parse_columns(returns), "quantity > 0 AND return_date IS NOT NULL"
    )
    movement_dfs = [
        purchases.selectExpr(
            "product_id", "transaction_date AS day", "quantity AS sold"
        ),
        valid_returns.selectExpr(
            "product_id", "return_date AS day", "quantity AS returned"
        ),
    ]
    return (
        union_all(movement_dfs)
        .groupBy("product_id", trunc_to_month("day").alias("sales_month"))
        .agg(
            sum_or_zero("sold").alias("units_sold"),
            sum_or_zero("returned").alias("units_returned"),
        )
        .withColumn("net_units", F.expr("units_sold - units_returned"))
        .withColumn("return_rate", F.try_divide("units_returned", "units_sold"))
    )


def validate_against_receipts(returns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Validate returns against the original sale, per receipt and product.

    Both sides are pre-aggregated on the join key, so the join is one-to-one. Few sale lines are ever returned, so if
    the returns are small enough to broadcast, a semi join drops the unmatched lines before the shuffle.
    """
    join_keys = ["transaction_id", "product_id"]

    def aggregate_lines(
        df: DataFrame, units_alias: str, date_col: str, first_date_alias: str
    ) -> DataFrame:
        valid_lines = filter_parsed(parse_columns(df), "quantity > 0")
        return valid_lines.groupBy(*join_keys).agg(
            F.sum("quantity").alias(units_alias),
            F.min(date_col).alias(first_date_alias),
        )

    returns_lookup = Lookup(
        aggregate_lines(returns, "units_returned", "return_date", "first_return_date"),
        join_keys,
    )
    if returns_lookup.fits_broadcast:
        transactions = returns_lookup.attach(parse_columns(transactions), "left_semi")
    sales_totals = aggregate_lines(
        transactions, "units_sold", "transaction_date", "sale_date"
    )
    verdict_sql = """
        CASE WHEN transaction_id IS NULL THEN 'no_receipt'
             WHEN units_sold = 0 THEN 'not_sold'
             WHEN first_return_date < sale_date THEN 'before_sale'
             WHEN units_returned > units_sold THEN 'excess'
             ELSE 'ok' END
    """
    return (
        returns_lookup.table.join(sales_totals, join_keys, "left")
        .fillna({"units_sold": 0})
        .withColumn("verdict", F.expr(verdict_sql))
    )
