"""Normalize point-of-sale (POS) lines and web orders into sale lines, and compute revenue and profit metrics."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    PARSERS,
    parse_price,
    parse_columns,
    filter_parsed,
)
from tillhouse.functions.times import Period
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.rows import union_with_label

REVENUE = "quantity * unit_price"
IS_PURCHASE = "quantity > 0 AND transaction_date IS NOT NULL"

_COMMON_COLUMNS = {
    "transaction_date": "DATE",
    "customer_id": "BIGINT",
    "store_id": "BIGINT",
    "product_id": "BIGINT",
    "quantity": "INT",
}


class MissingPriceWarning(UserWarning):
    """The POS feed has no price column, so its revenue is reported as zero."""


def sale_lines(
    transactions: DataFrame,
    orders: DataFrame,
    price_column: str = "product_price",
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Union POS lines (channel ``store``) and web orders (channel ``online``) from bronze or silver.

    All rows and null prices are preserved. If the POS feed has no ``price_column`` at all, its prices default to
    zero and a warning is issued. ``extra_columns`` lists additional columns to pass through from both inputs.
    """
    if price_column not in transactions.columns:
        message = f"the till feed has no column {price_column}, so its revenue falls back to zero"
        warnings.warn(message, MissingPriceWarning, stacklevel=2)
        transactions = transactions.withColumn(price_column, F.lit(0.0))
    pos_lines = _normalize_channel(
        transactions, "transaction_id", price_column, extra_columns
    )
    return union_with_label(
        "channel", {"store": pos_lines, "online": order_lines(orders, extra_columns)}
    )


def order_lines(orders: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Normalize web orders to the sale line schema."""
    return _normalize_channel(orders, "order_id", "unit_price", extra_columns)


def _normalize_channel(
    df: DataFrame, id_column: str, price_column: str, extra_columns: Sequence[str]
) -> DataFrame:
    def cast_or_null(name: str, sql_type: str) -> str:
        return f"CAST({name if name in df.columns else 'NULL'} AS {sql_type})"

    return parse_columns(df, {**PARSERS, price_column: parse_price}).selectExpr(
        f"{cast_or_null(id_column, 'STRING')} AS sale_id",
        *(
            f"{cast_or_null(name, sql_type)} AS {name}"
            for name, sql_type in _COMMON_COLUMNS.items()
        ),
        f"{cast_or_null(price_column, 'DOUBLE')} AS unit_price",
        *extra_columns,
    )


def purchases(lines: DataFrame) -> DataFrame:
    """Filter to sale lines with a positive quantity and a non-null transaction date."""
    return filter_parsed(lines, IS_PURCHASE)


def filter_to_period(lines: DataFrame, period: Period) -> DataFrame:
    """Filter to sale lines dated within ``period``."""
    return filter_parsed(lines, period.contains())


def with_unit_cost(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``unit_cost`` from a table with one row per product. It is null for unmatched products."""
    return lookup_join(
        lines,
        products.selectExpr("product_id", "product_cost AS unit_cost"),
        ["product_id"],
    )


def with_line_metrics(lines: DataFrame, price: str = "price") -> DataFrame:
    """Filter to positive quantities and add revenue, cost, profit and margin. Margin is 0 unless revenue is positive."""
    return (
        filter_parsed(lines, "quantity > 0")
        .selectExpr(
            "*",
            f"quantity * {price} AS total_revenue",
            "quantity * unit_cost AS total_cost",
        )
        .selectExpr("*", "total_revenue - total_cost AS profit")
        .selectExpr(
            "*",
            "IF(total_revenue > 0, profit / total_revenue * 100, 0) AS profit_margin_pct",
        )
    )


def with_flat_margin(
    lines: DataFrame, price: str = "price", margin_rate: float = 0.4
) -> DataFrame:
    """Filter to positive quantities and estimate profit as a flat share of revenue, for lines without cost data."""
    revenue_df = filter_parsed(lines, "quantity > 0").selectExpr(
        "*", f"quantity * {price} AS total_revenue"
    )
    return revenue_df.withColumn("profit", F.col("total_revenue") * margin_rate)


def store_totals(lines: DataFrame) -> DataFrame:
    """Sum revenue and profit per store from the output of ``with_line_metrics`` or ``with_flat_margin``."""
    return lines.groupBy("store_id").agg(
        F.sum("total_revenue").alias("gross_revenue"),
        F.sum("profit").alias("total_profit"),
    )
