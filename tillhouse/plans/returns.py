"""Process returns from bronze through silver into a daily fact table, valued at the original purchase price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import PARSERS, parse_price, parse_and_filter
from tillhouse.lake.audit import audited
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.scratch import scratch_scope
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.silver import update_silver

RETURNS_FACT = "gold_fact_returns"
_RECEIPT_LINE_KEYS = ("transaction_id", "product_id")


def refresh_returns(
    lake: Lakehouse, bronze_df: DataFrame, transactions: DataFrame
) -> None:
    """Append new returns from a bronze stream to silver, then rebuild the returns fact table.

    The table is fully rebuilt on every run because a late-arriving receipt can supply the price for an older return.
    """
    with audited(lake, "returns_refresh") as run, scratch_scope():
        run.records_processed = update_silver(lake, "returns", bronze_df)
        fact_df = build_fact_returns(
            lake.read("silver_returns"), transactions, lake.settings.price_column
        )
        lake.table(RETURNS_FACT).replace(fact_df, lake.by_period("return_date"))


def build_fact_returns(
    returns: DataFrame, transactions: DataFrame, price_column: str = "product_price"
) -> DataFrame:
    """Aggregate typed returns by day, store and product.

    Each unit is refunded at the product's quantity-weighted average price on the referenced receipt. Only POS lines
    referenced by a return are parsed and aggregated.
    """
    price_expr = (
        price_column if price_column in transactions.columns else "CAST(NULL AS DOUBLE)"
    )
    lines = transactions.selectExpr(
        *_RECEIPT_LINE_KEYS, "quantity", f"{price_expr} AS paid"
    )
    matched_lines = lookup_join(
        lines,
        returns.select(*_RECEIPT_LINE_KEYS).distinct(),
        _RECEIPT_LINE_KEYS,
        "left_semi",
    )
    valid_lines = parse_and_filter(
        matched_lines,
        "quantity > 0 AND paid IS NOT NULL",
        {**PARSERS, "paid": parse_price},
    )
    refunds = valid_lines.groupBy(*_RECEIPT_LINE_KEYS).agg(
        F.expr("sum(quantity * paid) / sum(quantity) AS unit_refund")
    )
    return (
        lookup_join(returns, refunds, _RECEIPT_LINE_KEYS)
        .groupBy("return_date", "store_id", "product_id")
        .agg(
            F.sum("quantity").alias("total_quantity_returned"),
            F.expr("sum(quantity * unit_refund) AS total_refund"),
            F.count("*").alias("return_count"),
            F.count_if(F.isnull("unit_refund")).alias("unpriced_returns"),
        )
    )
