"""Build silver tables from bronze by dropping lineage columns, parsing types and recording data quality metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lineage import INGESTED_AT, drop_lineage
from tillhouse.functions.parsing import PARSERS, parse_price, parse_columns
from tillhouse.lake.audit import record_rule_counts
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators.rules import pass_counters
from tillhouse.schemas import RETURN_LINE, TILL_LINE
from tillhouse.streaming.runs import for_each_load

# Datasets with an append-only bronze table.
APPENDED_DATASETS = ("transactions", "orders", "inventory", "stores", "calendar")

# File feeds infer their columns from headers. These columns always exist in silver, even if no file has them yet.
# The price column is excluded because a feed without it defaults to a price of zero rather than null.
_REQUIRED_COLUMNS = {
    "transactions": [name for name in TILL_LINE.names if name != "product_price"],
    "returns": RETURN_LINE.names,
    "stores": ["store_id"],
    "calendar": ["calendar_date"],
}


def update_silver(
    lake: Lakehouse,
    dataset: str,
    bronze: DataFrame,
    run_stream: Callable = for_each_load,
) -> int:
    """Append new rows from a bronze stream to ``silver_<dataset>`` and return their count.

    Quality rules do not drop rows. Their counts are collected during the write, without an extra pass, and recorded
    per load. By default ``run_stream`` processes all available data and stops. Pass a ``LiveStreams`` runner to keep
    the stream running.
    """
    table = lake.table(f"silver_{dataset}")
    rules = lake.settings.rules_for(dataset)

    def write_batch(batch_df: DataFrame, load: str) -> int:
        metrics = table.append(load, batch_df, **pass_counters(rules))
        record_rule_counts(lake, dataset, load, rules, metrics)
        return metrics["rows"]

    return sum(
        run_stream(
            clean(bronze, dataset, lake.settings.price_column), table, write_batch
        )
    )


def clean(
    bronze: DataFrame, dataset: str, price_column: str = "product_price"
) -> DataFrame:
    """Drop lineage columns and parse known columns. The calendar has no declared schema, so it is not parsed."""
    missing_columns = [
        name
        for name in _REQUIRED_COLUMNS.get(dataset, [])
        if name not in map(str.lower, bronze.columns)
    ]
    df = drop_lineage(bronze).withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    return (
        df
        if dataset == "calendar"
        else parse_columns(df, {**PARSERS, price_column: parse_price})
    )


def replace_silver_products(lake: Lakehouse, bronze: DataFrame) -> None:
    """Overwrite ``silver_products`` with the latest bronze snapshot if bronze has changed."""
    lake.table("silver_products").derive(bronze, _latest_snapshot)


def _latest_snapshot(bronze: DataFrame) -> DataFrame:
    """Return the rows of the latest load. Its timestamp is collected first to enable predicate pushdown."""
    latest_micros = bronze.agg(F.unix_micros(F.max(INGESTED_AT))).first()[0]
    return drop_lineage(
        bronze.filter(F.col(INGESTED_AT) == F.timestamp_micros(F.lit(latest_micros)))
    )
