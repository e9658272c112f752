"""Build, incrementally update and backfill the daily sales fact table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lineage import INGESTED_AT, drop_lineage
from tillhouse.functions.parsing import filter_parsed
from tillhouse.functions.times import Period
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators.as_of import join_as_of_day
from tillhouse.plans.sales import REVENUE, order_lines, sale_lines
from tillhouse.streaming.runs import for_each_load, load_name

FACT = "gold_fact_sales"
GRAIN = ("transaction_date", "store_id", "product_id")

# Per-line expression for each measure. All measures are additive, so loads can be aggregated separately and summed.
MEASURES = {
    "total_quantity_sold": "quantity",
    "total_revenue": REVENUE,
    "transaction_count": "1",
}


def fact_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sale lines by day, store and product. No rows are filtered, and null keys form their own groups.

    If the lines have an ingestion timestamp, the maximum per group is kept as ``last_ingested_at``.
    """
    return _aggregate_to_grain(_as_fact_rows(lines))


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the measures from sale lines."""
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in MEASURES.items()]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up existing measure columns."""
    return [F.sum(name).alias(name) for name in MEASURES]


def replace_fact(lake: Lakehouse, lines: DataFrame, load: str | None = None) -> None:
    """Rebuild the fact table from all sale lines."""
    lake.table(FACT).replace(
        fact_sales(lines), lake.by_period("transaction_date"), load
    )


def merge_into_fact(lake: Lakehouse, lines: DataFrame, load: str) -> None:
    """Idempotently merge a load of sale lines into the fact table, rewriting only the affected date partitions."""
    lake.table(FACT).merge(
        load,
        _as_fact_rows(lines),
        _aggregate_to_grain,
        lake.by_period("transaction_date"),
    )


def read_fact(lake: Lakehouse, period: Period) -> DataFrame:
    """Read the fact rows for a period, pruning all other partitions."""
    return lake.read(FACT, period).filter(period.contains())


def update_fact(lake: Lakehouse, run_stream: Callable = for_each_load) -> None:
    """Merge unprocessed silver rows into the fact table. See ``update_silver`` for ``run_stream``.

    When the POS feed first appears, the stream gains a source. When that feed first gains a price column, the price
    of its older lines changes from zero to null. In both cases the stream restarts with a new checkpoint, and its
    first batch overwrites the table.
    """
    orders = lake.stream("silver_orders")
    price_column = lake.settings.price_column
    if lake.table("silver_transactions").exists():
        transactions = lake.stream("silver_transactions")
        lines, flow = sale_lines(transactions, orders, price_column), (
            "priced" if price_column in transactions.columns else "unpriced"
        )
    else:
        lines, flow = order_lines(orders), "online"

    def write_batch(batch_df: DataFrame, load: str) -> None:
        write = replace_fact if load == load_name(0, flow) else merge_into_fact
        write(lake, batch_df, load)

    run_stream(
        lines.select(*GRAIN, "quantity", "unit_price"),
        lake.table(FACT),
        write_batch,
        flow,
    )


def repair_fact(
    lake: Lakehouse, transactions: DataFrame, orders: DataFrame, period: Period
) -> None:
    """Backfill a period of the fact table from deduplicated bronze rows."""

    def deduplicate_period(bronze_df: DataFrame) -> DataFrame:
        return drop_lineage(bronze_df.filter(period.contains())).distinct()

    lines = sale_lines(
        deduplicate_period(transactions),
        deduplicate_period(orders),
        lake.settings.price_column,
    )
    rebuilt_df = fact_sales(filter_parsed(lines, period.contains()))

    def replace_period(existing_df: DataFrame) -> DataFrame:
        return existing_df.filter(~period.contains()).unionByName(
            rebuilt_df, allowMissingColumns=True
        )

    days = lake.spark.range(1, numPartitions=1).select(
        period.each_day().alias("transaction_date")
    )
    load = f"repair-{period.first}-{period.last}-{uuid.uuid4().hex}"
    lake.table(FACT).rewrite(load, lambda _: days, replace_period)


def build_catalog_priced_fact(
    lines: DataFrame, product_snapshots: DataFrame
) -> DataFrame:
    """Build the fact with missing prices filled from the product's list price on the day of sale.

    All lines in a group have the same product and day, so the price is joined after aggregation.
    """
    aggregated_df = lines.groupBy(*GRAIN).agg(
        *line_aggregates(),
        F.expr("count_if(unit_price IS NULL) AS lines_to_fill"),
        F.expr("sum(IF(unit_price IS NULL, quantity, NULL)) AS units_to_fill"),
    )
    priced_df = join_as_of_day(
        aggregated_df,
        "transaction_date",
        product_snapshots,
        "product_id",
        "product_retail_price",
    )
    return priced_df.selectExpr(
        "*", "units_to_fill * product_retail_price AS filled_revenue"
    ).selectExpr(
        *GRAIN,
        "total_quantity_sold",
        "coalesce(total_revenue + filled_revenue, total_revenue, filled_revenue) AS total_revenue",
        "transaction_count",
        "IF(product_retail_price IS NULL, 0, lines_to_fill) AS filled_lines",
        "IF(product_retail_price IS NULL, lines_to_fill, 0) AS unpriced_lines",
    )


def _as_fact_rows(lines: DataFrame) -> DataFrame:
    lineage_exprs = (
        [f"{INGESTED_AT} AS last_ingested_at"] if INGESTED_AT in lines.columns else []
    )
    return lines.selectExpr(
        *GRAIN,
        *(f"{expr} AS {name}" for name, expr in MEASURES.items()),
        *lineage_exprs,
    )


def _aggregate_to_grain(rows: DataFrame) -> DataFrame:
    lineage_aggs = (
        [F.max("last_ingested_at").alias("last_ingested_at")]
        if "last_ingested_at" in rows.columns
        else []
    )
    return rows.groupBy(*GRAIN).agg(*rollup_aggregates(), *lineage_aggs)
