"""Refresh the seven silver and four gold tables from bronze, optionally ingesting the sources into bronze first."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.ingest.csv_landing import ingest_csv
from tillhouse.ingest.documents import ingest_documents
from tillhouse.ingest.till_exports import ingest_till_exports
from tillhouse.ingest.topics import ingest_topics
from tillhouse.lake.audit import audited, with_run_numbers
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators.rows import union_with_label
from tillhouse.operators.rules import passes_all
from tillhouse.plans import dimensions
from tillhouse.plans.fact import FACT, update_fact
from tillhouse.plans.histories import CollectionHistory
from tillhouse.plans.silver import (
    APPENDED_DATASETS,
    replace_silver_products,
    update_silver,
)
from tillhouse.schemas import COLLECTION_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.documents import DocumentStore
from tillhouse.sources.topics import Broker

BRONZE_TABLES = tuple(
    f"bronze_{dataset}" for dataset in (*APPENDED_DATASETS, "products", "customers")
)
SILVER_TABLES = (
    *(f"silver_{dataset}" for dataset in (*APPENDED_DATASETS, "products")),
    dimensions.CUSTOMER_HISTORY,
)
GOLD_TABLES = ("gold_dim_customers", "gold_dim_products", "gold_dim_stores", FACT)
# Subject areas that can be refreshed independently.
SUBJECTS = ("sales", "customers", "products", "stores", "inventory", "calendar")

# Per-row (units, revenue) SQL expressions for the tables that have these measures.
_AMOUNT_EXPRESSIONS = {
    "silver_transactions": ("quantity", "quantity * {till_price}"),
    "silver_orders": ("quantity", "quantity * unit_price"),
    "silver_inventory": ("stock_level", "NULL"),
    FACT: ("total_quantity_sold", "total_revenue"),
}


class BronzeSource(Protocol):
    """Interface for reading bronze tables by key during a refresh. ``Lakehouse`` is one implementation."""

    def read(self, key: str) -> DataFrame: ...

    def stream(self, key: str) -> DataFrame: ...

    def stream_snapshots(self, collection: str) -> DataFrame: ...


def refresh(
    lake: Lakehouse,
    bronze: BronzeSource | None = None,
    record_sizes: bool = False,
    subjects: Iterable[str] = SUBJECTS,
) -> None:
    """Incrementally refresh silver and gold from unprocessed bronze rows.

    Table names, format, rules and the price column come from the lakehouse settings. ``bronze`` defaults to the
    lakehouse itself. ``subjects`` limits the run to the given subject areas. With ``record_sizes``, row counts for all
    tables are recorded afterwards for ``growth_report``.
    """
    bronze = bronze or lake

    def append_silver(dataset: str) -> int:
        return update_silver(lake, dataset, bronze.stream(f"bronze_{dataset}"))

    def refresh_sales() -> int:
        row_counts = run_concurrently(
            lake.spark,
            [partial(append_silver, "transactions"), partial(append_silver, "orders")],
        )
        update_fact(lake)
        return sum(row_counts)

    def refresh_stores() -> int:
        row_count = append_silver("stores")
        dimensions.publish_stores(lake)
        return row_count

    def refresh_products() -> None:
        replace_silver_products(lake, bronze.read("bronze_products"))
        dimensions.publish_products(lake)

    def refresh_customers() -> None:
        CollectionHistory(lake, "customers").update(
            bronze.stream_snapshots("customers")
        )
        dimensions.publish_customers(lake)

    handlers = {
        "sales": refresh_sales,
        "customers": refresh_customers,
        "products": refresh_products,
        "stores": refresh_stores,
    }
    with audited(lake, "medallion_refresh") as run:
        tasks = [
            handlers.get(subject, partial(append_silver, subject))
            for subject in subjects
        ]
        run.records_processed = sum(
            row_count or 0 for row_count in run_concurrently(lake.spark, tasks)
        )
        if record_sizes:
            sizes = lake.row_counts([*SILVER_TABLES, *GOLD_TABLES]).withColumn(
                "run_id", F.lit(run.run_id)
            )
            lake.table("audit_table_sizes").append(run.run_id, sizes)


def load_and_refresh(
    lake: Lakehouse,
    landing_dirs: Mapping[str, str],
    document_store: DocumentStore,
    broker: Broker,
    collections: Iterable[str] = COLLECTION_SCHEMAS,
    till_exports: str | None = None,
) -> None:
    """Ingest the landing directories, collections and topics into bronze, then refresh silver and gold.

    ``till_exports`` is a directory of POS lines in JSON, used alongside or instead of a CSV transaction feed.
    """
    ingest_tasks = [
        partial(ingest_csv, lake, landing_dirs),
        partial(ingest_documents, lake, document_store, collections),
        partial(ingest_topics, lake, broker),
        *([partial(ingest_till_exports, lake, till_exports)] if till_exports else []),
    ]
    run_concurrently(lake.spark, ingest_tasks)
    refresh(lake)


def table_report(lake: Lakehouse) -> DataFrame:
    """Report the row count, rows failing a quality rule, units and revenue for each silver and gold table."""

    def summarize_table(key: str) -> DataFrame:
        df = lake.read(key)
        dataset = key.removeprefix("silver_")
        rules = lake.settings.rules_for(dataset) if dataset in APPENDED_DATASETS else {}
        units_expr, revenue_expr = _AMOUNT_EXPRESSIONS.get(key, ("NULL", "NULL"))
        price_column = lake.settings.price_column
        revenue_expr = revenue_expr.format(
            till_price=price_column if price_column in df.columns else 0
        )
        return df.agg(
            F.count("*").alias("row_count"),
            F.count_if(~passes_all(rules)).alias("failed_rows"),
            F.expr(f"sum(CAST({units_expr} AS BIGINT)) AS total_units"),
            F.expr(f"sum(CAST({revenue_expr} AS DOUBLE)) AS total_revenue"),
        )

    return union_with_label(
        "table_name",
        {key: summarize_table(key) for key in (*SILVER_TABLES, *GOLD_TABLES)},
    )


def growth_report(lake: Lakehouse) -> DataFrame:
    """Report each table's row count per recorded refresh, and the change since the previous one."""
    previous_count = F.lag("row_count", default=0).over(
        Window.partitionBy("table_name").orderBy("run_no")
    )
    sizes = with_run_numbers(lake, lake.read("audit_table_sizes"))
    return sizes.select(
        "run_no",
        "table_name",
        "row_count",
        (F.col("row_count") - previous_count).alias("row_change"),
    )
