"""Snapshot document collections into bronze."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from tillhouse.functions.columns import quoted
from tillhouse.functions.lineage import with_source_lineage, drop_lineage
from tillhouse.lake.audit import audited
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.schemas import COLLECTION_KEYS, COLLECTION_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.documents import DocumentStore
from tillhouse.sources.json_members import MEMBER_NAME


def ingest_documents(
    lake: Lakehouse,
    store: DocumentStore,
    collections: Iterable[str] = COLLECTION_SCHEMAS,
) -> int:
    """Overwrite the data and schema of each ``bronze_<collection>`` and return the number of documents written.

    Customers and products are read with their declared schemas and first appended to ``bronze_<collection>_log``.
    The history tables stream from that log, so no snapshot is lost when several loads run between merges. Schemas
    for all other collections are inferred.
    """

    def snapshot_collection(collection: str) -> int:
        documents_df = store.read(
            lake.spark, collection, COLLECTION_SCHEMAS.get(collection)
        )
        documents_df = with_source_lineage(documents_df, f"mongodb_{collection}")
        if collection in COLLECTION_KEYS:
            log_table = lake.table(f"bronze_{collection}_log")
            log_table.append(run.run_id, documents_df)
            documents_df = log_table.read_load(run.run_id)
        return lake.table(f"bronze_{collection}").replace(documents_df)

    with audited(lake, "document_ingestion") as run:
        run.records_processed = sum(
            run_concurrently(
                lake.spark, [partial(snapshot_collection, name) for name in collections]
            )
        )
    return run.records_processed


def build_field_report(documents_df: DataFrame) -> DataFrame:
    """Return the JSON type and non-null count of each top-level field populated in at least one document."""
    field_stats = [
        F.struct(
            F.lit(field.metadata.get(MEMBER_NAME, field.name)),
            F.lit(_json_type(field.dataType)),
            F.count(quoted(field.name)),
        )
        for field in drop_lineage(documents_df).schema
    ]
    stats_array = F.array(*field_stats).cast(
        "array<struct<field_name:string,field_type:string,filled_count:bigint>>"
    )
    return (
        documents_df.agg(stats_array.alias("fields"))
        .select(F.inline("fields"))
        .filter("filled_count > 0")
    )


def _json_type(data_type: DataType) -> str:
    match data_type:
        case BooleanType():
            return "boolean"
        case IntegralType() | DecimalType(scale=0):
            return "integer"
        case NumericType():
            return "double"
        case ArrayType():
            return "array"
        case StructType() | MapType():
            return "object"
    return "string"
