"""Readers for raw Parquet tables maintained by an external system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.lake.listing import file_stream_options
from tillhouse.lake.paths import SharedPath
from tillhouse.schemas import TIMESTAMP, TEXT, struct_of

# Declaring a schema avoids a Spark job to read the Parquet footers. The schemas of other tables are inferred.
DECLARED_SCHEMAS = {
    "landing_files": schemas.LANDED_FILE,
    "topic_messages": schemas.MESSAGE,
    "customer_snapshots": struct_of(schemas.CUSTOMER, snapshot_at=TIMESTAMP),
    "product_snapshots": struct_of(schemas.PRODUCT, snapshot_at=TIMESTAMP),
    "customer_contacts": schemas.CONTACT,
    "pos_transactions": struct_of(
        schemas.TILL_LINE, _source_file=TEXT, _ingested_at=TIMESTAMP
    ),
    "store_returns": struct_of(
        schemas.RETURN_LINE, _source_file=TEXT, _ingested_at=TIMESTAMP
    ),
    "order_events": struct_of(
        schemas.ORDER_EVENT, _ingested_at=TIMESTAMP, _source=TEXT
    ),
    "inventory_events": struct_of(
        schemas.INVENTORY_EVENT, _ingested_at=TIMESTAMP, _source=TEXT
    ),
    "audit_log": schemas.AUDIT_ENTRY,
}


@dataclass(frozen=True)
class TableFolder:
    """A folder in which each table is a file or subfolder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        return self.spark.read.load(
            self.path(table), format="parquet", schema=DECLARED_SCHEMAS.get(table)
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream that processes each file once."""
        return stream_parquet(
            self.spark,
            self.path(table),
            DECLARED_SCHEMAS.get(table) or self.read(table).schema,
        )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a Parquet folder or a single file. A file path is rewritten as a glob pattern, which Spark requires."""
    if SharedPath(spark, path).is_file():
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**options or file_stream_options())
        .parquet(path)
    )
