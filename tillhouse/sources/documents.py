"""Document collection sources, backed by MongoDB or by exported JSON files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.csv_files import is_record
from tillhouse.sources.json_members import infer_schema, member_columns, parse_object

# Number of documents the MongoDB connector samples for schema inference when no schema is declared.
SAMPLE_DOCUMENTS = 10_000


class DocumentStore(Protocol):
    """Source of document collections for the snapshot job."""

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | None
    ) -> DataFrame:
        """Read a full collection with the given schema, or infer the schema if it is None."""


@dataclass(frozen=True)
class MongoStore:
    """A database read through the MongoDB Spark connector. ``options`` need ``connection.uri`` and ``database``."""

    options: Mapping[str, str] = field(repr=False)

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | None
    ) -> DataFrame:
        options = {
            "sampleSize": SAMPLE_DOCUMENTS,
            **self.options,
            "collection": collection,
        }
        return spark.read.load(format="mongodb", schema=schema, **options)


@dataclass(frozen=True)
class FolderStore:
    """A folder with one subfolder of JSON Lines files per collection. Schema inference scans all documents."""

    path: str

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | None
    ) -> DataFrame:
        collection_path = f"{self.path}/{collection}"
        if schema is not None:
            return spark.read.json(collection_path, schema=schema)
        objects_df = (
            spark.read.text(collection_path)
            .filter(is_record("value"))
            .select(*parse_object("value"))
        )
        return objects_df.select(*member_columns(infer_schema(objects_df)))
