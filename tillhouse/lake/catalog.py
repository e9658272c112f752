"""Table definitions and the DDL statements that register them in the Spark catalog."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.times import Period


class Partitioning(NamedTuple):
    """A derived partition column and the SQL expression that computes it.

    If the column holds the start date of a period, ``span`` is its granularity: day, week or month.
    """

    column: str
    expression: str
    span: str | None = None

    def overlapping(self, period: Period) -> str:
        """Return a SQL predicate on the partition column that selects the partitions overlapping ``period``."""
        if self.span is None:
            raise ValueError(f"partitions by {self.column} are not periods")
        start = (
            f"DATE '{period.first}'"
            if self.span == "day"
            else f"trunc(DATE '{period.first}', '{self.span}')"
        )
        return f"{self.column} >= {start} AND {self.column} <= DATE '{period.last}'"


@dataclass(frozen=True)
class TableDefinition:
    """Table metadata, persisted to storage so that a session with an empty catalog can re-register the table.

    Attributes:
        schema: The table schema, with the partition column last.
        format: The data file format.
        partitioning: The partitioning of a merge target. Other tables use one directory per load instead.
        generation: An ID that changes when the table is replaced, resetting its history of merged loads.
    """

    schema: StructType
    format: str
    partitioning: Partitioning | None = None
    generation: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> TableDefinition:
        partitioning = (
            Partitioning(*data["partitioning"]) if data["partitioning"] else None
        )
        schema = StructType.fromJson(data["schema"])
        return cls(
            schema, data.get("format", "parquet"), partitioning, data["generation"]
        )

    def to_json(self) -> dict[str, Any]:
        schema = self.schema.toNullable().jsonValue()
        return {**vars(self), "schema": schema}


def is_registered(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether the table is registered in the catalog at ``location``.

    Raises:
        ValueError: If the name is registered at another location. This prevents reading or replacing the wrong table.
    """
    if not spark.catalog.tableExists(name):
        return False
    registered = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
    ).get("location", "")
    if _normalize_location(registered) != _normalize_location(location):
        raise ValueError(
            f"the name {name} is taken by a table at {registered}; give this deployment its own schemas"
        )
    return True


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_to_sql_literal(location)}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    definition: TableDefinition,
    location: str,
    description: str,
) -> None:
    """Register the files at ``location`` as an external table."""
    partitioning = definition.partitioning
    layout = (
        f"PARTITIONED BY ({partitioning.column})"
        if partitioning
        else "OPTIONS (recursiveFileLookup true)"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({definition.schema.toDDL()}) USING {definition.format} {layout}"
        f" LOCATION {_to_sql_literal(location)} COMMENT {_to_sql_literal(description)}"
    )
    if partitioning:
        spark.catalog.recoverPartitions(name)


def refresh_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Refresh a registered table's file listing and add any new columns from ``schema``."""
    spark.catalog.refreshTable(name)
    existing_columns = spark.table(name).columns
    if new_columns := [
        column for column in schema if column.name not in existing_columns
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_columns).toDDL()})")


def set_table_comment(spark: SparkSession, name: str, description: str) -> None:
    """Set the table's comment in the catalog."""
    spark.sql(f"COMMENT ON TABLE {name} IS {_to_sql_literal(description)}")


def _normalize_location(location: str) -> str:
    """Strip the scheme and host and decode percent-escapes, since catalogs format these differently."""
    return urlsplit(unquote(location)).path.rstrip("/")


def _to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
