"""A catalog table with idempotent writes.

A restarted job replays its last input. Each write therefore carries a load ID (``load``), and loads that have
already been committed are skipped.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Iterable
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import create_empty_df
from tillhouse.functions.times import Period
from tillhouse.lake import catalog
from tillhouse.lake.catalog import TableDefinition, Partitioning
from tillhouse.lake.listing import file_stream_options
from tillhouse.lake.paths import TempFolder, SharedPath
from tillhouse.lake.scratch import build_metric_columns, observe_metrics
from tillhouse.session import get_shuffle_partitions
from tillhouse.settings import Settings

Transform = Callable[[DataFrame], DataFrame]

# The placeholder that Spark uses for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# With up to this many tasks, writing one file per task to every partition is cheaper than an extra shuffle.
MAX_UNCLUSTERED_TASKS = 16
# Writer tasks per medium-sized partition. Leaves fewer cores idle when a load targets only a few partitions.
_WRITERS = 4
# Partition column for the subdirectories of a load that is appended in sections.
_SECTION_COLUMN = "section"


class Table:
    """An external catalog table. ``append`` supports concurrent jobs; other writes assume a single writer.

    Attributes:
        name: The fully qualified table name.
        location: The data directory.
        state: The metadata directory, containing the table definition, applied-load markers and stream checkpoints.
    """

    def __init__(
        self, spark: SparkSession, settings: Settings, key: str, description: str
    ) -> None:
        self.spark = spark
        self.name = settings.table_name(key)
        self.description = description
        self._settings = settings
        self._root = SharedPath(spark, settings.root).qualified()
        self.location = self._root / "tables" / key
        self.state = self._root / "state" / key
        self._definition_file = self.state / "definition.json"
        self._catalog_lock = threading.RLock()

    def exists(self) -> bool:
        """Return whether any session has written the table."""
        return self._definition_file.exists()

    def register(self) -> TableDefinition:
        """Sync the catalog with storage and return the table definition."""
        with self._catalog_lock:
            definition = self._definition()
            if catalog.is_registered(self.spark, self.name, self.location.uri):
                catalog.refresh_table(self.spark, self.name, definition.schema)
            else:
                self._create_schema()
                catalog.create_table(
                    self.spark,
                    self.name,
                    definition,
                    self.location.uri,
                    self.description,
                )
            return definition

    def read(self, partition_filter: Period | str | None = None) -> DataFrame:
        """Return the current rows, without the partition column.

        ``partition_filter`` prunes the scan to partitions that overlap a period or match a SQL predicate on the
        partition column. Rows within the selected partitions are not filtered.
        """
        partitioning = self.register().partitioning
        df = self.spark.table(self.name)
        if not partitioning:
            return df
        predicate = (
            partitioning.overlapping(partition_filter)
            if isinstance(partition_filter, Period)
            else partition_filter
        )
        return (df.filter(predicate) if predicate else df).drop(partitioning.column)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each data file once."""
        self.register()
        return self.spark.readStream.options(
            **file_stream_options(self._settings.batch_bytes)
        ).table(self.name)

    def ensure_columns(self, schema: StructType) -> None:
        """Create the table if needed and add any missing columns. New columns are null for existing rows."""
        with self._catalog_lock:
            current = (
                self._definition()
                if self.exists()
                else TableDefinition(StructType(), self._settings.table_format)
            )
            if new_columns := [
                column for column in schema if column.name not in current.schema.names
            ]:
                self.location.make_folder()
                updated = TableDefinition(
                    StructType([*current.schema, *new_columns]), current.format
                )
                self._definition_file.write_json(updated.to_json())
                self.register()

    def append(
        self, load: str, rows: DataFrame, section: str | None = None, **metrics: Column
    ) -> dict[str, Any]:
        """Append a load idempotently and return its row count (as ``rows``) and ``metrics``.

        Files are staged and then committed with one directory rename, so readers never see a partial load.
        ``section`` is an integer SQL expression that splits the load into subdirectories for ``read_sections``.
        """
        self.ensure_columns(rows.schema)
        load_dir = self.location / _file_name(load)
        if load_dir.exists():
            return (
                self.read_load(load)
                .agg(*build_metric_columns(**metrics))
                .first()
                .asDict()
            )
        rows = (
            _apply_partitioning(rows, Partitioning(_SECTION_COLUMN, section))
            if section
            else rows
        )
        rows, observation = observe_metrics(rows, **metrics)
        with TempFolder(self.state, "incoming") as staging_dir:
            rows.write.save(
                (staging_dir / "rows").uri,
                self._definition().format,
                partitionBy=section and _SECTION_COLUMN,
            )
            (staging_dir / "rows").move_to(load_dir)
        return observation.get

    def read_load(self, load: str) -> DataFrame:
        """Return the rows appended under the given load ID."""
        return self._read_folders([(self.location / _file_name(load)).uri])

    def read_sections(self, sections: Iterable[int]) -> DataFrame:
        """Read the given sections across all loads, without scanning other sections."""
        return self._read_folders(
            self.location.glob(
                f"*/{_SECTION_COLUMN}={{{','.join(map(str, sections))}}}"
            )
        )

    def replace(
        self,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        load: str | None = None,
    ) -> int:
        """Overwrite the data and schema, mark ``load`` as applied if given, and return the new row count.

        New rows are fully staged before existing data is overwritten, so a source failure cannot cause data loss.
        """
        rows, observation = observe_metrics(
            _apply_partitioning(rows, partitioning) if partitioning else rows
        )
        if self.exists():
            with TempFolder(self.state, "staged") as staging_dir:
                rows.write.parquet(staging_dir.uri, mode="append")
                self._overwrite(
                    self.spark.read.schema(rows.schema).parquet(staging_dir.uri),
                    partitioning,
                )
        else:
            self._overwrite(rows, partitioning)
        definition = TableDefinition(
            rows.schema, self._settings.table_format, partitioning
        )
        if load is not None:
            self._applied_marker(definition, load).touch()
        self._definition_file.write_json(definition.to_json())
        return observation.get["rows"]

    def derive(
        self, source: DataFrame, transform: Transform = lambda rows: rows
    ) -> None:
        """Replace the table with ``transform(source)``, unless it was last derived from the same input files."""
        input_files = sorted(source.inputFiles())
        load = hashlib.sha256("\n".join(input_files).encode()).hexdigest()
        if not (input_files and self.holds(load)):
            self.replace(transform(source), load=load)

    def merge(
        self,
        load: str,
        changes_df: DataFrame,
        combine: Transform,
        partitioning: Partitioning,
        find_affected_rows: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge a load into the table idempotently, rewriting only the affected partitions.

        Args:
            load: The load ID to record as applied.
            changes_df: Incoming rows, using the table's columns.
            combine: Reduces the union of existing and incoming rows to the rows to write.
            partitioning: Partitioning to use if this load creates the table.
            find_affected_rows: Takes the existing rows and the changes, and returns the existing rows that may
                change. Only needed if those rows can be in different partitions from the changes.
        """
        if not self.exists():
            self.replace(combine(changes_df), partitioning, load)
            return

        def union_changes(existing_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(changes_df, allowMissingColumns=True)

        def select_affected(existing_df: DataFrame) -> DataFrame:
            return (
                union_changes(find_affected_rows(existing_df, changes_df))
                if find_affected_rows
                else changes_df
            )

        self.rewrite(
            load,
            select_affected,
            lambda existing_df: combine(union_changes(existing_df)),
        )

    def rewrite(
        self, load: str, select_affected: Transform, rebuild: Transform
    ) -> None:
        """Overwrite the affected partitions, once per load.

        ``select_affected`` takes the full table and returns rows that identify the partitions to overwrite.
        ``rebuild`` takes the existing rows of those partitions and returns their replacements.

        New rows are fully staged before any existing data is overwritten. After a crash, the next rewrite
        republishes the staged rows first, so it never reads a partially written table.
        """
        definition = self.register()
        self._publish_staged(definition)
        if self._applied_marker(definition, load).exists():
            return
        column, expression, _ = definition.partitioning
        existing_df = self.spark.table(self.name)
        partitions_df = (
            select_affected(existing_df.drop(column))
            .select(_partition_name(expression))
            .distinct()
        )
        affected_partitions = {row[0] for row in partitions_df.collect()}
        if not affected_partitions:
            self._applied_marker(definition, load).touch()
            return

        rebuilt_df = rebuild(
            existing_df.filter(_partition_name(column).isin(affected_partitions)).drop(
                column
            )
        )
        rebuilt_df = _apply_partitioning(rebuilt_df, definition.partitioning)
        rebuilt_df, observation = observe_metrics(
            rebuilt_df, filled=F.collect_set(_partition_name(column))
        )
        staging_dir = TempFolder(self.state, "staged")
        try:
            rebuilt_df.write.parquet(staging_dir.uri, mode="append")
        except Exception:
            staging_dir.remove()
            raise
        empty_partitions = sorted(affected_partitions - set(observation.get["filled"]))
        self._staged_note(definition).write_json(
            {"load": load, "folder": staging_dir.name, "emptied": empty_partitions}
        )
        self._publish_staged(definition)
        staging_dir.remove()

    def recover(self) -> None:
        """Complete a rewrite that crashed while publishing. Only needed to read the table before the next rewrite."""
        self._publish_staged(self.register())

    def holds(self, load: str) -> bool:
        """Return whether a load has been appended, or merged since the table was last replaced."""
        if not self.exists():
            return False
        return (self.location / _file_name(load)).exists() or self._applied_marker(
            self._definition(), load
        ).exists()

    def applied_loads(self) -> list[str]:
        """Return the IDs of the loads merged since the table was last replaced."""
        if not self.exists():
            return []
        marker_dir = self.state / self._definition().generation / "applied"
        return [
            unquote(name).removeprefix("load-") for name in marker_dir.child_names()
        ]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        definition = self._definition()
        if not folders:
            return create_empty_df(self.spark, definition.schema)
        return self.spark.read.load(
            folders, definition.format, definition.schema, recursiveFileLookup=True
        )

    def _overwrite(self, rows: DataFrame, partitioning: Partitioning | None) -> None:
        if not catalog.is_registered(self.spark, self.name, self.location.uri):
            self._create_schema()
        rows.write.saveAsTable(
            self.name,
            format=self._settings.table_format,
            mode="overwrite",
            partitionBy=partitioning.column if partitioning else None,
            path=self.location.uri,
            partitionOverwriteMode="static",
            recursiveFileLookup=partitioning is None,
        )
        catalog.set_table_comment(self.spark, self.name, self.description)

    def _publish_staged(self, definition: TableDefinition) -> None:
        """Overwrite partitions with the most recently staged data, unless it has already been published."""
        manifest = self._staged_note(definition).read_json()
        if (
            manifest is None
            or (marker := self._applied_marker(definition, manifest["load"])).exists()
        ):
            return
        column = definition.partitioning.column
        staged_df = self.spark.read.schema(definition.schema).parquet(
            (self.state / manifest["folder"]).uri
        )
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(
            self.location.uri, definition.format, mode="overwrite", partitionBy=column
        )
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for partition_value in manifest["emptied"]:
            partition_dir = self.location / f"{column}={partition_value}"
            staged_df.drop(column).limit(0).write.save(
                partition_dir.uri, definition.format, mode="overwrite"
            )
        self.spark.catalog.recoverPartitions(self.name)
        marker.touch()

    def _definition(self) -> TableDefinition:
        data = self._definition_file.read_json()
        if data is None:
            raise LookupError(f"table {self.name} has not been written yet")
        return TableDefinition.from_json(data)

    def _applied_marker(self, definition: TableDefinition, load: str) -> SharedPath:
        return self.state / definition.generation / "applied" / _file_name(load)

    def _staged_note(self, definition: TableDefinition) -> SharedPath:
        return self.state / definition.generation / "staged.json"

    def _create_schema(self) -> None:
        schema = self.name.rpartition(".")[0]
        catalog.create_schema(self.spark, schema, (self._root / "schemas" / schema).uri)


def _apply_partitioning(rows: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Add the partition column and, if there are many shuffle partitions, rebalance on it to avoid small files.

    When rebalancing, Spark splits large partitions and coalesces small ones.
    """
    rows = rows.withColumn(partitioning.column, F.expr(partitioning.expression))
    if get_shuffle_partitions(rows.sparkSession) <= MAX_UNCLUSTERED_TASKS:
        return rows
    salted_df = rows.withColumn("_writer", F.spark_partition_id() % _WRITERS)
    return salted_df.hint("rebalance", partitioning.column, "_writer").drop("_writer")


def _partition_name(expression: str) -> Column:
    return F.expr(f"coalesce(CAST({expression} AS STRING), '{NULL_PARTITION}')")


def _file_name(load: str) -> str:
    return f"load-{quote(load, safe='')}"
