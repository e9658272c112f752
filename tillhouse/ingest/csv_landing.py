"""Ingest landed CSV files into bronze. Each file is loaded once, regardless of its header."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.functions.lineage import SOURCE_FILE, file_name, with_load_time
from tillhouse.lake.audit import audited
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.listing import file_stream_options
from tillhouse.lake.paths import SharedPath
from tillhouse.lake.table import Table
from tillhouse.operators.rows import union_with_label
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import (
    column_names,
    with_file_metadata,
    read_micro_batch,
)
from tillhouse.streaming.runs import for_each_load

JOB_NAME = "batch_csv_ingestion"
ENTITIES = ("transactions", "returns", "stores", "regions", "calendar")


def get_landing_folders(
    root: str, entities: Iterable[str] = ENTITIES
) -> dict[str, str]:
    """Map each entity to its subfolder in the landing zone."""
    return {entity: f"{root}/{entity}" for entity in entities}


def ingest_csv(lake: Lakehouse, landing: Mapping[str, str]) -> int:
    """Append each entity's new ``*.csv`` files to ``bronze_<entity>`` and return the number of records added.

    If one entity fails, the others still load, and their record count is written to the audit log before the failure.
    """
    record_counts: list[int] = []

    def load_entity(entity: str) -> None:
        record_counts.append(_ingest_entity(lake, entity, landing[entity]))

    with audited(lake, JOB_NAME) as run:
        try:
            run_concurrently(
                lake.spark, [partial(load_entity, entity) for entity in landing]
            )
        finally:
            run.records_processed = run.records_settled = sum(record_counts)
    return run.records_processed


def _ingest_entity(lake: Lakehouse, entity: str, folder: str) -> int:
    table = lake.table(f"bronze_{entity}")
    header_path = get_header_path(table)

    def write_batch(lines_df: DataFrame, load_id: str) -> int:
        header_names, records_df = read_micro_batch(
            lines_df, known_names=header_path.read_json([])
        )
        header_path.write_json(header_names)
        return table.append(load_id, with_load_time(records_df))["rows"]

    reader = lake.spark.readStream.options(
        **file_stream_options(lake.settings.batch_bytes)
    )
    return sum(
        for_each_load(
            with_file_metadata(reader.text(folder, pathGlobFilter="*.csv")),
            table,
            write_batch,
        )
    )


def get_header_path(table: Table) -> SharedPath:
    """Return the path of the file that lists a bronze table's header names in first-seen order."""
    return table.state / "header_names.json"


def read_raw_columns(
    lake: Lakehouse, entity: str, header_names: Sequence[str]
) -> DataFrame:
    """Read ``file_name`` and the given header columns from bronze. Unknown header names yield null columns."""
    table = lake.table(f"bronze_{entity}")
    column_mapping = column_names(get_header_path(table).read_json([]))
    columns = [
        (
            F.col(quoted(column_mapping[name]))
            if name in column_mapping
            else F.lit(None).cast("string")
        )
        for name in header_names
    ]
    return table.read().select(
        file_name(),
        *(column.alias(name) for column, name in zip(columns, header_names)),
    )


def build_file_column_report(lake: Lakehouse, entities: Iterable[str]) -> DataFrame:
    """Profile the bronze data by file and column, for reconciling a load with its source."""
    return union_with_label(
        "entity",
        {entity: _profile_files(lake.table(f"bronze_{entity}")) for entity in entities},
    )


def _profile_files(table: Table) -> DataFrame:
    """Aggregate column statistics on compact keys (file basename and column index), then resolve their names."""
    column_mapping = column_names(get_header_path(table).read_json([]))
    exploded_values = F.posexplode(
        F.array(*map(quoted, column_mapping.values())).cast("array<string>")
    ).alias("place", "cell")
    metrics = {
        "row_count": "sum(count)",
        "filled_count": "sum(IF(cell IS NULL, 0, count))",
        "distinct_count": "count(cell)",
        "total_chars": "sum(count * length(cell))",
    }
    column_name = F.get(
        F.lit(list(column_mapping)).cast("array<string>"), "place"
    ).alias("column_name")
    return (
        table.read()
        .withColumn("file", F.substring_index(SOURCE_FILE, "/", -1))
        .select("file", exploded_values)
        .groupBy("file", "place", "cell")
        .count()
        .groupBy("file", "place")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in metrics.items()))
        .filter("filled_count > 0")
        .select(file_name("file"), column_name, *metrics)
    )
