"""CSV ingestion with schema enforcement, for feeds with a fixed header. Do not use it alongside ``ingest_csv``."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import build_map_column
from tillhouse.functions.lineage import SOURCE_FILE, with_load_time
from tillhouse.ingest.csv_landing import get_header_path
from tillhouse.lake.audit import audited
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.scratch import materialize
from tillhouse.lake.table import Table
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import column_names, is_record, parse_csv_line
from tillhouse.streaming.runs import for_each_load

FILE_CHECKS_TABLE = "audit_file_checks"
_FILE_KEY = ("entity", "file_name")


def ingest_csv_strictly(lake: Lakehouse, lines_df: DataFrame) -> int:
    """Load files whose header matches their entity's schema, quarantine the rest, and return the loaded record count.

    ``lines_df`` is a stream, e.g. from ``sources.files.stream_landed_files``. An entity's first file sets its schema.
    """
    with audited(lake, "strict_csv_ingestion") as run:
        run.records_processed = sum(
            for_each_load(
                lines_df, lake.table(FILE_CHECKS_TABLE), partial(_write_batch, lake)
            )
        )
    return run.records_processed


def build_header_report(lake: Lakehouse) -> DataFrame:
    """Return each checked file's header validation result and its record count in bronze."""
    checks_df = lake.read(FILE_CHECKS_TABLE)
    entities = [
        row["entity"] for row in checks_df.select("entity").distinct().collect()
    ]
    bronze_dfs = [
        _get_bronze_table(lake, entity)
        .read()
        .select(F.col(SOURCE_FILE).alias("file_name"), F.lit(entity).alias("entity"))
        for entity in entities
    ]
    row_counts_df = (
        union_all(bronze_dfs or [checks_df])
        .groupBy("file_name", "entity")
        .agg(F.count("*").alias("loaded_rows"))
    )
    return checks_df.join(row_counts_df, ["file_name", "entity"], "left").fillna(
        {"loaded_rows": 0}
    )


def _write_batch(lake: Lakehouse, batch: DataFrame, load: str) -> int:
    # A micro-batch has fixed partitions, so the generated line IDs are the same in both passes.
    lines_df = batch.withColumn("line_no", F.monotonically_increasing_id())
    headers_df = materialize(_extract_headers(lines_df))
    first_headers_df = headers_df.groupBy("entity").agg(
        F.min_by("header", F.struct("landed_at", "file_name"))
    )
    schemas = {}
    for entity, first_header in first_headers_df.collect():
        header_path = get_header_path(_get_bronze_table(lake, entity))
        schemas[entity] = header_path.read_json(default=first_header)
        header_path.write_json(schemas[entity])

    schema_by_entity = build_map_column(
        {entity: _names(names) for entity, names in schemas.items()},
        "map<string,array<string>>",
    )
    comparison_df = headers_df.withColumn("schema", schema_by_entity[F.col("entity")])
    checks_df = _validate_headers(comparison_df)
    valid_files_df = comparison_df.filter("header = schema").select(
        *_FILE_KEY, "header_no"
    )
    valid_lines_df = lookup_join(
        lines_df.filter(is_record("line")),
        valid_files_df,
        _FILE_KEY,
        "inner",
        where="line_no <> header_no",
    )
    valid_lines_df = materialize(valid_lines_df.select(*_FILE_KEY, "line"))
    writes = [
        partial(lake.table(FILE_CHECKS_TABLE).append, load, checks_df),
        partial(
            lake.table("bronze_held_files").append,
            load,
            checks_df.filter("verdict <> 'same'"),
        ),
    ]
    for entity, names in schemas.items():
        records_df = _parse_records(
            valid_lines_df.filter(F.col("entity") == entity), names
        )
        writes.append(
            partial(
                _get_bronze_table(lake, entity).append,
                f"strict-{entity}-{load}",
                records_df,
            )
        )
    _, _, *entity_metrics = run_concurrently(lake.spark, writes)
    return sum(metrics["rows"] for metrics in entity_metrics)


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file, with the header names parsed from its first line."""
    first_line = F.min_by("line", "line_no")
    return (
        lines_df.filter("in_first_split")
        .groupBy(*_FILE_KEY, "landed_at")
        .agg(
            F.min("line_no").alias("header_no"),
            F.when(first_line == "", F.array())
            .otherwise(F.split(first_line, ","))
            .alias("header"),
        )
    )


def _validate_headers(headers_df: DataFrame) -> DataFrame:
    differences = {
        "added": F.array_except("header", "schema"),
        "missing": F.array_except("schema", "header"),
    }
    return headers_df.withColumns(differences).selectExpr(
        "file_name",
        "entity",
        """CASE WHEN header = schema THEN 'same'
                WHEN size(added) + size(missing) = 0 THEN 'reordered'
                ELSE 'changed' END AS verdict""",
        "array_join(sort_array(added), ',') AS added_columns",
        "array_join(sort_array(missing), ',') AS missing_columns",
    )


def _parse_records(lines_df: DataFrame, header_names: list[str]) -> DataFrame:
    parsed_df = lines_df.select(
        parse_csv_line("line", max(len(header_names), 1)).alias("cells"), "file_name"
    )
    columns = [
        F.col(f"cells.c{header_names.index(name)}").alias(column)
        for name, column in column_names(header_names).items()
    ]
    return with_load_time(
        parsed_df.select(*columns, F.col("file_name").alias(SOURCE_FILE))
    )


def _names(names: list[str]) -> Column:
    return F.lit(names).cast("array<string>")


def _get_bronze_table(lake: Lakehouse, entity: str) -> Table:
    """Return an entity's bronze table. The entity comes from the data, so it is sanitized for table names and paths."""
    return lake.table("bronze_" + re.sub(r"[^a-z0-9]", "_", entity.lower()))
