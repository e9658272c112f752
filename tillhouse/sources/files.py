"""Readers for CSV and JSON files in the landing zone."""

from __future__ import annotations

import logging
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.lineage import SOURCE_FILE, file_name
from tillhouse.functions.messages import is_single_json_value
from tillhouse.lake.listing import file_stream_options, many_small_files
from tillhouse.schemas import DOUBLE, LONG
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.json_members import explode_objects, infer_schema, member_columns

log = logging.getLogger(__name__)

# Text reader options that produce one row per JSON file.
JSON_FILE_OPTIONS = {"wholetext": True, "pathGlobFilter": "*.[jJ][sS][oO][nN]"}


def read_files(
    spark: SparkSession,
    path: str,
    suffix: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read CSV files with headers as strings, or JSON arrays of objects with inferred types. Adds ``_source_file``.

    Args:
        spark: The Spark session.
        path: A file, a glob pattern such as ``exports/*.json``, or a folder.
        suffix: Case-insensitive extension that selects the files and their format. Defaults to that of ``path``.
        schema: The columns to return, null where missing from the files. Defaults to the union of all files'
            columns. For JSON, its types override the inferred ones, and conflicts are logged.

    Raises:
        ValueError: If the suffix is neither ``.csv`` nor ``.json``.
    """
    suffix = (suffix or PurePosixPath(path).suffix).lower()
    with many_small_files(spark):
        if suffix == ".csv":
            return read_csv(spark, path, None if schema is None else schema.names)
        if suffix == ".json":
            return _read_json_arrays(spark, path, schema)
    raise ValueError(
        f"cannot read {path} as {suffix!r}: it is neither a CSV nor a JSON file"
    )


def stream_landed_files(spark: SparkSession, entity: str, folder: str) -> DataFrame:
    """Stream the lines of an entity's ``.csv`` files for the strict load. Large files are split across tasks."""
    return (
        spark.readStream.options(**file_stream_options())
        .text(folder, pathGlobFilter="*.csv")
        .select(
            file_name("_metadata.file_path"),
            F.lit(entity).alias("entity"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("line"),
            F.expr("_metadata.file_block_start = 0 AS in_first_split"),
        )
    )


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``schemas.LANDED_FILE`` rows into one row per CSV line, in the schema of ``stream_landed_files``."""
    indexed_lines = F.posexplode(F.split("file_text", r"\r?\n")).alias("place", "line")
    lines_df = files_df.filter("endswith(file_name, '.csv')").select(
        "file_name", "entity", "landed_at", indexed_lines
    )
    return lines_df.withColumn("in_first_split", F.col("place") == 0).drop("place")


def parse_json_arrays(files_df: DataFrame) -> DataFrame:
    """Parse the objects in files read with ``JSON_FILE_OPTIONS``. Skips files that are not exactly one valid array."""
    json_df = files_df.selectExpr(
        r"trim(LEADING '\uFEFF' FROM value) AS json",
        f"_metadata.file_path AS {SOURCE_FILE}",
    )
    return (
        json_df.filter(is_single_json_value("json", "["))
        .select(explode_objects("json"), SOURCE_FILE)
        .filter("texts IS NOT NULL")
    )


def _read_json_arrays(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    objects_df = parse_json_arrays(spark.read.text(path, **JSON_FILE_OPTIONS))
    inferred_schema = infer_schema(objects_df)
    for field in schema or []:
        inferred_type = (
            inferred_schema[field.name].dataType
            if field.name in inferred_schema.names
            else field.dataType
        )
        if inferred_type != field.dataType and (inferred_type, field.dataType) != (
            LONG,
            DOUBLE,
        ):
            log.warning(
                "%s is %s in the files at %s, not %s",
                field.name,
                inferred_type,
                path,
                field.dataType,
            )
    return objects_df.select(
        *member_columns(inferred_schema if schema is None else schema), SOURCE_FILE
    )
