"""Lineage columns that record the source and ingestion time of bronze rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGESTED_AT = "_ingested_at"
SOURCE = "_source"
SOURCE_FILE = "_source_file"
LINEAGE_COLUMNS = (INGESTED_AT, SOURCE, SOURCE_FILE)


def with_source_lineage(
    df: DataFrame, source: str, now: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and the name of the source collection or topic."""
    return with_load_time(df, now).withColumn(SOURCE, F.lit(source))


def with_load_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add only the ingestion timestamp, for rows that already have a source file column."""
    return df.withColumn(
        INGESTED_AT, F.current_timestamp() if now is None else F.lit(now)
    )


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop any lineage columns that are present."""
    return df.drop(*LINEAGE_COLUMNS)


def file_name(uri_column: str = SOURCE_FILE) -> Column:
    """Extract the URL-decoded file name from a URI. Plus signs are preserved rather than decoded as spaces."""
    return F.expr(
        f"url_decode(replace(substring_index({uri_column}, '/', -1), '+', '%2B'))"
    ).alias("file_name")
