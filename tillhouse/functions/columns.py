"""Helpers for DataFrames whose columns are only known at runtime."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> list[Column]:
    """Return column expressions that cast ``df`` to ``schema``. Missing columns and failed casts become null."""
    existing_cols = {
        name: F.col(quoted(name)) for name in df.columns if name in schema.names
    }
    return [
        existing_cols.get(field.name, F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without starting Python workers on the executors."""
    empty_df = spark.range(0)
    return empty_df.select(*conform_to_schema(empty_df, schema))


def all_not_null_sql(*column_names: str) -> str:
    """Return a SQL predicate that is true when all the given columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names)


def build_map_column(
    entries: Mapping[str | int, str | Column], sql_type: str
) -> Column:
    """Build a map column with literal keys. ``sql_type`` is required because it cannot be inferred for an empty map."""
    return F.create_map(
        *(arg for key, value in entries.items() for arg in (F.lit(key), value))
    ).cast(sql_type)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in mapping order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def row_hash(column_names: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the given columns. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    cols = [F.col(quoted(name)) for name in sorted(column_names)]
    return F.xxhash64(*cols, *map(F.isnull, cols))


def sum_or_zero(sql_expr: str) -> Column:
    """Sum a SQL expression, returning 0 when there are no non-null values."""
    return F.expr(f"coalesce(sum({sql_expr}), 0)")
