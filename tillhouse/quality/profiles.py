"""Column profiling and referential integrity checks for bronze tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted, sum_or_zero
from tillhouse.functions.lineage import INGESTED_AT, drop_lineage
from tillhouse.functions.parsing import PARSERS
from tillhouse.operators.rows import union_all, union_with_label


class _ProfiledColumn(NamedTuple):
    """A column to profile. Values are tagged with ``number``, a much cheaper grouping key than table and column name."""

    number: int
    table: str
    name: str


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts of null, distinct, most frequent and unparseable values for each column.

    Each column is scanned once. Values keep their data type and are pre-aggregated before the shuffle, and only
    distinct values are parsed.
    """
    columns: list[_ProfiledColumn] = []
    columns_by_type: dict[str, list[_ProfiledColumn]] = defaultdict(list)
    for table, df in tables.items():
        for name, sql_type in drop_lineage(df).dtypes:
            columns.append(_ProfiledColumn(len(columns), table, name))
            columns_by_type[sql_type].append(columns[-1])

    # Placeholder rows keep the columns of empty tables in the output without affecting the counts.
    placeholders = (
        next(iter(tables.values()))
        .sparkSession.range(len(columns), numPartitions=1)
        .toDF("number")
    )
    value_counts = union_all(
        [
            placeholders,
            *(_value_counts(tables, group) for group in columns_by_type.values()),
        ]
    )
    profile = value_counts.groupBy("number").agg(
        sum_or_zero("count").alias("row_count"),
        sum_or_zero("count - filled").alias("null_count"),
        F.expr("count_if(filled > 0) AS distinct_count"),
        F.expr("coalesce(max(filled), 0) AS top_value_count"),
        sum_or_zero("IF(unreadable, filled, 0)").alias("unreadable_count"),
    )
    return profile.select(
        F.get(F.lit([column.table for column in columns]), "number").alias(
            "table_name"
        ),
        F.get(F.lit([column.name for column in columns]), "number").alias(
            "column_name"
        ),
        *profile.drop("number").columns,
    )


def _value_counts(
    tables: Mapping[str, DataFrame], columns: Sequence[_ProfiledColumn]
) -> DataFrame:
    """Return one row per column and distinct value. All ``columns`` must have the same data type."""
    values = union_all(
        tables[table].selectExpr(f"{number} AS number", f"{quoted(name)} AS value")
        for number, table, name in columns
    )
    is_unparseable = F.lit(False)
    if ("value", "string") in values.dtypes:
        for column in columns:
            if parser := PARSERS.get(column.name):
                is_unparseable |= (F.col("number") == column.number) & F.isnull(
                    parser("value")
                )
    non_null_count = F.expr("IF(value IS NULL, 0, count) AS filled")
    return (
        values.groupBy("number", "value")
        .count()
        .select("number", "count", non_null_count, is_unparseable.alias("unreadable"))
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], master_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign keys missing from their master table. ``master_tables`` maps each key column to that table.

    References are aggregated first, so even a hot key reaches the join only once per table.
    """

    def count_references(df: DataFrame, key: str) -> DataFrame:
        grouped = df.filter(f"{key} IS NOT NULL").groupBy(
            F.col(key).alias("missing_id")
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.min(INGESTED_AT).alias("first_ingested_at"),
            F.max(INGESTED_AT).alias("last_ingested_at"),
        )

    def find_orphans(key: str) -> DataFrame:
        references = {
            name: count_references(df, key)
            for name, df in tables.items()
            if key in df.columns
        }
        master_keys = master_tables[key].select(key).distinct()
        return union_with_label("table_name", references).join(
            master_keys, F.col("missing_id") == F.col(key), "left_anti"
        )

    orphans = union_with_label(
        "column_name", {key: find_orphans(key) for key in master_tables}
    )
    return orphans.select("table_name", *orphans.drop("table_name").columns)
