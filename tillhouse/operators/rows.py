"""Deduplication and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Nulls sort lowest, and the other columns break ties.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*map(quoted, [*order_by, *other_cols]))).alias("_greatest")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, "_greatest.*")
        .select(*map(quoted, df.columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
