"""Per-key lag and forward-fill operations that avoid sorting a hot key in a single task.

A window partitioned by key needs one shuffle, but processes each key on a single core regardless of its row count.
``apply_over_timelines`` therefore uses it only for non-hot keys. Hot keys use a ``BlockedTimeline``, which computes
the same result in parallel blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.times import time_bucket_start
from tillhouse.operators.skew import HotKeys

_HELPER_COLUMNS = ("_block", "_opens_block", "_lane")


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and sorted by ``order``, which must be unique within each key."""

    keys: Sequence[str]
    order: str | Column

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], where: str = "true"
    ) -> DataFrame:
        """Add a ``previous`` struct with the preceding row's ``columns``, or null for the first row of each key.

        The result is filtered by ``where``, which may reference ``previous``.
        """
        return df.withColumn(
            "previous", F.lag(F.struct(*columns)).over(self._window())
        ).filter(where)

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in ``column`` with the key's last non-null value, with unbounded lookback."""
        return _forward_fill(df, column, self._window())

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.order)


@dataclass(frozen=True)
class BlockedTimeline(Timeline):
    """A timeline split into blocks, such as hours or offset ranges. Each ``block`` must be contiguous in sort order.

    Windows are first evaluated within each block. A second pass partitions by ``_lane``, which groups the boundary
    (first and last) rows of all of a key's blocks together, while interior rows stay partitioned by block.
    """

    block: Column

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], where: str = "true"
    ) -> DataFrame:
        lagged_row = F.lag(F.struct(*columns))
        lagged_df = self._with_lanes(df).withColumn(
            "previous", lagged_row.over(self._window("_block"))
        )
        # Interior rows already have their previous row, so filter them before the second shuffle.
        filtered_df = lagged_df.filter(f"_lane IS NULL OR ({where})")
        previous = F.when(
            F.col("_opens_block"), lagged_row.over(self._window("_lane"))
        ).otherwise(F.col("previous"))
        return (
            filtered_df.withColumn("previous", previous)
            .filter(where)
            .drop(*_HELPER_COLUMNS)
        )

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        df = self._with_lanes(df)
        # Fill within each block, then across block boundaries, then within blocks again to propagate those values.
        for partition_column in ("_block", "_lane", "_block"):
            df = _forward_fill(df, column, self._window(partition_column))
        return df.drop(*_HELPER_COLUMNS)

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        is_first = F.isnull(F.lag("_block").over(self._window("_block")))
        is_last = F.isnull(F.lead("_block").over(self._window("_block")))
        lane = F.when(~is_first & ~is_last, F.col("_block"))
        return df.withColumn("_block", self.block).withColumns(
            {"_opens_block": is_first, "_lane": lane}
        )


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    backwards: bool = False,
) -> DataFrame:
    """Apply ``transform`` to rows ordered by ``time_column``. The transform must process each key independently.

    Non-hot keys are repartitioned once, and all per-key aggregations and windows in ``transform`` reuse that
    partitioning. Hot keys are not repartitioned, so partial aggregation can reduce them before the shuffle.
    """
    order = F.desc(time_column) if backwards else time_column
    hot_keys = HotKeys(df, keys)
    non_hot_df, hot_df = hot_keys.separate(df)
    result = transform(non_hot_df.repartition(*keys), Timeline(keys, order))
    return (
        result.unionByName(
            transform(hot_df, BlockedTimeline(keys, order, hourly_block(time_column)))
        )
        if hot_keys
        else result
    )


def hourly_block(time_column: str) -> Column:
    """Bucket event time into hourly blocks. At 8,760 blocks per year, this bounds the boundary rows per key."""
    return time_bucket_start(time_column, timedelta(hours=1))


def _forward_fill(df: DataFrame, column: str, window: WindowSpec) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(column, F.last(column, ignorenulls=True).over(running_window))
