"""Detection of hot keys that cause data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import build_map_column
from tillhouse.session import get_shuffle_partitions

# A key is hot if its row count exceeds this fraction of the average rows per task.
HOT_SHARE = 0.5
# Up to this many rows, the overhead of splitting a task outweighs the benefit.
MIN_TASK_ROWS = 20_000
# Enough hash buckets per task that each holds far less than a task's share of rows, unless it contains a hot key.
_BUCKETS_PER_TASK = 32


class HotKeys:
    """The keys of a DataFrame that would overload a shuffle task. Null is treated as a key.

    Rows are counted per hash bucket rather than per key. This takes one pass over the key columns, and the volume
    shuffled and collected depends on the number of shuffle partitions rather than the data size. The few regular
    keys that share a bucket with a hot key are also treated as hot, which does not affect results.

    An instance is falsy if no key is hot. ``min_rows`` overrides ``MIN_TASK_ROWS`` for rows that are costly to process.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
    ) -> None:
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        self._key_types = dict(rows.select(*keys).dtypes)
        self._slot_count = num_partitions * _BUCKETS_PER_TASK
        bucket_counts = dict(rows.groupBy(self._slot(keys)).count().collect())
        threshold = max(
            HOT_SHARE * sum(bucket_counts.values()) / num_partitions,
            min_rows or MIN_TASK_ROWS,
        )
        self._splits = {
            bucket: math.ceil(count / threshold)
            for bucket, count in bucket_counts.items()
            if count > threshold
        }

    def __bool__(self) -> bool:
        return bool(self._splits)

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into two DataFrames: regular keys and hot keys."""
        is_hot = self._slot(self._key_types).isin(list(self._splits))
        return rows.filter(~is_hot), rows.filter(is_hot)

    def splits(self, keys: Sequence[str]) -> Column:
        """Return the number of tasks to split each row's key across (its salt factor), or 1 if the key is not hot."""
        bucket = self._slot(keys)
        splits_by_bucket = build_map_column(
            {hot_bucket: F.lit(splits) for hot_bucket, splits in self._splits.items()},
            "map<bigint,int>",
        )
        return F.when(
            bucket.isin(list(self._splits)), splits_by_bucket[bucket]
        ).otherwise(1)

    def _slot(self, keys: Sequence[str]) -> Column:
        # Cast first: hashes are type-dependent, and another table may store the same ids as INT instead of BIGINT.
        cast_keys = (
            f"try_cast({key} AS {sql_type})"
            for key, sql_type in zip(keys, self._key_types.values())
        )
        return F.expr(f"pmod(xxhash64({', '.join(cast_keys)}), {self._slot_count})")
