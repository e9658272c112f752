"""Global ranks and cumulative sums, computed without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.lake.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], **amounts: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Add an exclusive prefix sum column for each named amount. Return the DataFrame and the grand totals.

    ``order_by`` must be unique. Rows are range-partitioned on it and materialized to fix the partition boundaries.
    One subtotal per partition is collected, and each partition's running sum is offset by the preceding subtotals.
    """
    partitioned = (
        df.withColumns(amounts)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    partitioned = materialize(partitioned)
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    subtotals = {row["_range"]: row.asDict() for row in sums.collect()}

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums, totals = {}, {}
    for name in amounts:
        per_partition = [
            subtotals.get(index, {}).get(name) or 0
            for index in range(max(subtotals, default=0) + 1)
        ]
        offsets = np.cumsum([0, *per_partition])
        prefix_sums[name] = F.get(F.lit(offsets), "_range") + F.coalesce(
            F.sum(name).over(window), F.lit(0)
        )
        totals[name] = offsets[-1].item()
    return partitioned.withColumns(prefix_sums).drop("_range"), totals
