"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving.

Row ``r`` of a source with ``n`` shuffled rows gets the fractional rank ``(r + phase) / n``. Sorting by this rank
spaces every source evenly, so any contiguous range, and thus any shard, contains each source in proportion. The
phase is randomized per source because a fixed phase would cluster all the small sources in the middle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.lake.scratch import materialize
from tillhouse.llm.frames import PassthroughFrame, draw, level_of
from tillhouse.operators.lookup import Lookup, lookup_join
from tillhouse.session import get_shuffle_partitions

# Enough buckets per task for hash partitioning to distribute rows evenly.
_BUCKETS_PER_TASK = 16
# Copies of a duplicate row are distributed across tasks in chunks of this size.
_COPIES_PER_CHUNK = 1_000


def with_shards(
    docs: DataFrame,
    num_shards: int,
    stratum_col: str = "source",
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index in it. Shard sizes differ by at most one.

    Every row is assigned exactly once, regardless of partitioning. Duplicate rows are shuffled independently. Rows
    with a null stratum form one stratum; other nulls and text lengths are not considered. Some shards are empty if
    there are fewer rows than shards. Empty input gives empty output, and existing output columns are overwritten.

    Args:
        docs: The corpus. It is scanned several times, so it must be deterministic.
        num_shards: Number of shards to create.
        stratum_col: Column whose distribution every shard should preserve.
        key_cols: Columns that determine a row's position in the shuffled order.
        seed: Random seed for the row order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough = PassthroughFrame(
        docs, stratum=level_of(stratum_col), shuffled=draw(f"shuffle {seed}", *key_cols)
    )
    # Break ties by content hash so that the order is stable across task retries.
    df = passthrough.rows.withColumn(
        "content", F.xxhash64(F.struct(*passthrough.columns).cast("string"))
    )

    df = _rank_within_groups(
        _salt_duplicates(df, seed), ["stratum"], "shuffled", ties=["content"]
    )
    fractional_rank = (F.col("rank") + draw(f"phase {seed}", "stratum")) / F.col(
        "total"
    )
    df = _rank_within_groups(
        df.select(*passthrough.columns, "stratum", fractional_rank.alias("fraction")),
        [],
        "fraction",
        ["stratum"],
    )

    df = df.withColumn("shard", F.expr(f"rank * {num_shards} DIV total"))
    slot = F.expr(f"rank - (shard * total + {num_shards - 1}) DIV {num_shards}")
    return passthrough.restore(df, shard=F.col("shard").cast("int"), slot=slot)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _salt_duplicates(df: DataFrame, seed: int) -> DataFrame:
    """Salt duplicate sort keys, whose rows would otherwise be sorted by a single task and end up adjacent.

    Identical rows are counted with map-side aggregation and then exploded, which numbers the copies without shuffling
    them all to one partition.
    """
    duplicate_keys = Lookup(
        df.groupBy("shuffled").count().filter("count > 1").drop("count"), ["shuffled"]
    )
    if not duplicate_keys.row_count:
        return df
    duplicate_counts = materialize(
        duplicate_keys.attach(df, "left_semi").groupBy(df.columns).count()
    )
    chunks = duplicate_counts.selectExpr(
        "*", f"explode(sequence(1, count, {_COPIES_PER_CHUNK})) AS lot"
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), "content", "lot"
    )
    copies = chunks.selectExpr(
        "*",
        f"explode(sequence(lot, least(lot + {_COPIES_PER_CHUNK - 1}, count))) AS copy",
    )
    salted_df = copies.withColumn(
        "shuffled", draw(f"copy {seed}", "content", "copy")
    ).select(df.columns)
    return duplicate_keys.attach(df, "left_anti").union(salted_df)


def _rank_within_groups(
    df: DataFrame, group_cols: list[str], order_col: str, ties: list[str]
) -> DataFrame:
    """Add a zero-based ``rank`` by ``order_col`` within each group, and the group's row count as ``total``.

    Values of ``order_col`` are uniform over [0, 1), so equal-width buckets split even the largest group evenly. Each
    bucket is sorted independently, and its ranks are offset by the row count of the preceding buckets.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("cell", F.floor(F.col(order_col) * num_buckets))
    bucket_keys = [*group_cols, "cell"]
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("count").over(group_window.orderBy("cell")) - F.col("count")
    total = F.sum("count").over(group_window)
    offsets = (
        df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("before"), total.alias("total"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(order_col, *ties)
    )
    return (
        lookup_join(df, offsets, bucket_keys)
        .withColumn("rank", F.col("before") + rank_in_bucket - 1)
        .drop("cell", "before")
    )
