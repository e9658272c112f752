"""Exact frequent itemset mining. The input must have one row per distinct ``basket`` and ``item``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.lake.scratch import materialize_with_metrics
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.rows import union_all
from tillhouse.session import get_shuffle_partitions

# Baskets with more items than this are split across tasks.
TILE_ITEMS = 256
# Each basket held out of candidate generation uses one bit of a BIGINT bitmask.
_MAX_HELD_OUT = 63


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted ``itemset`` found in at least ``min_baskets`` baskets, with its support count in ``baskets``.

    Itemsets grow by one item per iteration, as in Agarwal, Aggarwal and Prasad's tree projection (2001). Each
    projected row holds a frequent itemset, a ``tail`` of candidate extension items, and the number of baskets that
    share both. Tails contain only frequent items, so their length is bounded by the support threshold rather than
    basket size, which avoids enumerating the subsets of a very large basket.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = Lookup(item_counts.filter(f"baskets >= {min_baskets}"), ["item"])
    results = [frequent_items.table.select(F.array("item").alias("itemset"), "baskets")]

    pruned = frequent_items.attach(basket_items, "left_semi")
    tails = pruned.groupBy("basket").agg(
        F.expr("sort_array(collect_list(item)) AS tail")
    )
    projected = tails.selectExpr(
        "slice(tail, 1, 0) AS itemset", "tail", "1L AS baskets"
    )
    while True:
        merged = (
            projected.filter("size(tail) > 1")
            .groupBy("itemset", "tail")
            .agg(F.sum("baskets").alias("baskets"))
        )
        projected, metrics = materialize_with_metrics(merged)
        if metrics["rows"] == 0:
            return union_all(results)
        extended = projected.selectExpr(
            "*", "posexplode(tail) AS (position, item)"
        ).selectExpr(
            "array_append(itemset, item) AS itemset",
            "slice(tail, position + 2, size(tail)) AS tail",
            "baskets",
        )
        extensions = Lookup(_frequent_extensions(extended, min_baskets), ["itemset"])
        exploded = extensions.table.select("itemset", F.inline("extensions"))
        results.append(
            exploded.selectExpr("array_append(itemset, item) AS itemset", "baskets")
        )
        projected = extensions.attach(extended, "inner").withColumn(
            "tail", F.array_intersect("tail", "extensions.item")
        )


def _frequent_extensions(projected: DataFrame, min_baskets: int) -> DataFrame:
    return (
        projected.select("itemset", "baskets", F.explode("tail").alias("item"))
        .groupBy("itemset", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(f"baskets >= {min_baskets}")
        .groupBy("itemset")
        .agg(F.collect_list(F.struct("item", "baskets")).alias("extensions"))
    )


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each pair ``item_a < item_b`` in at least ``min_baskets`` baskets, with pair and item support counts.

    Intended for support thresholds too low to bound basket size. Three optimizations limit the cost of large
    baskets while keeping the result exact:

    * Infrequent items are pruned first, since they cannot be part of a frequent pair.
    * A frequent pair must also occur outside the ``min_baskets - 1`` largest baskets. Those are held out of candidate
      generation and only add to the counts of pairs generated from other baskets.
    * The remaining large baskets are split into tiles that are processed by separate tasks.
    """
    large_baskets = Lookup(
        basket_items.groupBy("basket").count().filter(f"count > {TILE_ITEMS}"),
        ["basket"],
    )
    held_out_count = min(min_baskets - 1, large_baskets.row_count, _MAX_HELD_OUT)
    held_out_baskets = large_baskets.table.orderBy(F.desc("count"), "basket").take(
        held_out_count
    )
    bitmasks = (
        F.when(F.col("basket") == row["basket"], 1 << index)
        for index, row in enumerate(held_out_baskets)
    )
    flagged = basket_items.withColumn(
        "held_out", F.coalesce(*bitmasks, F.lit(0)).cast("long")
    )

    per_item = flagged.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bit_or("held_out").alias("held_out")
    )
    frequent_items = Lookup(per_item.filter(f"baskets >= {min_baskets}"), ["item"])
    candidate_items = frequent_items.attach(flagged.filter("held_out = 0"), "left_semi")
    candidate_pairs = _small_basket_pairs(
        large_baskets.attach(candidate_items, "left_anti")
    )
    if large_baskets.row_count > held_out_count:
        candidate_pairs = candidate_pairs.unionByName(
            _large_basket_pairs(large_baskets.attach(candidate_items, "inner"))
        )

    pairs = (
        candidate_pairs.groupBy("item_a", "item_b")
        .count()
        .filter(f"count >= {min_baskets - held_out_count}")
    )
    for side in "ab":
        renames = {"baskets": f"baskets_{side}", "held_out": f"held_out_{side}"}
        pairs = frequent_items.attach(pairs, on=[f"item_{side}"]).withColumnsRenamed(
            renames
        )
    support_sql = "count + bit_count(held_out_a & held_out_b) AS pair_baskets"
    pair_counts = pairs.selectExpr(
        "item_a", "item_b", support_sql, "baskets_a", "baskets_b"
    )
    return pair_counts.filter(f"pair_baskets >= {min_baskets}")


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets known to have at most ``TILE_ITEMS`` items."""
    return (
        basket_items.groupBy("basket")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (position, item_a)")
        .selectExpr(
            "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
        )
    )


def _large_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs with a self-join salted by tile. Expects the basket size in the ``count`` column."""
    tiled = basket_items.selectExpr(
        "basket", "item", f"ceil(count / {TILE_ITEMS}) AS tiles"
    )
    replicated = tiled.selectExpr(
        "basket", "item AS item_a", "explode(sequence(0, tiles - 1)) AS tile"
    )
    salted = tiled.selectExpr(
        "basket", "item AS item_b", "pmod(xxhash64(item), tiles) AS tile"
    )
    # The input is small but the output is large, so repartition explicitly to prevent size-based coalescing.
    repartitioned = replicated.repartition(
        get_shuffle_partitions(basket_items.sparkSession), "basket", "tile"
    )
    return (
        repartitioned.join(salted.hint("merge"), ["basket", "tile"])
        .filter("item_a < item_b")
        .select("item_a", "item_b")
    )
