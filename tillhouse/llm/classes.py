"""Cluster near-duplicates from candidate buckets without enumerating all pairs within a bucket.

A cluster is a connected component of the similarity graph, where an edge joins two distinct texts that share a bucket
and whose exact Jaccard similarity meets the threshold. Each pass compares a few pivots per bucket with the members of
other clusters, then removes those pivots from the bucket. A bucket is finished once all its members are in one cluster,
so a huge group of near-duplicates costs a few comparisons per text, yet no edge that could merge two clusters is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.lake.scratch import (
    limit_partitions,
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)
from tillhouse.llm.frames import PassthroughFrame, text_digest, with_group_aggregates
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.lookup import Lookup, lookup_join

# Each pass is (pivots per bucket, whether to pick them from the largest cluster). Early passes use the largest cluster,
# the cheapest way to absorb unmerged texts. Later passes use the smaller ones, to avoid iterating over the largest.
OPENING_PASSES = ((1, True), (16, True))
CLOSING_PASS = (512, False)

_ENTRY_COLUMNS = ("node", "size", "reach")


@dataclass(frozen=True)
class DuplicateClusters:
    """Cluster assignments for every text with an exact or near duplicate, keyed by text digest."""

    _by_digest: Lookup

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` (the cluster's minimum id), ``class_size`` (its row count) and ``duplicate``.

        A row is a duplicate unless its id and text match the cluster's representative. Null ids sort last, and
        existing columns with the same names as the output columns are replaced.
        """
        passthrough, joined = self._attached(docs)
        cluster_id = F.coalesce("class_id", "id")
        cluster_size = F.coalesce("class_size", F.lit(1))
        return passthrough.restore(
            joined,
            class_id=cluster_id,
            class_size=cluster_size,
            duplicate=~F.col("represents"),
        )

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per cluster, with its columns unchanged, even if that row is duplicated."""
        passthrough, joined = self._attached(docs)
        representative_rows = joined.filter(
            "class_size IS NOT NULL AND represents"
        ).dropDuplicates(["digest"])
        return passthrough.restore(
            joined.filter("class_size IS NULL").unionByName(representative_rows)
        )

    def _attached(self, docs: DataFrame) -> tuple[PassthroughFrame, DataFrame]:
        passthrough = PassthroughFrame(docs, digest=text_digest(), id=F.col("doc_id"))
        is_representative = F.expr("class_size IS NULL OR (leads AND id <=> class_id)")
        return passthrough, self._by_digest.attach(passthrough.rows).withColumn(
            "represents", is_representative
        )


def deduplicate_texts(docs: DataFrame, sketch: Column) -> DataFrame:
    """Materialize one row per distinct text: ``digest``, ``least_id``, ``copies``, ``sketch`` and a ``node`` id."""
    sketches = docs.select(
        text_digest().alias("digest"), "doc_id", sketch.alias("sketch")
    )
    aggregates = (
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    return materialize(
        sketches.groupBy("digest")
        .agg(*aggregates)
        .withColumn("node", F.monotonically_increasing_id())
    )


def filter_candidate_buckets(entries: DataFrame, threshold: float) -> DataFrame:
    """Keep the entries that could have a match within their bucket, and add the bucket's row count as ``fill``.

    An entry has a ``bucket``, a ``node``, the ``size`` of its set, and ``reach``: an upper bound on its overlap with
    any text for which this is the first shared bucket.
    """
    entries = with_group_aggregates(
        entries, ["bucket"], fill=F.count("*"), least_size=F.min("size")
    )
    return entries.filter(
        f"fill > 1 AND {_meets_threshold_sql('reach', 'size + least_size', threshold)}"
    ).drop("least_size")


def build_prefix_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """Build prefix-filter entries so that any two similar sets of ``elements`` share a bucket, and few others do.

    Sets are partitioned by size, so a set can only match in its own partition and the next. In both it is indexed by
    its rarest elements, just enough of them that the rest alone could not meet the threshold (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008). Common elements outside that prefix generate no candidates.
    """
    postings = materialize(
        sets.selectExpr(
            "node", "size(elements) AS size", "explode(elements) AS element"
        )
    )
    shared = with_group_aggregates(
        postings, ["element"], frequency=F.count("*")
    ).filter("frequency > 1")
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("frequency"), "element")
    )
    prefixes = shared.withColumn("reach", suffix_length).filter(
        f"reach >= {threshold} * size"
    )
    size_partition = F.floor(F.log("size") / (1e-6 - math.log(threshold)))
    buckets = F.array(
        F.xxhash64("element", size_partition), F.xxhash64("element", size_partition + 1)
    )
    entries = materialize(
        prefixes.select(F.explode(buckets).alias("bucket"), *_ENTRY_COLUMNS)
    )
    release(postings)
    return filter_candidate_buckets(entries, threshold)


def find_cluster_roots(entries: DataFrame, sets: Lookup, threshold: float) -> DataFrame:
    """Return ``node`` and ``root``, the minimum node id in its cluster, for every non-root node.

    Args:
        entries: The output of ``filter_candidate_buckets``.
        sets: The distinct ``elements`` of each ``node`` in ``entries``.
        threshold: The minimum Jaccard similarity for an edge.
    """
    entries, metrics = materialize_with_metrics(
        entries.select("bucket", *_ENTRY_COLUMNS)
    )
    row_count = metrics["rows"]
    roots = materialize(entries.selectExpr("node", "node AS root").limit(0))
    members = entries.selectExpr("*", "node AS root", "1L AS class_texts")
    for pivot_count, largest_first in chain(OPENING_PASSES, repeat(CLOSING_PASS)):
        if not row_count:
            break
        with scratch_scope() as retain:
            pivots = Lookup(
                _select_pivots(
                    limit_partitions(members, row_count), pivot_count, largest_first
                ),
                ["bucket"],
            )
            edges, edge_metrics = materialize_with_metrics(
                _find_similar_pairs(members, pivots, sets, threshold)
            )
            if edge_metrics["rows"]:
                edges = limit_partitions(
                    edges.union(roots), edge_metrics["rows"] + roots.count()
                )
                previous_roots, roots = roots, retain(
                    materialize(find_component_roots(edges, "node", "root"))
                )
                release(previous_roots)
            non_pivots = pivots.attach(
                limit_partitions(members, row_count),
                "left_anti",
                where="node = pivot_node",
            )
            members, metrics = materialize_with_metrics(
                _filter_multi_cluster_buckets(non_pivots, roots, row_count)
            )
            release(entries)
            entries, row_count = retain(members), metrics["rows"]
    return roots


def build_cluster_lookup(texts: DataFrame, roots: DataFrame) -> Lookup:
    """Build the ``DuplicateClusters`` lookup from ``deduplicate_texts`` output, labeling clusters by minimum id."""
    members = lookup_join(texts.drop("sketch"), roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    representative = F.min(
        F.struct(F.isnull("least_id").alias("unnamed"), "least_id", "digest")
    )
    clusters = members.groupBy("root").agg(
        F.sum("copies").alias("class_size"), representative.alias("leader")
    )
    clusters = clusters.selectExpr(
        "root",
        "class_size",
        "leader.least_id AS class_id",
        "leader.digest AS leading_text",
    )
    members = lookup_join(members, clusters.filter("class_size > 1"), ["root"], "inner")
    return Lookup(
        members.selectExpr(
            "digest", "class_id", "class_size", "digest = leading_text AS leads"
        ),
        ["digest"],
    )


def _select_pivots(
    members: DataFrame, pivot_count: int, largest_first: bool
) -> DataFrame:
    """Select each bucket's pivots, preferring a cluster's most central texts: those with the fewest rarer elements."""
    by_cluster_size = F.desc("class_texts") if largest_first else F.asc("class_texts")
    sort_keys = (
        by_cluster_size,
        F.col("size") - F.col("reach"),
        F.xxhash64("node"),
        "node",
    )
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(*sort_keys))
    pivots = members.withColumn("turn", rank).filter(f"turn <= {pivot_count}")
    return pivots.selectExpr(
        "bucket", *(f"{name} AS pivot_{name}" for name in (*_ENTRY_COLUMNS, "root"))
    )


def _find_similar_pairs(
    members: DataFrame, pivots: Lookup, sets: Lookup, threshold: float
) -> DataFrame:
    """Return edges between pivots and members of other clusters, pruning by size before comparing the sets."""
    is_candidate = "root <> pivot_root AND " + _meets_threshold_sql(
        "least(reach, pivot_reach)", "size + pivot_size", threshold
    )
    pairs = pivots.attach(members, "inner", where=is_candidate)
    pairs = pairs.selectExpr(
        "greatest(node, pivot_node) AS node", "least(node, pivot_node) AS root"
    ).distinct()
    pairs_with_sets = sets.attach(
        sets.attach(materialize(pairs)).withColumnRenamed("elements", "own"),
        on=["root"],
    )
    is_similar = _meets_threshold_sql(
        "size(array_intersect(own, elements))", "size(own) + size(elements)", threshold
    )
    return pairs_with_sets.filter(is_similar).select("node", "root")


def _meets_threshold_sql(overlap: str, size_sum: str, threshold: float) -> str:
    """Return a SQL predicate for whether an overlap meets the Jaccard threshold. Decimal math keeps ties exact."""
    return f"{overlap} * (1 + {threshold}) >= {threshold} * ({size_sum})"


def _filter_multi_cluster_buckets(
    members: DataFrame, roots: DataFrame, max_rows: int
) -> DataFrame:
    """Update the members' cluster assignments and keep the buckets that still span more than one cluster."""
    members = lookup_join(members.select("bucket", *_ENTRY_COLUMNS), roots, ["node"])
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("class_texts"))
    members = lookup_join(
        members.withColumn("root", F.coalesce("root", "node")), sizes, ["root"]
    ).fillna({"class_texts": 1})
    members = with_group_aggregates(
        members, ["bucket"], max_rows, lowest=F.min("root"), highest=F.max("root")
    )
    return members.filter("lowest < highest").drop("lowest", "highest")
