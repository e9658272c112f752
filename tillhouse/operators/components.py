"""Connected components by hooking and pointer jumping.

See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.lake.scratch import (
    limit_partitions,
    materialize_with_metrics,
    release,
    scratch_scope,
)
from tillhouse.operators.lookup import Lookup


def find_component_roots(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    In each iteration, a node's parent is the smallest of its lower-valued neighbours. Parent edges are redirected to
    the grandparent (pointer jumping), halving path lengths. Other edges move to their endpoints' parents (hooking),
    merging the trees. The edge count never grows, and the algorithm converges when every component is a star.
    """
    edges, metrics = materialize_with_metrics(
        _normalize_edges(input_edges, src, dst).distinct()
    )
    while metrics["rows"] and metrics.get("moved", True):
        with scratch_scope() as keep:
            relinked, metrics = materialize_with_metrics(
                _relink_edges(limit_partitions(edges, metrics["rows"])),
                moved=F.count_if("moved"),
            )
            release(edges)
            edges = keep(relinked)
    return edges.selectExpr("high AS node", "low AS root")


def _relink_edges(edges: DataFrame) -> DataFrame:
    parents = Lookup(edges.groupBy("high").agg(F.min("low").alias("parent")), ["high"])
    with_high_parent = parents.attach(edges).withColumnRenamed("parent", "high_parent")
    relinked = parents.attach(with_high_parent, on=["low"]).selectExpr(
        "IF(low = high_parent, high, high_parent) AS a",
        "coalesce(parent, low) AS b",
        "low <> high_parent OR parent IS NOT NULL AS moved",
    )
    return (
        _normalize_edges(relinked, "a", "b", "moved")
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _normalize_edges(
    edges: DataFrame, src: str, dst: str, *extra_cols: str
) -> DataFrame:
    return edges.filter(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low", *extra_cols
    )
