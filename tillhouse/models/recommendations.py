"""Top-N recommendations of products that a customer has not yet purchased.

The catalog has no categories, so products bought by similar customers are clustered into *aisles*. A product's
score is its buyer count, boosted by the customer's affinity for its aisle. There is no product-product or
customer-product cross join, so the cost scales linearly with the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import Period
from tillhouse.lake.scratch import materialize, materialize_with_metrics
from tillhouse.operators.lookup import Lookup, lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.operators.running_totals import with_prefix_sums
from tillhouse.plans.sales import filter_to_period

# Smoothing pseudo-counts per customer: lines distributed by overall aisle popularity, plus a fixed amount per aisle.
# They prevent a single purchase in a very small aisle from inflating the customer's affinity for it.
_PRIOR_LINES = 20
_PRIOR_LINES_PER_AISLE = 0.3

# Each product is ranked in two candidate lists: its aisle and the whole catalog ('range').
_EXPLODE_CANDIDATE_LISTS = "explode(array(CAST(label AS STRING), 'range')) AS list"
# Candidates are generated in blocks of this size, so a customer who bought much of a list is split across tasks.
_BLOCK_SIZE = 1000


def recommend(purchases: DataFrame, period: Period, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring unpurchased products for each customer with a purchase in ``period``."""
    history = filter_to_period(
        purchases.filter("customer_id IS NOT NULL AND product_id IS NOT NULL"), period
    )
    pairs = history.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("lines")
    )
    interactions, metrics = materialize_with_metrics(
        pairs.withColumn("weight", F.log1p("lines")), weight=F.sum("weight")
    )
    aisles = _learn_aisles(interactions, metrics["weight"] or 1)
    unpurchased = (
        union_all(
            [
                _score_candidates(interactions, metrics["rows"], aisles, top_n),
                interactions.drop("weight"),
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("lines").alias("owned"))
        .filter("owned = 0")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    ranked = unpurchased.withColumn("product_rank", F.row_number().over(rank_window))
    return ranked.filter(f"product_rank <= {top_n}").select(
        "customer_id", "product_rank", "product_id", "score"
    )


def _score_candidates(
    interactions: DataFrame, pair_count: int, aisles: Lookup, top_n: int
) -> DataFrame:
    """Score the candidates for each customer's ``top_n`` recommendations. May include already purchased products.

    Scores within a list follow popularity, so only its first ``top_n`` unpurchased products can qualify. These also
    give a lower bound on the score, below which candidates are pruned. Neither pruning step changes the result.
    """
    list_entries = aisles.table.selectExpr(
        _EXPLODE_CANDIDATE_LISTS, "product_id", "partners AS buyers"
    )
    ranked, _ = with_prefix_sums(
        list_entries, ["list", F.desc("buyers"), "product_id"], position=F.lit(1)
    )
    positions = Lookup(ranked, ["position"])
    affinities = materialize(
        _customer_affinities(
            aisles.attach(interactions), positions.table, pair_count, top_n
        )
    )

    cutoff_products = positions.attach(
        affinities.filter("deepest <= bottom"), on=["deepest"]
    )
    min_scores = cutoff_products.groupBy("customer_id").agg(
        F.expr("max(buyers * boost) AS floor")
    )
    candidates = (
        lookup_join(affinities, min_scores, ["customer_id"])
        .withColumn("deepest", F.least("deepest", "bottom"))
        .withColumn("top", F.expr(f"explode(sequence(top, deepest, {_BLOCK_SIZE}))"))
        .hint("rebalance", "customer_id", "top")
        .withColumn(
            "position",
            F.expr(f"explode(sequence(top, least(top + {_BLOCK_SIZE - 1}, deepest)))"),
        )
    )
    scored = positions.attach(
        candidates, "inner", where="buyers * boost >= coalesce(floor, 0)"
    )
    return scored.selectExpr("customer_id", "product_id", "buyers * boost AS score")


def _customer_affinities(
    interactions: DataFrame, positions: DataFrame, pair_count: int, top_n: int
) -> DataFrame:
    """Return one row per customer and candidate list they purchased from.

    Each row has the score multiplier (``boost``), the list's first and last positions (``top``, ``bottom``), and the
    last position that must be scanned to guarantee ``top_n`` unpurchased products (``deepest``).
    """
    list_stats = positions.groupBy("list").agg(
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
        F.sum("buyers").alias("list_buyers"),
    )
    customer_stats = (
        interactions.selectExpr("customer_id", _EXPLODE_CANDIDATE_LISTS, "lines")
        .groupBy("customer_id", "list")
        .agg(F.count("*").alias("owned"), F.sum("lines").alias("lines"))
    )
    prior_lines_sql = (
        f"{_PRIOR_LINES} * list_buyers / {pair_count} + {_PRIOR_LINES_PER_AISLE}"
    )
    return lookup_join(customer_stats, list_stats, ["list"]).selectExpr(
        "customer_id",
        f"IF(list = 'range', 1, 1 + lines / ({prior_lines_sql})) AS boost",
        "top",
        "bottom",
        f"top + owned + {top_n - 1} AS deepest",
    )


def _learn_aisles(
    interactions: DataFrame, total_weight: float, iterations: int = 2
) -> Lookup:
    """Cluster products into aisles using modularity-based label propagation (Barber and Clark, 2009).

    Each product starts with its own label. Customers and products then alternate in adopting the label that is
    most over-represented among their neighbours in the bipartite purchase graph.
    """

    def compute_degrees(node_col: str) -> Lookup:
        return Lookup(
            interactions.groupBy(node_col).agg(
                F.sum("weight").alias("size"), F.count("*").alias("partners")
            ),
            [node_col],
        )

    degrees = {
        node_col: compute_degrees(node_col)
        for node_col in ("customer_id", "product_id")
    }
    labelled = interactions.withColumn("label", F.col("product_id"))
    for node_col in [*degrees] * iterations:
        shares = labelled.groupBy("label").agg(
            (F.sum("weight") / total_weight).alias("share")
        )
        votes = labelled.groupBy(node_col, "label").agg(F.sum("weight").alias("weight"))
        candidates = degrees[node_col].attach(lookup_join(votes, shares, ["label"]))
        best_label = F.expr(
            "max_by(label, struct(round(weight - size * share, 9), label)) AS label"
        )
        labels = Lookup(
            candidates.groupBy(node_col, "partners").agg(best_label), [node_col]
        )
        labelled = labels.attach(interactions).drop("partners")
    return labels
