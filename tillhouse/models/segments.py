"""K-means customer segmentation on purchase frequency, lines per purchase day and online share."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import Period
from tillhouse.lake.scratch import materialize, materialize_with_metrics
from tillhouse.plans.sales import filter_to_period
from tillhouse.session import run_concurrently

_FEATURES = ("ln(purchase_days)", "ln(lines_per_day)", "online_share")


def segment_customers(
    purchases: DataFrame, period: Period, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each customer active in ``period`` to a segment, using standardized features.

    Zero-variance features are dropped. K-means can converge to a poor local optimum, so it runs with ``num_runs``
    seeds and the lowest-cost model is used. Training uses distinct feature vectors weighted by customer count. The
    features are ratios of small counts, so the number of vectors grows much more slowly than the number of customers.
    """
    customer_features = (
        filter_to_period(purchases.filter("customer_id IS NOT NULL"), period)
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(channel = 'online') AS orders"),
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.avg("lines").alias("lines_per_day"),
            F.expr("sum(orders) / sum(lines) AS online_share"),
        )
    )
    features = [F.expr(feature) for feature in _FEATURES]
    customers, moments = materialize_with_metrics(
        customer_features,
        means=F.array(*map(F.avg, features)),
        deviations=F.array(*map(F.stddev_pop, features)),
    )
    scaled = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(
            features, moments["means"], moments["deviations"]
        )
        if (stddev or 0) > 1e-12
    ]
    if not scaled:
        return customers.withColumn("segment", F.lit(0))
    vector = array_to_vector(F.array(*scaled))
    training_df = materialize(
        customers.groupBy(*customers.drop("customer_id").columns).count()
    )

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.005,
            weightCol="count",
            predictionCol="segment",
        )
        return k_means.fit(training_df.withColumn("features", vector))

    models = run_concurrently(
        purchases.sparkSession, [partial(fit, seed) for seed in range(num_runs)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(customers.withColumn("features", vector)).drop(
        "features"
    )
