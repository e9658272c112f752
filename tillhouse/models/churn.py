"""Churn prediction: the probability that a customer makes no purchase within the forecast horizon."""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import Period
from tillhouse.lake.scratch import materialize_with_metrics
from tillhouse.plans.sales import filter_to_period

# Number of intervals in the horizon. The history is split into intervals of the same length.
_NUM_INTERVALS = 4
# Visits per day while the customer was active. The added days smooth the rate so one visit does not imply daily visits.
_PURCHASE_RATE = "size(ages) / (array_max(ages) - ages[0] + 60)"
# Recency, purchase frequency, and the expected number of visits missed since the last purchase.
# None of them grows with the length of the history, which is shorter in training than in scoring.
_FEATURES = (
    "sqrt({away})",
    f"ln({_PURCHASE_RATE})",
    f"({{away}}) * {_PURCHASE_RATE}",
    f"log1p(({{away}}) * {_PURCHASE_RATE})",
)


def churn_scores(
    purchases: DataFrame, period: Period, horizon_days: int = 92
) -> DataFrame:
    """Score each customer who bought in ``period`` by the probability of no purchase in the next ``horizon_days``.

    This is a discrete-time survival model. A logistic regression trained on every historical interval predicts the
    probability that a customer is inactive for one interval, and churn is inactivity in all intervals of the horizon.
    Each historical interval has its own intercept, and predictions use the median. This uses every visit while keeping
    an outlier, such as a promotion that brought in every customer, from biasing churn estimates toward zero.

    If the history contains only one label class, no model is fitted and all customers get the smoothed churn rate.
    """
    interval_days = math.ceil(horizon_days / _NUM_INTERVALS)
    num_history_intervals = max(period.days // interval_days, 1)
    purchase_ages = F.sort_array(
        F.collect_set(F.datediff(F.lit(period.last), "transaction_date"))
    ).alias("ages")
    customers, metrics = materialize_with_metrics(
        filter_to_period(purchases.filter("customer_id IS NOT NULL"), period)
        .groupBy("customer_id")
        .agg(purchase_ages),
        labelled=F.expr(f"count_if(array_max(ages) >= {horizon_days})"),
        churned=F.expr(f"count_if(ages[0] >= {horizon_days})"),
    )
    training_df = customers.withColumn(
        "start",
        F.explode(
            F.lit([interval_days * (n + 1) for n in range(num_history_intervals)])
        ),
    ).selectExpr(
        "start",
        "filter(ages, age -> age >= start) AS ages",
        f"INT(NOT exists(ages, age -> age < start AND age >= start - {interval_days})) AS label",
    )
    training_df = training_df.filter("size(ages) > 0")

    if training_df.select("label").distinct().count() == 2:
        predict_inactivity = _fit(training_df)
        probability = math.prod(
            predict_inactivity(f"ages[0] + {n * interval_days}")
            for n in range(_NUM_INTERVALS)
        )
    else:
        probability = F.lit((metrics["churned"] + 1) / (metrics["labelled"] + 2))
    activity_cols = F.expr("ages[0] AS recency_days"), F.size("ages").cast(
        "long"
    ).alias("purchase_days")
    return customers.select(
        "customer_id", *activity_cols, probability.alias("churn_probability")
    )


def _fit(training_df: DataFrame) -> Callable[[str], Column]:
    """Fit the regression. Return a function from SQL for days inactive to a codegen-friendly probability column."""
    interval_starts = sorted(
        row["start"] for row in training_df.select("start").distinct().collect()
    )
    feature_exprs = [
        *(feature.format(away="ages[0] - start") for feature in _FEATURES),
        *(f"start = {n}" for n in interval_starts),
    ]
    features = array_to_vector(
        F.array(*(F.expr(sql).cast("double") for sql in feature_exprs))
    ).alias("features")
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
        training_df.select("label", features)
    )
    weights = model.coefficients.toArray().tolist()
    intercept = model.intercept + statistics.median(weights[len(_FEATURES) :])

    def predict_inactivity(recency_sql: str) -> Column:
        terms = (
            weight * F.expr(feature.format(away=recency_sql))
            for weight, feature in zip(weights, _FEATURES)
        )
        return 1 / (1 + F.exp(-intercept - sum(terms)))

    return predict_inactivity
