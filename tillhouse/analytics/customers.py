"""Customer analytics: RFM scores, cohort retention and loyalty tier reports.

Purchases are pre-aggregated by customer and day or month to limit skew: a hot key then has no more rows than
any other frequent customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.times import (
    Period,
    trunc_to_month,
    calendar_months_between,
    seconds_between,
    utc_day,
)
from tillhouse.lake.scratch import materialize_with_metrics
from tillhouse.operators.as_of import join_as_of_day
from tillhouse.operators.history import END_AT, START_AT, build_scd2
from tillhouse.operators.running_totals import with_prefix_sums
from tillhouse.plans.histories import TIE_BREAK
from tillhouse.plans.sales import REVENUE, filter_to_period

# The SQL expression used to rank customers for each score. Higher is better.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}
_MAX_SCORE = 5


def sales_by_member_card(
    purchases: DataFrame, customer_snapshots: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by each customer's loyalty tier as of the sale date."""
    daily_sales = purchases.groupBy("customer_id", "transaction_date").agg(
        F.count("*").alias("line_count"), F.expr(f"sum({REVENUE}) AS revenue")
    )
    match_sql = "CASE WHEN customer_id IS NULL THEN 'anonymous' WHEN valid_from IS NULL THEN 'unknown' ELSE 'known' END"
    group_keys = ("sales_month", "customer_match", "member_card")
    total_lines = F.sum("line_count").alias("line_count")
    total_revenue = F.sum("revenue").alias("revenue")
    return (
        join_as_of_day(
            daily_sales,
            "transaction_date",
            customer_snapshots,
            "customer_id",
            "member_card",
        )
        .withColumns(
            {
                "sales_month": trunc_to_month("transaction_date"),
                "customer_match": F.expr(match_sql),
            }
        )
        .groupBy(*group_keys, "customer_id")
        .agg(total_lines, total_revenue)
        .groupBy(*group_keys)
        .agg(total_lines, F.count("customer_id").alias("customers"), total_revenue)
    )


def member_card_transitions(customer_snapshots: DataFrame) -> DataFrame:
    """Count loyalty tier transitions per month, with the mean observed number of days in the previous tier."""
    snapshots = customer_snapshots.select(
        "customer_id", "snapshot_at", "_id", "member_card"
    )
    tier_history = build_scd2(
        snapshots, ["customer_id"], "snapshot_at", TIE_BREAK, tracked=["member_card"]
    )
    return (
        tier_history.withColumn(
            "to_card",
            F.lead("member_card").over(
                Window.partitionBy("customer_id").orderBy(START_AT)
            ),
        )
        .filter(f"{END_AT} IS NOT NULL")
        .groupBy(
            trunc_to_month(utc_day(END_AT)).alias("change_month"),
            F.col("member_card").alias("from_card"),
            "to_card",
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(seconds_between(START_AT, END_AT) / 86_400).alias("mean_days_held"),
        )
    )


def compute_rfm_scores(purchases: DataFrame, period: Period) -> DataFrame:
    """Score a period's customers from 1 to 5 on recency, frequency and monetary value by exact percentile rank."""
    rfm_metrics = (
        _filter_identified_purchases(purchases, period)
        .groupBy("customer_id", "transaction_date")
        .agg(F.expr(f"sum({REVENUE}) AS revenue"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(period.last), F.max("transaction_date")).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            F.round(sum_or_zero("revenue"), 4).alias("monetary"),
        )
    )
    customers, stats = materialize_with_metrics(rfm_metrics)
    thresholds = _compute_score_thresholds(customers, stats["rows"]).collect()

    def build_score_column(name: str) -> Column:
        metric = F.expr(_RFM_METRICS[name])
        eligible_scores = (
            F.when(metric >= row["least_merit"], row["score"])
            for row in thresholds
            if row["name"] == name
        )
        return F.array_max(F.array(F.lit(1), *eligible_scores)).alias(name)

    return customers.select("*", *map(build_score_column, _RFM_METRICS))


def _compute_score_thresholds(customers: DataFrame, customer_count: int) -> DataFrame:
    """Return the minimum metric value for each score. There are at most 15 rows, so scoring needs no join.

    All three metrics are ranked in a single sort. Each ranking includes every customer once, so the global position
    modulo the customer count is the position within that ranking.
    """
    metric_columns = [
        F.expr(f"CAST({metric} AS DOUBLE)").alias(name)
        for name, metric in _RFM_METRICS.items()
    ]
    value_counts = (
        customers.unpivot([], metric_columns, "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked_df, _ = with_prefix_sums(
        value_counts, ["name", "merit"], position=F.col("count")
    )
    score = F.expr(
        f"1 + {_MAX_SCORE} * (position % {customer_count}) DIV {customer_count}"
    )
    return ranked_df.groupBy("name", score.alias("score")).agg(
        F.min("merit").alias("least_merit")
    )


def compute_cohort_retention(purchases: DataFrame, period: Period) -> DataFrame:
    """Compute monthly retention for cohorts defined by each customer's first purchase month within the period."""
    by_customer_month = _filter_identified_purchases(purchases, period).groupBy(
        "customer_id", trunc_to_month("transaction_date").alias("month")
    )
    return (
        by_customer_month.agg(F.expr(f"sum({REVENUE}) AS revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def _filter_identified_purchases(purchases: DataFrame, period: Period) -> DataFrame:
    return filter_to_period(purchases.filter("customer_id IS NOT NULL"), period)
