"""Model queries, trained on a period of purchases. The predictive models hold out the end of 2025 by default."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import Period
from tillhouse.models import churn, demand, recommendations, segments
from tillhouse.retail_data import Source, open_data

FULL_YEAR = Period.year(2025)
UNTIL_SEPTEMBER = Period(FULL_YEAR.first, date(2025, 9, 30))
UNTIL_OCTOBER = Period(FULL_YEAR.first, date(2025, 10, 31))


def store_demand_forecast(
    spark: SparkSession, source: Source, period: Period = UNTIL_OCTOBER
) -> DataFrame:
    """Forecast each store's daily units for the 28 days after the training period."""
    return demand.forecast_store_demand(
        open_data(spark, source).purchases(period), period
    )


def brand_price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each brand's price elasticity of demand."""
    data = open_data(spark, source)
    return demand.brand_elasticity(
        data.purchases(), data.latest_products("product_brand")
    )


def customer_segments(
    spark: SparkSession, source: Source, period: Period = FULL_YEAR
) -> DataFrame:
    """Compute each customer's purchase features and assign the customer to one of four segments."""
    return segments.segment_customers(
        open_data(spark, source).purchases(period), period
    )


def customer_churn_scores(
    spark: SparkSession, source: Source, period: Period = UNTIL_SEPTEMBER
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the quarter after the training period."""
    return churn.churn_scores(open_data(spark, source).purchases(period), period)


def product_recommendations(
    spark: SparkSession, source: Source, period: Period = UNTIL_SEPTEMBER
) -> DataFrame:
    """Recommend the top ten products that each customer has not yet purchased."""
    return recommendations.recommend(open_data(spark, source).purchases(period), period)
