"""Business reports. Each runs on a directory of raw tables or on a lakehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    distributions,
    inventory,
    lost_sales,
    products,
    returns,
    stores,
)
from tillhouse.analytics.shrinkage import compute_shrinkage
from tillhouse.functions.times import Period
from tillhouse.retail_data import Source, open_data

REPORTING_YEAR = Period.year(2025)
LAST_FOUR_WEEKS = Period(date(2025, 12, 4), REPORTING_YEAR.last)


def sales_star_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Sales by month, store region and brand, with subtotals and a grand total."""
    data = open_data(spark, source)
    return products.build_star_rollup(
        data.sale_lines(), data.latest_stores(), data.latest_products("product_brand")
    )


def top_products_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Top five products by revenue per store and month."""
    data = open_data(spark, source)
    return products.rank_top_products(
        data.sale_lines(), data.latest_products("product_name")
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """All products ranked by revenue, in classes A, B and C by cumulative share."""
    return products.assign_abc_classes(open_data(spark, source).purchases())


def brand_discount_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Discount from the list price as of the sale date, per brand, month and channel."""
    data = open_data(spark, source)
    return products.compute_discount_depth(
        data.purchases(), data.states("products"), data.latest_products("product_brand")
    )


def channel_mix_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """In-store versus online sales and customer counts, per store and month."""
    return stores.compute_channel_mix(open_data(spark, source).purchases())


def store_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue per store and calendar day, with rolling seven-day and fiscal period-to-date totals."""
    data = open_data(spark, source)
    return stores.compute_daily_trend(
        data.purchases(), data.read("stores"), data.read("calendar_days")
    )


def store_sales_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Days on which a store's unit sales are outliers for that weekday."""
    return stores.detect_sales_anomalies(open_data(spark, source).purchases())


def sales_by_member_card_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly sales by loyalty tier as of the sale date."""
    data = open_data(spark, source)
    return customers.sales_by_member_card(data.purchases(), data.states("customers"))


def member_card_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly loyalty tier transition counts, with the time spent in the previous tier."""
    return customers.member_card_transitions(
        open_data(spark, source).states("customers")
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores from 1 to 5 for each customer."""
    return customers.compute_rfm_scores(
        open_data(spark, source).purchases(period), period
    )


def customer_cohort_retention(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Monthly customer retention by first-purchase cohort."""
    return customers.compute_cohort_retention(
        open_data(spark, source).purchases(period), period
    )


def basket_product_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Product pairs that co-occur on receipts, with confidence and lift."""
    return baskets.find_product_pairs(open_data(spark, source).events("transactions"))


def basket_frequent_itemsets(spark: SparkSession, source: Source) -> DataFrame:
    """Frequent itemsets of any size among products bought on the same receipt."""
    return baskets.find_frequent_product_sets(
        open_data(spark, source).events("transactions")
    )


def inventory_month_end_value(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Month-end inventory value at cost for each store."""
    data = open_data(spark, source)
    return inventory.compute_month_end_value(
        data.stock_readings(), data.states("products"), period
    )


def stockout_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Stockout episodes and their durations, per store and product."""
    return inventory.stockout_episodes(open_data(spark, source).stock_readings())


def store_restock_times(spark: SparkSession, source: Source) -> DataFrame:
    """Time from low stock to restock per store, and how often a stockout occurred first."""
    return inventory.compute_restock_times(open_data(spark, source).stock_readings())


def inventory_days_of_cover(
    spark: SparkSession, source: Source, period: Period = LAST_FOUR_WEEKS
) -> DataFrame:
    """Days of inventory cover per store and product at the recent sales rate."""
    data = open_data(spark, source)
    return inventory.compute_days_of_cover(
        data.stock_readings(), data.purchases(period), period
    )


def orders_stock_at_order_time(spark: SparkSession, source: Source) -> DataFrame:
    """Online orders with the last stock level reported before each, flagged if the order quantity exceeds it."""
    data = open_data(spark, source)
    return inventory.with_stock_at_order_time(
        data.events("orders"), data.stock_readings()
    )


def lost_sales_estimate(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Estimated units and revenue lost to stockouts per store and product, through the end of the period."""
    data = open_data(spark, source)
    return lost_sales.estimate_lost_sales(
        data.stock_readings(), data.purchases(), as_of=period.last
    )


def stock_shrinkage(spark: SparkSession, source: Source) -> DataFrame:
    """Inventory shrinkage in units and cost, per store, product and month."""
    data = open_data(spark, source)
    return compute_shrinkage(
        data.events("inventory"), data.purchases(), data.latest_products("product_cost")
    )


def net_units_after_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Net units and the return rate per product and month."""
    data = open_data(spark, source)
    return returns.compute_net_units(data.purchases(), data.read("store_returns"))


def returns_receipt_check(spark: SparkSession, source: Source) -> DataFrame:
    """Product returns validated against the receipts they reference."""
    data = open_data(spark, source)
    return returns.validate_against_receipts(
        data.read("store_returns"), data.events("transactions")
    )


def approx_distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate distinct count of purchasing customers per store and month, and at every coarser grain."""
    return distributions.estimate_distinct_customers(
        open_data(spark, source).purchases()
    )


def approx_receipt_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate median and upper quantiles of receipt value per store."""
    return distributions.estimate_receipt_value_quantiles(
        open_data(spark, source).events("transactions")
    )


def approx_frequent_products(spark: SparkSession, source: Source) -> DataFrame:
    """Products that account for a large share of each channel's sale lines."""
    return distributions.find_frequent_products(open_data(spark, source).sale_lines())
