"""Small examples that can be verified by hand and document the semantics of the less obvious reports."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_rows_equal, parse_utc
from tillhouse.analytics import customers, inventory, lost_sales, products
from tillhouse.analytics.shrinkage import compute_shrinkage
from tillhouse.functions.times import Period
from tillhouse.plans import sales, stock
from tillhouse.sources.parquet import DECLARED_SCHEMAS

STORE_PRODUCT = {"store_id": 1, "product_id": 1}


def create_readings_df(spark, stock_by_day):
    """Create readings for one store-product pair from a mapping of day to stock level. The reorder threshold is 5."""
    events = [
        {
            **STORE_PRODUCT,
            "reorder_threshold": 5,
            "stock_level": level,
            "event_timestamp": f"{day} 00:00:00",
        }
        for day, level in stock_by_day.items()
    ]
    return stock.filter_valid_readings(
        create_df(spark, DECLARED_SCHEMAS["inventory_events"], events)
    )


def create_purchases_df(spark, orders):
    """Create online purchases for one customer and store-product pair from (day, quantity, price) tuples."""
    events = [
        {
            **STORE_PRODUCT,
            "customer_id": 1,
            "transaction_date": str(day),
            "quantity": quantity,
            "unit_price": price,
        }
        for day, quantity, price in orders
    ]
    empty_pos_df = create_df(spark, DECLARED_SCHEMAS["pos_transactions"], [])
    return sales.purchases(
        sales.sale_lines(
            empty_pos_df, create_df(spark, DECLARED_SCHEMAS["order_events"], events)
        )
    )


def create_snapshots_df(spark, table, key_column, value_column, values_by_day):
    documents = [
        {"_id": "a", key_column: 1, value_column: value, "snapshot_at": parse_utc(day)}
        for day, value in values_by_day.items()
    ]
    return create_df(spark, DECLARED_SCHEMAS[table], documents)


def test_lost_sales_equal_daily_demand_times_stockout_days(spark):
    readings = create_readings_df(
        spark, {"2025-01-01": 50, "2025-01-11": 0, "2025-01-16": 50, "2025-01-31": 9}
    )
    days = (date(2025, 1, 1) + timedelta(days=n) for n in range(31))
    purchases = create_purchases_df(
        spark, [(day, 3, 2.0) for day in days if not 11 <= day.day < 16]
    )
    lost_sales_df = lost_sales.estimate_lost_sales(
        readings, purchases, as_of=date(2025, 1, 31)
    )
    assert_rows_equal(
        lost_sales_df.select(
            "stockout_days", "daily_demand", "lost_units", "lost_revenue"
        ),
        [(5.0, 3.0, 15.0, 30.0)],
    )


def test_ongoing_stockout_accrues_lost_sales_through_as_of_date(spark):
    readings = create_readings_df(
        spark, {"2025-06-01": 90, "2025-07-01": 0, "2026-02-01": 90}
    )
    purchases = create_purchases_df(
        spark, [(date(2025, 6, day), 3, 2.0) for day in range(1, 31)]
    )
    lost_sales_df = lost_sales.estimate_lost_sales(
        readings, purchases, as_of=date(2025, 12, 31)
    )
    assert_rows_equal(
        lost_sales_df.select("stockout_days", "lost_units", "still_empty"),
        [(184.0, 552.0, True)],
    )


def test_reading_with_null_threshold_does_not_count_as_restock(spark):
    readings = create_readings_df(spark, {"2025-01-01": 3, "2025-01-02": 0})
    null_threshold_df = readings.withColumn(
        "reorder_threshold", F.expr("IF(stock_level = 0, NULL, reorder_threshold)")
    )
    assert_rows_equal(
        inventory.compute_restock_times(null_threshold_df).select(
            "alerts", "restocked", "ran_out"
        ),
        [(1, 0, 1)],
    )


def test_shrinkage_is_stock_decrease_not_explained_by_sales(spark):
    stock_by_day = {
        "2025-01-01": 20,
        "2025-01-03": 14,
        "2025-01-05": 30,
        "2025-01-07": 29,
        "2025-01-09": 25,
    }
    events = create_readings_df(spark, stock_by_day).withColumn(
        "restock_flag", F.col("stock_level") == 29
    )
    purchases = create_purchases_df(
        spark, [(date(2025, 1, day), 2, 1.0) for day in range(1, 12)]
    )
    costs = create_df(spark, "product_id bigint, product_cost double", [(1, 1.5)])
    assert_rows_equal(
        compute_shrinkage(events, purchases, costs),
        [(1, 1, date(2025, 1, 1), 2, 10, 8, 2, 3.0)],
    )


def test_restock_time_is_measured_from_first_low_stock_reading(spark):
    stock_by_day = {
        "2025-01-01": 5,
        "2025-01-02": 0,
        "2025-01-04": 9,
        "2025-01-10": 3,
        "2025-01-11": 6,
        "2025-01-20": 1,
    }
    assert_rows_equal(
        inventory.compute_restock_times(create_readings_df(spark, stock_by_day)),
        [(1, date(2025, 1, 1), 3, 2, 1, 48.0, 72.0)],
    )


def test_month_end_stock_value_across_year_boundary(spark):
    readings = create_readings_df(
        spark, {"2024-06-01": 4, "2026-01-15": 7, "2026-03-01": 99}
    )
    costs = create_snapshots_df(
        spark, "product_snapshots", "product_id", "product_cost", {"2026-01-31": 2.0}
    )
    valuation_df = inventory.compute_month_end_value(
        readings, costs, Period(date(2025, 12, 1), date(2026, 2, 28))
    )
    assert_rows_equal(
        valuation_df.select("month_end", "units", "stock_value"),
        [
            (date(2025, 12, 31), 4, 0.0),
            (date(2026, 1, 31), 7, 14.0),
            (date(2026, 2, 28), 7, 14.0),
        ],
    )


def test_cohort_retention_counts_months_across_year_boundary(spark):
    purchases = create_purchases_df(
        spark, [("2025-11-30", 1, 1.0), ("2026-02-01", 1, 1.0)]
    )
    cohorts = customers.compute_cohort_retention(
        purchases, Period(date(2025, 7, 1), date(2026, 6, 30))
    )
    assert_rows_equal(
        cohorts.select("cohort_month", "months_since"),
        [(date(2025, 11, 1), 0), (date(2025, 11, 1), 3)],
    )


def test_discount_uses_list_price_as_of_sale_date(spark):
    prices = {"2025-01-05": 10.0, "2025-01-20": 20.0}
    catalog = create_snapshots_df(
        spark, "product_snapshots", "product_id", "product_retail_price", prices
    )
    orders = [
        ("2025-01-01", 9, 1.0),
        ("2025-01-10", 2, 5.0),
        ("2025-01-20", 1, 20.0),
        ("2025-01-21", 9, None),
    ]
    discounts = products.compute_discount_depth(
        create_purchases_df(spark, orders), catalog, catalog.limit(1)
    )
    assert_rows_equal(
        discounts.select("units", "list_value", "paid", "discount"),
        [(3, 40.0, 30.0, 0.25)],
    )


def test_tier_duration_is_measured_from_first_snapshot_with_that_tier(spark):
    tiers = {"2025-01-01": "Basic", "2025-02-01": "Basic", "2025-03-01": "Plus"}
    transitions = customers.member_card_transitions(
        create_snapshots_df(
            spark, "customer_snapshots", "customer_id", "member_card", tiers
        )
    )
    assert_rows_equal(transitions, [(date(2025, 3, 1), "Basic", "Plus", 1, 59.0)])
