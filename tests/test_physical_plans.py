"""Tests for the physical plan properties that determine performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tillhouse.functions.times import Period
from tillhouse.plans import fact, medallion
from tillhouse.registry import REPORTS
from tillhouse.retail_data import LakeData, RawData


@pytest.fixture
def data(spark, data_dir):
    return RawData(spark, data_dir)


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_sales_fact_reads_five_columns_and_shuffles_partial_aggregates_once(data):
    fact_df = fact.fact_sales(data.sale_lines())
    assert get_plan_operators(fact_df)[-4:-1] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert get_plan_operators(fact_df).count("Exchange") == 1
    assert [
        schema.count(":")
        for schema in re.findall(r"ReadSchema: (.*)", get_physical_plan(fact_df))
    ] == [5, 5]


def test_period_filter_is_pushed_down_to_both_scans_and_columns_are_parsed_once(data):
    plan = get_physical_plan(data.purchases(Period.year(2025)))
    assert plan.count("GreaterThanOrEqual(transaction_date,2025-01-01)") == 2
    assert sorted(re.findall(r"try_cast\(([a-z_]+)#", plan)) == [
        "product_price",
        "quantity",
        *["transaction_date"] * 2,
    ]


@pytest.mark.parametrize(
    "name",
    [
        "product_price_history",
        "stockout_episodes",
        "orders_stock_at_order_time",
        "audit_run_history",
    ],
)
def test_timelines_without_hot_keys_are_shuffled_once(spark, data_dir, name):
    assert get_plan_operators(REPORTS[name](spark, data_dir)).count("Exchange") == 1


def test_small_catalog_join_does_not_shuffle_sale_lines(spark, data_dir):
    assert "Exchange" not in get_plan_operators(
        REPORTS["sales_line_metrics"](spark, data_dir)
    )


def test_large_catalog_is_not_broadcast_even_if_its_files_are_small(
    spark, data_dir, as_if_large, session_conf
):
    session_conf("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert "BroadcastExchange" not in get_plan_operators(
        REPORTS["sales_line_metrics"](spark, data_dir)
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert (
        get_plan_operators(REPORTS["top_products_by_store"](spark, data_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_period_prunes_fact_partitions_and_filters_are_pushed_down_to_silver(
    lake, data
):
    medallion.refresh(lake, data.bronze(), subjects=["sales"])
    period = Period.parse("2025-07-10..2025-08-05")
    assert re.search(
        r"PartitionFilters: .*>= 2025-07-01\).*<= 2025-08-05\)",
        get_physical_plan(fact.read_fact(lake, period)),
    )
    assert (
        fact.read_fact(lake, period).count()
        == lake.read(fact.FACT).filter(period.contains()).count()
        > 0
    )

    purchases = LakeData(lake).purchases()
    assert get_physical_plan(purchases).count(
        "GreaterThan(quantity,0)"
    ) == 2 and "Generate" not in get_plan_operators(purchases)
