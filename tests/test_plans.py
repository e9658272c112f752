"""Tests that incremental updates to silver and gold tables match a full rebuild from bronze."""

import json
import random
from datetime import date
from functools import partial
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import create_df, write_files
from tests.comparing import assert_rows_equal, parse_utc, collect_sorted_rows
from tillhouse.deployment import Deployment
from tillhouse.functions.times import Period
from tillhouse.jobs import Jobs
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.table import Table
from tillhouse.plans import fact, medallion, products, queries, sales
from tillhouse.plans.histories import CollectionHistory
from tillhouse.quality.queries import expectation_metrics
from tillhouse.retail_data import LakeData
from tillhouse.sources.documents import FolderStore
from tillhouse.sources.parquet import DECLARED_SCHEMAS
from tillhouse.sources.topics import FolderBroker


def test_late_snapshots_split_and_merge_scd2_versions(spark, lake):
    history = CollectionHistory(lake, "customers")

    def merge_and_get_versions(load_id, *documents):
        rows = [
            (key, _id, card, parse_utc(f"2025-01-0{day}"))
            for key, _id, card, day in documents
        ]
        bronze_df = create_df(
            spark,
            "customer_id bigint, _id string, card string, _ingested_at timestamp",
            rows,
        )
        history.merge(bronze_df, load_id)
        return [
            (card, start.day, end and end.day)
            for _, _, card, start, end in collect_sorted_rows(history.read())
        ]

    assert merge_and_get_versions(
        "first", (1, "m", "A", 1), (1, "m", "A", 3), (None, "x", "A", 1)
    ) == [("A", 1, None)]
    for load_id in ("late", "late again"):
        assert set(merge_and_get_versions(load_id, (1, "a", "B", 2))) == {
            ("A", 1, 2),
            ("B", 2, 3),
            ("A", 3, None),
        }
    assert merge_and_get_versions("a greater id wins", (1, "m", "A", 2)) == [
        ("A", 1, None)
    ]
    assert_rows_equal(lake.read("audit_rule_metrics").agg(F.sum("failed")), [(1,)])


def test_unchanged_snapshot_is_recorded_without_rewriting_history_files(spark, lake):
    history = CollectionHistory(lake, "products")

    def merge_and_list_files(day, brand):
        schema = "product_id bigint, _id string, brand string, _ingested_at timestamp"
        history.merge(
            create_df(spark, schema, [(1, "a", brand, parse_utc(f"2025-01-0{day}"))]),
            load=day,
        )
        return set(history.read().inputFiles())

    assert (
        merge_and_list_files("1", None)
        == merge_and_list_files("3", None)
        != merge_and_list_files("2", "late")
    )
    assert_rows_equal(history.read().select("brand"), [(None,), ("late",), (None,)])


@pytest.mark.parametrize("crash", [False, True])
def test_no_snapshot_is_lost_when_two_loads_precede_one_merge(
    spark, lake, tmp_path, crash
):
    jobs = Jobs(
        spark, Deployment(lake.settings, {"documents": {"folder": str(tmp_path)}})
    )
    merge_jobs = [partial(jobs.refresh, subjects=["customers"]), jobs.merge_products]

    def ingest_snapshot(state):
        document = {
            "_id": "a",
            "customer_id": 1,
            "member_card": state,
            "product_id": 1,
            "product_brand": state,
        }
        transient_product = {"_id": "b", "product_id": ord(state)}
        write_files(
            tmp_path,
            {
                "customers/a.json": json.dumps(document),
                "products/a.json": json.dumps(document),
            },
        )
        write_files(tmp_path, {"products/b.json": json.dumps(transient_product)})
        jobs.ingest_documents()

    for state in "ABC":
        ingest_snapshot(state)
        for merge_job in merge_jobs:
            if state != "B":
                merge_job()
            elif crash:
                with mock.patch.object(
                    Table, "rewrite", side_effect=OSError
                ), pytest.raises(StreamingQueryException):
                    merge_job()

    assert [
        row.member_card
        for row in lake.read("silver_customers_scd2").sort("__start_at").collect()
    ] == list("ABC")
    product_versions = (
        lake.read("silver_products_scd2").filter("product_id = 1").sort("__start_at")
    )
    assert [row.product_brand for row in product_versions.collect()] == list("ABC")
    assert_rows_equal(
        lake.read(products.MASTER).select("product_id"), [(1,), (65,), (66,), (67,)]
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_refresh_supports_custom_price_column_in_each_table_format(
    spark, tmp_path, table_format
):
    lake = Lakehouse.temporary(spark, price_column="price", table_format=table_format)
    source_files = {
        "stores/a.csv": "store_id\n10\n",
        "calendar/.keep": "",
        "topics/.keep": "",
    }
    write_files(
        tmp_path,
        {
            **source_files,
            "customers/a.json": '{"customer_id": 1}',
            "products/a.json": '{"product_id": 1}',
        },
    )
    landing_dirs = {entity: f"{tmp_path}/{entity}" for entity in ("stores", "calendar")}
    store = FolderStore(str(tmp_path))
    broker = FolderBroker(f"{tmp_path}/topics")
    for name, lines in {
        "a": [(10, 3, 15.5), (20, 1, 2e7)],
        "b": [(10, 1, 45), (10, 1, None)],
    }.items():
        export = [
            dict(
                zip(["store_id", "quantity", "price"], line),
                transaction_date="2026-01-05",
            )
            for line in lines
        ]
        write_files(tmp_path, {f"exports/{name}.json": json.dumps(export)})
        medallion.load_and_refresh(
            lake, landing_dirs, store, broker, till_exports=f"{tmp_path}/exports"
        )

    assert_rows_equal(
        lake.read(fact.FACT).select("store_id", "total_revenue"),
        [(10, 91.5), (20, 2e7)],
    )
    assert_rows_equal(
        LakeData(lake).purchases().select("unit_price"),
        [(15.5,), (45.0,), (2e7,), (None,)],
    )
    table_keys = (
        *medallion.BRONZE_TABLES,
        *medallion.SILVER_TABLES,
        *medallion.GOLD_TABLES,
        "audit_log",
    )
    assert {
        file.rpartition(".")[2]
        for key in table_keys
        for file in lake.read(key).inputFiles()
    } == {table_format}


def test_product_master_soft_deletes_and_reactivates_products(spark, lake):
    def merge_and_read_master(day, *product_ids):
        document = {
            "_id": "d",
            "product_cost": float(day),
            "snapshot_at": parse_utc(f"2025-01-0{day}"),
        }
        rows = [{**document, "product_id": product_id} for product_id in product_ids]
        products.merge_into_master(
            lake,
            create_df(spark, DECLARED_SCHEMAS["product_snapshots"], rows),
            f"day {day}",
        )
        return lake.read(products.MASTER).select(
            "product_id", "product_cost", "is_active"
        )

    assert_rows_equal(merge_and_read_master(1, 1, 2), [(1, 1.0, True), (2, 1.0, True)])
    assert_rows_equal(merge_and_read_master(3, 1), [(1, 3.0, True), (2, 1.0, False)])
    assert_rows_equal(merge_and_read_master(2, 1, 2), [(1, 3.0, True), (2, 2.0, False)])
    assert_rows_equal(
        merge_and_read_master(4, None), [(1, 3.0, False), (2, 2.0, False)]
    )
    assert_rows_equal(merge_and_read_master(5, 2), [(1, 3.0, False), (2, 5.0, True)])


def test_line_metrics(spark):
    lines = [
        (2, 100.0, 60.0),
        (1, 0.0, 10.0),
        (1, None, 1.0),
        (1, 5.0, None),
        (0, 50.0, 30.0),
        (-3, 50.0, 30.0),
    ]
    metrics_df = sales.with_line_metrics(
        create_df(spark, "quantity int, price double, unit_cost double", lines)
    )
    assert_rows_equal(
        metrics_df.select("total_revenue", "total_cost", "profit", "profit_margin_pct"),
        [
            (200.0, 120.0, 80.0, 40.0),
            (0.0, 10.0, -10.0, 0.0),
            (None, 1.0, None, 0.0),
            (5.0, None, None, None),
        ],
    )


def test_missing_pos_price_column_warns_and_defaults_to_zero(spark):
    transactions = create_df(spark, "quantity string, price string", [("3", "1.50")])
    orders = create_df(spark, DECLARED_SCHEMAS["order_events"], [{"quantity": 1}])
    with pytest.warns(sales.MissingPriceWarning):
        assert_rows_equal(
            sales.sale_lines(transactions, orders).select("channel", "unit_price"),
            [("store", 0.0), ("online", None)],
        )
    assert_rows_equal(
        sales.sale_lines(transactions, orders, price_column="price").select(
            "unit_price"
        ),
        [(1.5,), (None,)],
    )


@pytest.mark.parametrize("period", ["day", "week", "month"])
def test_repair_deduplicates_only_within_its_date_range(spark, period):
    lake = Lakehouse.temporary(spark, partition_period=period)
    days = ("2025-07-01", "2025-07-02", "x")
    lines = [
        {"transaction_date": day, "quantity": quantity}
        for day in days
        for quantity in ("1", "1", "+1")
    ]
    transactions = create_df(spark, DECLARED_SCHEMAS["pos_transactions"], lines)
    orders = create_df(spark, DECLARED_SCHEMAS["order_events"], [])
    fact.replace_fact(lake, sales.sale_lines(transactions, orders))
    for _ in range(2):
        fact.repair_fact(
            lake, transactions, orders, Period(date(2025, 7, 2), date(2025, 7, 3))
        )
        assert_rows_equal(
            lake.read(fact.FACT).select("transaction_date", "transaction_count"),
            [(date(2025, 7, 1), 3), (date(2025, 7, 2), 2), (None, 3)],
        )
