"""Tests that streaming tables are correct after every batch, regardless of batch boundaries or late-arriving data."""

import random
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import IncrementalDataset
from tests.comparing import assert_rows_equal, parse_utc, collect_sorted_rows, run_sql
from tests.odd_rows import make_edge_case_rows
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.table import Table
from tillhouse.plans.silver import update_silver
from tillhouse.registry import QUERIES
from tillhouse.sql import get_query_sql
from tillhouse.streaming import inventory, orders
from tillhouse.streaming.live import live_orders
from tillhouse.streaming.runs import load_name

STREAMED_TABLES = ("order_events", "inventory_events", "pos_transactions")


@pytest.fixture
def data(spark, tmp_path):
    return IncrementalDataset(spark, str(tmp_path))


@pytest.fixture
def every_write_replayed(monkeypatch):
    """Run each write twice to simulate Spark replaying a batch after a crash between the write and its checkpoint."""

    def with_replay(write_fn):
        return lambda *args, **kwargs: [write_fn(*args, **kwargs) for _ in range(2)][-1]

    monkeypatch.setattr(Table, "append", with_replay(Table.append))
    monkeypatch.setattr(Table, "merge", with_replay(Table.merge))


@pytest.mark.parametrize(
    "name",
    ["orders_quarantine", *(name for name in QUERIES if name.startswith("stream_"))],
)
def test_out_of_order_batches_match_sql_across_restarts(
    spark, lake, data, odd_dir, monkeypatch, every_write_replayed, name
):
    """Deliver the rows in three random batches, then redeliver the latest rows, which need only a short lookback."""
    monkeypatch.setattr(
        Lakehouse, "temporary", lambda _: Lakehouse(spark, lake.settings)
    )
    tables = {
        table: pq.read_table(f"{odd_dir}/{table}.parquet")
        for table in make_edge_case_rows()
    }
    for table in tables.keys() - STREAMED_TABLES:
        data.deliver(table, tables[table])

    for batch_index in range(4):
        for table in STREAMED_TABLES:
            rows = tables[table]
            permutation = random.Random(5).sample(range(len(rows)), len(rows))
            latest_rows = rows.filter(
                pc.field("_ingested_at") >= parse_utc("2025-11-01")
            )
            data.deliver(
                table,
                (
                    rows.take(permutation[batch_index::3])
                    if batch_index < 3
                    else latest_rows
                ),
            )
        assert_rows_equal(
            QUERIES[name](spark, data.folder),
            collect_sorted_rows(run_sql(data.folder, get_query_sql(QUERIES[name]))),
        )


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, lake, data):
    lake.table("silver_orders").append(load_name(0), spark.range(1))
    with pytest.raises(RuntimeError, match="checkpoint .* is missing"):
        update_silver(
            lake,
            "orders",
            data.deliver("order_events", [{"quantity": 1}]).stream("order_events"),
        )


def test_stream_handles_out_of_range_timestamps(lake, data):
    # In UTC, these timestamps fall in the years 0 and 10000.
    timestamps = ["0001-01-01 00:00:00+02:00", "9999-12-31 23:30:00-01:00"]
    reading = {"store_id": 1, "product_id": 1, "reorder_threshold": 5, "stock_level": 1}
    for batch_count in (1, 2):
        data.deliver(
            "order_events", [{"event_timestamp": timestamp} for timestamp in timestamps]
        )
        data.deliver(
            "inventory_events",
            [{**reading, "event_timestamp": timestamp} for timestamp in timestamps],
        )
        hourly_sales = orders.aggregate_hourly_sales(lake, data.stream("order_events"))
        assert_rows_equal(hourly_sales.select("order_count"), [(batch_count,)] * 2)
        assert (
            inventory.raise_reorder_alerts(
                lake, data.stream("inventory_events")
            ).count()
            == 1
        )


def test_late_order_merges_sessions_across_month_boundary(lake, data):
    def deliver_and_get_sessions(*timestamps):
        data.deliver(
            "order_events",
            [
                {"customer_id": 1, "event_timestamp": timestamp}
                for timestamp in timestamps
            ],
        )
        return orders.track_sessions(lake, data.stream("order_events")).select(
            "session_start", "order_count"
        )

    assert (
        deliver_and_get_sessions("2025-01-31 23:30:00", "2025-02-01 00:30:00").count()
        == 2
    )
    assert_rows_equal(
        deliver_and_get_sessions("2025-02-01 00:00:00"),
        [(parse_utc("2025-01-31 23:30"), 3)],
    )


def test_late_readings_backdate_and_restore_reorder_alerts(lake, data):
    def deliver_and_get_alerts(day, level):
        reading = {
            "store_id": 1,
            "product_id": 1,
            "reorder_threshold": 5,
            "stock_level": level,
        }
        data.deliver(
            "inventory_events", [{**reading, "event_timestamp": f"{day} 00:00:00"}]
        )
        alerts = inventory.raise_reorder_alerts(lake, data.stream("inventory_events"))
        return alerts.select("alert_at", "previous_level")

    assert_rows_equal(
        deliver_and_get_alerts("2025-03-01", 5), [(parse_utc("2025-03-01"), None)]
    )
    assert_rows_equal(
        deliver_and_get_alerts("2025-01-01", 2), [(parse_utc("2025-01-01"), None)]
    )
    assert_rows_equal(
        deliver_and_get_alerts("2025-02-01", 9),
        [(parse_utc("2025-01-01"), None), (parse_utc("2025-03-01"), 9)],
    )
    assert deliver_and_get_alerts("2025-06-01", 8).count() == 2
    assert_rows_equal(
        deliver_and_get_alerts("2025-09-01", 1).filter("alert_at > '2025-08-01'"),
        [(parse_utc("2025-09-01"), 8)],
    )


def test_live_pipeline_processes_new_messages_stops_on_failure_and_resumes(
    spark, lake, data
):
    def publish_order(quantity):
        data.deliver(
            "topic_messages",
            [{"topic": "orders", "msg_value": b'{"quantity": %d}' % quantity}],
        )

    def get_units_sold():
        return [
            row.total_quantity_sold for row in lake.read("gold_fact_sales").collect()
        ]

    broker = data.deliver("topic_messages", []).broker()
    with pytest.raises(StreamingQueryException, match="disk gone"), live_orders(
        lake, broker
    ) as pipeline:
        assert get_units_sold() == []
        publish_order(1)
        pipeline.catch_up()
        assert get_units_sold() == [1]
        with mock.patch.object(Table, "rewrite", side_effect=OSError("disk gone")):
            publish_order(10)
            pipeline.wait(120)
    assert not spark.streams.active

    with live_orders(lake, broker) as pipeline:
        publish_order(100)
        pipeline.catch_up()
        assert get_units_sold() == [111]
    outcomes = (
        lake.read("audit_log")
        .filter("status <> 'STARTED'")
        .select("status", "records_processed")
    )
    assert_rows_equal(outcomes, [("FAILED", 0), ("SUCCESS", 1)])
