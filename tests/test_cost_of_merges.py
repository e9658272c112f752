"""Test partition pruning: merging a small batch with a very late row must touch only the affected partitions.

Files in unrelated partitions are deliberately corrupted during the merge, so reading one would fail.
"""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from tests.building import IncrementalDataset, create_df
from tests.comparing import assert_rows_equal, parse_utc
from tillhouse.lake.scratch import materialize, scratch_scope
from tillhouse.plans.histories import CollectionHistory
from tillhouse.streaming import inventory, orders

MONTHS = range(1, 13)
UNTOUCHED_MONTHS = [date(2025, month, 1) for month in MONTHS if month not in (2, 12)]
PERIOD_PARTITIONS = [f"period_start={month}" for month in UNTOUCHED_MONTHS]
SECTION_PARTITIONS = [
    f"section={(month - date(1970, 1, 1)).days}" for month in UNTOUCHED_MONTHS
]


@pytest.fixture
def data(spark, tmp_path):
    return IncrementalDataset(spark, str(tmp_path))


@contextmanager
def neither_read_nor_rewritten(table, folders):
    data_files = Path(table.location.uri.removeprefix("file:")).rglob("*.parquet")
    original_contents = {
        file: file.read_bytes() for file in data_files if file.parent.name in folders
    }
    assert {file.parent.name for file in original_contents} == set(folders)
    for file in original_contents:
        file.write_bytes(b"corrupted")
    yield
    for file, content in original_contents.items():
        assert file.read_bytes() == b"corrupted"
        file.write_bytes(content)


def make_stock_reading(month, day, stock_level, product=1):
    base_fields = {"store_id": 1, "product_id": product, "reorder_threshold": 5}
    return {
        **base_fields,
        "stock_level": stock_level,
        "event_timestamp": f"2025-{month:02}-{day} 12:00:00",
    }


def test_scd2_merge_skips_versions_closed_before_snapshot(spark, lake):
    history = CollectionHistory(lake, "customers")

    def merge_snapshots(load_id, documents):
        schema = "customer_id bigint, _id string, card string, _ingested_at timestamp"
        history.merge(
            create_df(
                spark,
                schema,
                [(key, "a", day, parse_utc(day)) for key, day in documents],
            ),
            load_id,
        )

    merge_snapshots(
        "year", [(key, f"2025-{month:02}-01") for key in range(20) for month in MONTHS]
    )
    closed_partitions = [
        f"validity=closed-2025-{month:02}-01" for month in range(2, 13)
    ]
    with neither_read_nor_rewritten(
        lake.table("silver_customers_scd2"), closed_partitions
    ):
        merge_snapshots("on time", [(key, "2026-01-01") for key in range(20)])
    with neither_read_nor_rewritten(
        lake.table("silver_customers_scd2"), closed_partitions[:-2]
    ):
        merge_snapshots("late", [(3, "2025-10-15")])
    assert history.read().count() == 20 * 13 + 1
    assert_rows_equal(
        history.read().filter("card = '2025-10-15'").select("__end_at"),
        [(parse_utc("2025-11-01"),)],
    )


def test_order_upsert_avoids_full_table_scan(lake, data):
    def upsert(events):
        rows = [
            {"order_id": key, "quantity": quantity, "_ingested_at": parse_utc(day)}
            for key, quantity, day in events
        ]
        return orders.upsert_orders(
            lake, data.deliver("order_events", rows).stream("order_events")
        )

    upsert([(f"order {month}", 1, f"2025-{month:02}-10") for month in MONTHS])
    with neither_read_nor_rewritten(
        lake.table("silver_current_orders"), PERIOD_PARTITIONS
    ):
        current_df = upsert([("order 2", 7, "2025-12-20"), ("new", 1, "2025-12-20")])
    assert_rows_equal(current_df.groupBy("quantity").count(), [(1, 12), (7, 1)])


def test_unchanged_products_and_stale_readings_do_not_rewrite_positions(lake, data):
    def ingest_and_list_files(readings):
        events_df = data.deliver("inventory_events", readings).stream(
            "inventory_events"
        )
        return set(inventory.track_positions(lake, events_df).inputFiles())

    files_before = ingest_and_list_files(
        [make_stock_reading(month, 10, 9, product=month) for month in MONTHS]
    )
    files_after = ingest_and_list_files(
        [
            make_stock_reading(12, 20, 1, product=2),
            make_stock_reading(1, 10, 0, product=7),
            make_stock_reading(8, 10, 9, product=8),
        ]
    )
    assert {Path(file).parent.name for file in files_before ^ files_after} == {
        "period_start=2025-02-01",
        "period_start=2025-12-01",
    }
    assert_rows_equal(
        lake.read("gold_inventory_position").groupBy("stock_level").count(),
        [(1, 1), (9, 11)],
    )


def test_late_reading_recomputes_alerts_only_for_its_month(lake, data):
    def ingest_and_get_alerts(readings):
        data.deliver("inventory_events", readings)
        return inventory.raise_reorder_alerts(lake, data.stream("inventory_events"))

    ingest_and_get_alerts(
        [
            make_stock_reading(month, day, level)
            for month in MONTHS
            for day, level in [(10, 1), (12, 9), (25, 9)]
        ]
    )
    with neither_read_nor_rewritten(
        lake.table("gold_reorder_alerts"), PERIOD_PARTITIONS
    ):
        ingest_and_get_alerts([make_stock_reading(12, 26, 9)])
        with neither_read_nor_rewritten(
            lake.table("silver_alert_readings"), SECTION_PARTITIONS
        ):
            alerts_df = ingest_and_get_alerts(
                [make_stock_reading(2, 20, 2), make_stock_reading(12, 28, 2)]
            )
    assert_rows_equal(alerts_df.groupBy("stock_level").count(), [(1, 12), (2, 2)])


def test_late_reading_joins_only_orders_in_its_partition(lake, data):
    def ingest_and_get_matches(readings):
        data.deliver("inventory_events", readings)
        return inventory.match_low_stock(
            lake, data.stream("order_events"), data.stream("inventory_events")
        )

    data.deliver(
        "order_events",
        [{**make_stock_reading(month, 10, 0), "quantity": month} for month in MONTHS],
    )
    ingest_and_get_matches([])
    with neither_read_nor_rewritten(
        lake.table("silver_low_stock_events"), SECTION_PARTITIONS
    ):
        matches_df = ingest_and_get_matches(
            [make_stock_reading(2, 11, 0), make_stock_reading(12, 11, 0)]
        )
    assert_rows_equal(matches_df.select("quantity"), [(2,), (12,)])


def test_scratch_data_is_deleted_on_scope_exit_unless_retained(spark):
    def list_checkpoint_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())

    dirs_before = list_checkpoint_dirs()
    with scratch_scope():
        with scratch_scope() as retain:
            retained_df = retain(materialize(materialize(spark.range(3))))
        assert (
            retained_df.count() == 3 and len(list_checkpoint_dirs() - dirs_before) == 1
        )
    assert list_checkpoint_dirs() == dirs_before
