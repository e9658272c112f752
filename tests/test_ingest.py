"""Tests for bronze ingestion. All files and messages, including the malformed ones, are synthetic."""

import json
from itertools import islice, permutations
from unittest import mock

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.building import IncrementalDataset, create_df, write_files
from tests.comparing import assert_rows_equal, parse_utc
from tillhouse import schemas
from tillhouse.ingest import csv_landing, csv_strict, documents, replay, topics
from tillhouse.lake.paths import SharedPath
from tillhouse.plans import sales
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_micro_batch
from tillhouse.sources.documents import FolderStore, MongoStore
from tillhouse.sources.topics import FolderBroker, KafkaBroker
from tillhouse.streaming import runs


def get_run_outcomes(lake):
    audit_df = lake.read("audit_log").filter("status <> 'STARTED'").orderBy("logged_at")
    return [(row["status"], row["records_processed"]) for row in audit_df.collect()]


def message(offset, value=b"{}", topic="orders"):
    position = {"topic": topic, "msg_partition": 0, "msg_offset": offset}
    return {**position, "msg_timestamp": parse_utc("2026-01-01"), "msg_value": value}


def test_csv_ingest_loads_each_file_once_with_additive_schema_evolution(lake, tmp_path):
    landing_dirs = {
        "stores": write_files(
            tmp_path, {"a.csv": "id,region\n1,NA\n", "upload.tmp": "id\n9\n"}
        )
    }
    csv_landing.ingest_csv(lake, landing_dirs)
    write_files(
        tmp_path,
        {
            "b.csv": "area,id\r\n40,2\r\n\r\n50\r\n",
            "c.csv": "region,id\nEU,3,surplus\n",
        },
    )
    csv_landing.ingest_csv(lake, landing_dirs)
    csv_landing.ingest_csv(lake, landing_dirs)

    assert get_run_outcomes(lake) == [("SUCCESS", 1), ("SUCCESS", 3), ("SUCCESS", 0)]
    assert csv_landing.get_header_path(lake.table("bronze_stores")).read_json() == [
        "id",
        "region",
        "area",
    ]
    assert_rows_equal(
        csv_landing.read_raw_columns(lake, "stores", ["id", "region", "area"]),
        [
            ("a.csv", "1", "NA", None),
            ("b.csv", "2", None, "40"),
            ("b.csv", None, None, "50"),
            ("c.csv", "3", "EU", None),
        ],
    )
    assert lake.read("bronze_stores").filter("_ingested_at IS NULL").isEmpty()


def test_csv_header_applies_to_all_file_splits(
    lake, tmp_path, session_conf, as_if_large
):
    session_conf("spark.sql.files.maxPartitionBytes", "500")
    big_csv = "b,a\n" + "".join(f"b{n},a{n}\n" for n in range(500))
    csv_landing.ingest_csv(
        lake,
        {
            "things": write_files(
                tmp_path, {"big.csv": big_csv, "small.csv": "a,b\nax,bx\n"}
            )
        },
    )
    assert_rows_equal(
        lake.read("bronze_things").select("a", "b"),
        [(f"a{n}", f"b{n}") for n in ("x", *range(500))],
    )


@pytest.mark.parametrize("rows_were_stored", [False, True])
def test_failed_csv_ingest_is_logged_and_retries_without_duplicates(
    lake, tmp_path, rows_were_stored
):
    landing_dirs = {"stores": write_files(tmp_path, {"a.csv": "id\n1\n2\n"})}
    original_move = SharedPath.move_to

    def failing_move(source, target):
        if rows_were_stored or "bronze" not in target.uri:
            original_move(source, target)
        if "bronze" in target.uri:
            raise OSError("disk gone")

    with mock.patch.object(SharedPath, "move_to", failing_move), pytest.raises(
        StreamingQueryException
    ):
        csv_landing.ingest_csv(lake, landing_dirs)
    assert lake.read("bronze_stores").count() == (2 if rows_were_stored else 0)
    csv_landing.ingest_csv(lake, landing_dirs)

    assert lake.read("bronze_stores").count() == 2
    assert get_run_outcomes(lake) == [("FAILED", 0), ("SUCCESS", 2)]
    assert (
        lake.read("audit_log").filter("error_message LIKE '%disk gone%'").count() == 1
    )


def test_read_micro_batch_handles_many_distinct_headers(spark):
    headers = list(islice(permutations("abcdefgh"), 10_001))
    lines = [
        (",".join(header), f"{index}.csv", True)
        for index, header in enumerate(headers)
        for _ in range(2)
    ]
    batch_df = create_df(
        spark, "line string, _source_file string, in_first_split boolean", lines
    )
    columns, records_df = read_micro_batch(batch_df, known_names=[])
    assert columns == list("abcdefgh")
    assert_rows_equal(records_df.groupBy(*columns).count(), [(*columns, 10_001)])


def test_successful_entity_is_audited_when_another_entity_fails(lake, tmp_path):
    landing_dirs = {
        "stores": write_files(tmp_path, {"a.csv": "id\n1\n2\n"}),
        "regions": f"{tmp_path}/misspelt",
    }
    with pytest.raises(AnalysisException):
        csv_landing.ingest_csv(lake, landing_dirs)
    assert get_run_outcomes(lake) == [("SUCCESS", 2), ("FAILED", 0)]


def test_missing_landing_directory_raises(lake, tmp_path):
    with pytest.raises(AnalysisException, match="misspelt"):
        csv_landing.ingest_csv(lake, {"stores": f"{tmp_path}/misspelt"})
    assert get_run_outcomes(lake) == [("FAILED", 0)]


def test_strict_ingest_validates_files_against_first_header(spark, lake, tmp_path):
    second_batch = {
        "same.csv": "a,b\n3,4\n\n5\n",
        "swap.csv": "b,a\n1,2\n",
        "new.csv": "d,a,c\n",
    }
    for batch in ({"z.csv": "a,b\n1,2\n"}, second_batch):
        csv_strict.ingest_csv_strictly(
            lake,
            files.stream_landed_files(spark, "things", write_files(tmp_path, batch)),
        )
    assert_rows_equal(
        csv_strict.build_header_report(lake).drop("entity"),
        [
            ("z.csv", "same", "", "", 1),
            ("same.csv", "same", "", "", 2),
            ("swap.csv", "reordered", "", "", 0),
            ("new.csv", "changed", "c,d", "b", 0),
        ],
    )
    assert_rows_equal(
        lake.read("bronze_things").select("a", "b"),
        [("1", "2"), ("3", "4"), ("5", None)],
    )
    assert_rows_equal(
        lake.read("bronze_held_files").select("file_name"),
        [("swap.csv",), ("new.csv",)],
    )


def test_strict_ingest_splits_large_file_across_partitions(
    spark, lake, tmp_path, session_conf
):
    session_conf("spark.sql.files.maxPartitionBytes", "500")
    landing_dir = write_files(
        tmp_path,
        {"big.csv": "a,b\n" + "".join(f"{n},x\n" for n in range(500)) + "a,b\n"},
    )
    lines_df = files.stream_landed_files(spark, "things", landing_dir)
    partition_counts = runs.for_each_load(
        lines_df, lake.table("bronze_probe"), lambda df, _: df.rdd.getNumPartitions()
    )
    assert (
        partition_counts[0] > 4
        and csv_strict.ingest_csv_strictly(lake, lines_df) == 501
    )
    assert_rows_equal(
        lake.read("bronze_things").select("a"), [(str(n),) for n in ("a", *range(500))]
    )


def test_json_reader_requires_single_array_and_preserves_precision(spark, tmp_path):
    exports = {
        "junk.json": '[{"quantity": 1}] junk',
        "twice.json": '[{"quantity": 1}]\n[{"quantity": 1}]',
        "bare.json": '{"quantity": 1}',
        "quotes.json": "[{'quantity': 1}]",
        "stray.json": '[{"Price": "x", "price": 2, "store_id": 9007199254740993}]',
        "fractions.json": '\ufeff [{"store_id": 1.0, "quantity": 2.5}, {"quantity": 3}]\n',
    }
    sales_df = files.read_files(
        spark, write_files(tmp_path, exports), ".json", schemas.TILL_EXPORT
    )
    expected = [(9007199254740993, None, 2.0), (1, None, None), (None, 3, None)]
    assert_rows_equal(sales_df.select("store_id", "quantity", "price"), expected)


def test_schema_inference_preserves_empty_values_and_case_sensitive_fields(
    lake, tmp_path
):
    notes = [
        {
            "n": 1,
            "flag": True,
            "nested": {"a": 1},
            "empty": {},
            "email": "x",
            "Email": 5,
            "list": [],
            "big": 10**20,
        },
        {
            "n": "",
            "flag": "",
            "nested": "",
            "empty": {},
            "email": "y",
            "list": [1, {"b": 2}],
            "big": 1,
            "never": None,
        },
    ]
    export_dir = write_files(
        tmp_path, {"notes/a.json": "\n\n".join(map(json.dumps, notes))}
    )
    assert documents.ingest_documents(lake, FolderStore(export_dir), ["notes"]) == 2
    string_fields = [(name, "string", 2) for name in ("n", "flag", "nested", "email")]
    other_fields = [
        ("empty", "object", 2),
        ("Email", "integer", 1),
        ("list", "array", 2),
        ("big", "integer", 2),
    ]
    assert_rows_equal(
        documents.build_field_report(lake.read("bronze_notes")),
        string_fields + other_fields,
    )
    assert_rows_equal(
        lake.read("bronze_notes").select("n", "nested", "big"),
        [("1", '{"a":1}', 10**20), ("", "", 1)],
    )


def test_read_files_selects_format_by_extension(spark, tmp_path):
    export = """[{"store_id": 10, "quantity": 3, "price": 15.5},
                 {"store_id": 10, "quantity": 1, "price": 45}, {"store_id": 20, "quantity": 0, "price": 15.5}]"""
    write_files(
        tmp_path,
        {
            "sales.json": export,
            "stores.csv": "store_id,store_region\n10,NA\n",
            "notes.txt": "hello",
        },
    )

    df = files.read_files(spark, f"{tmp_path}/sales.json")
    assert df.drop("_source_file").dtypes == [
        ("price", "double"),
        ("quantity", "bigint"),
        ("store_id", "bigint"),
    ]
    assert_rows_equal(
        sales.store_totals(sales.with_flat_margin(df)), [(10, 91.5, 36.6)]
    )
    assert_rows_equal(
        files.read_files(spark, f"{tmp_path}/*.csv").drop("_source_file"),
        [("10", "NA")],
    )
    with pytest.raises(ValueError, match="neither a CSV nor a JSON"):
        files.read_files(spark, f"{tmp_path}/notes.txt")


def test_batch_read_is_independent_of_file_partitioning(spark, tmp_path, session_conf):
    csv_contents = {
        f"{n}.csv": f"a,b\n{n},x\na,b\n" if n % 2 else f"\nb,a\nx,{n}\nb,a\n"
        for n in range(60)
    }
    records_df = files.read_files(
        spark, write_files(tmp_path, csv_contents), ".csv"
    ).select("a", "b")
    session_conf("spark.sql.files.maxPartitionBytes", "7")
    assert_rows_equal(
        records_df, [row for n in range(60) for row in [(str(n), "x"), ("a", "b")]]
    )


def test_document_ingest_overwrites_previous_snapshot(lake, tmp_path):
    first = {"products/a.json": '{"_id": "old"}', "notes/a.json": '{"old": 1}'}
    second = {
        "products/a.json": '{"_id": "p", "low_fat": 1, "undeclared": 1}',
        "notes/a.json": '{"n": 1}\n{"n": 1.5}',
    }
    for snapshot in (first, second):
        documents.ingest_documents(
            lake, FolderStore(write_files(tmp_path, snapshot)), ["products", "notes"]
        )

    assert get_run_outcomes(lake) == [("SUCCESS", 2), ("SUCCESS", 3)]
    assert lake.read("bronze_products").columns == [
        *schemas.PRODUCT.names,
        "_ingested_at",
        "_source",
    ]
    assert_rows_equal(
        lake.read("bronze_products").select("_id", "low_fat", "_source"),
        [("p", 1, "mongodb_products")],
    )
    assert_rows_equal(
        documents.build_field_report(lake.read("bronze_notes")), [("n", "double", 2)]
    )


def test_topic_jobs_resume_from_checkpoint(spark, lake, tmp_path):
    dataset = IncrementalDataset(spark, str(tmp_path))
    first_batch = [message(1, b'{"quantity": 1}'), message(2, b"cut")]
    for batch in (first_batch, [message(3, None), message(1, topic="inventory")], []):
        broker = dataset.deliver("topic_messages", batch).broker()
        assert topics.ingest_topics(lake, broker) == len(batch)
        assert topics.archive_topics(lake, broker, schemas.EVENT_SCHEMAS) == (
            len(batch),
            True,
        )
        topics.collect_dead_letters(lake, broker)

    assert_rows_equal(
        lake.read("bronze_orders").select("quantity"), [(1,), (None,), (None,)]
    )
    assert_rows_equal(
        lake.read("bronze_dead_letters").select("msg_offset", "msg_value"),
        [(2, b"cut"), (3, None)],
    )
    assert_rows_equal(
        topics.build_archive_report(lake, schemas.EVENT_SCHEMAS),
        [
            (1, "orders", 0, 2, 1, 2, 18),
            (2, "orders", 0, 1, 3, 3, 0),
            (2, "inventory", 0, 1, 1, 1, 2),
        ],
    )


def test_timed_out_runs_archive_each_message_exactly_once(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(runs, "_POLL_SECONDS", 0.02)
    dataset = IncrementalDataset(spark, str(tmp_path))
    for offset in range(4):
        dataset.deliver("topic_messages", [message(offset)])
    rate_limited_broker = FolderBroker(dataset.path("topic_messages"), batch_bytes=1)

    timeout_count = 0
    while not topics.archive_topics(
        lake, rate_limited_broker, ["orders"], max_seconds=0
    ).caught_up:
        timeout_count += 1
        assert not spark.streams.active
    assert timeout_count > 0
    assert_rows_equal(
        lake.read("bronze_orders_raw").select("msg_offset"),
        [(offset,) for offset in range(4)],
    )


def test_archiving_slow_backlog_stops_near_deadline_with_default_settings(
    spark, lake, tmp_path
):
    class SlowBroker(FolderBroker):
        def stream(self, *args):
            return (
                super()
                .stream(*args)
                .coalesce(1)
                .filter("reflect('java.lang.Thread', 'sleep', 2000L) <> ''")
            )

    dataset = IncrementalDataset(spark, str(tmp_path))
    for offset in range(12):
        dataset.deliver("topic_messages", [message(offset)])
    run = topics.archive_topics(
        lake, SlowBroker(dataset.path("topic_messages")), ["orders"], max_seconds=1
    )
    assert 1 <= run.rows <= 3 and not run.caught_up

    assert topics.archive_topics(lake, dataset.broker(), ["orders"]) == (
        12 - run.rows,
        True,
    )
    assert_rows_equal(
        lake.read("bronze_orders_raw").select("msg_offset"),
        [(offset,) for offset in range(12)],
    )


def test_dead_letter_replay_repairs_messages_idempotently(spark, lake, tmp_path):
    payloads = [
        b'{"quantity":1}',
        b'{"quantity":"2","store_id":"S-7"}',
        b'{"quantity":1.5,"store_id":"8"}',
        b"{",
    ]
    dataset = IncrementalDataset(spark, str(tmp_path)).deliver(
        "topic_messages", list(map(message, range(4), payloads))
    )
    topics.collect_dead_letters(lake, dataset.broker())
    assert replay.replay_dead_letters(lake) == 3
    replay.ingest_with_offsets(lake, dataset.broker())
    assert replay.replay_dead_letters(lake) == 0
    assert_rows_equal(
        replay.read_replayed_messages(lake).select(
            "msg_offset", "quantity", "store_id", "replay_status"
        ),
        [
            (0, 1, None, "clean"),
            (1, 2, 7, "repaired"),
            (2, None, 8, "partial"),
            (3, None, None, "unrepaired"),
        ],
    )


def test_published_events_are_appended_and_can_be_ingested(spark, lake, tmp_path):
    broker = FolderBroker(str(tmp_path))
    for stock_level in (1, 2):
        events_df = create_df(
            spark,
            schemas.INVENTORY_EVENT,
            [{"product_id": 7, "stock_level": stock_level}],
        )
        assert topics.publish_events(lake, broker, {"inventory": events_df}) == 1
        assert topics.ingest_topics(lake, broker) == 1
    assert_rows_equal(
        broker.read(spark).select("topic", "msg_key"), [("inventory", b"7")] * 2
    )
    assert_rows_equal(lake.read("bronze_inventory").select("stock_level"), [(1,), (2,)])


def test_kafka_broker_maps_topic_names_and_columns(spark):
    """The connector is mocked, so this only checks the options passed to it and the resulting schema."""
    broker = KafkaBroker(
        {"kafka.bootstrap.servers": "broker.example:9092"}, {"orders": "dev.orders"}
    )
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_df(
        spark, kafka_schema, [(b"k", b"v", "dev.orders", 3, 9, parse_utc("2026-01-01"))]
    )
    with mock.patch.object(
        DataStreamReader, "load", return_value=kafka_df
    ) as mock_load:
        messages_df = broker.stream(spark, "orders")
    assert messages_df.schema == schemas.MESSAGE
    expected_options = {
        "format": "kafka",
        "subscribe": "dev.orders",
        "startingOffsets": "earliest",
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()

    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        broker.publish("orders", messages_df)
    assert {
        "format": "kafka",
        "topic": "dev.orders",
        **broker.options,
    }.items() <= mock_save.call_args.kwargs.items()


def test_mongo_store_reads_requested_collection(spark):
    """The connector is mocked, so this only checks the options passed to it."""
    with mock.patch.object(DataFrameReader, "load") as mock_load:
        MongoStore({"database": "retail"}).read(spark, "notes", None)
    mock_load.assert_called_once_with(
        format="mongodb",
        schema=None,
        database="retail",
        collection="notes",
        sampleSize=10_000,
    )
