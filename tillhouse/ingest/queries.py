"""Ingestion jobs that run directly on a directory of raw tables. Each returns the data it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.lineage import SOURCE, drop_lineage
from tillhouse.ingest import csv_strict, replay, topics
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.scratch import create_scratch_folder
from tillhouse.operators.rows import union_all
from tillhouse.retail_data import RawData
from tillhouse.sources.files import explode_file_lines
from tillhouse.sources.topics import FolderBroker


def topic_decoded_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the orders and inventory topics and return the decoded messages."""
    lake = Lakehouse.temporary(spark)
    topics.ingest_topics(lake, RawData(spark, data_dir).broker())
    bronze_df = union_all([lake.read("bronze_orders"), lake.read("bronze_inventory")])
    return bronze_df.select(SOURCE, *drop_lineage(bronze_df).columns)


def topic_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the orders topic in time-limited runs until caught up, and return the raw messages."""
    lake = Lakehouse.temporary(spark)
    broker = RawData(spark, data_dir).broker()
    caught_up = False
    while not caught_up:
        caught_up = topics.archive_topics(lake, broker, ["orders"]).caught_up
    utf8_columns = (
        F.make_valid_utf8(name).alias(name) for name in ("order_key", "payload")
    )
    return lake.read("bronze_orders_raw").select(
        *utf8_columns, "topic", "msg_partition", "msg_offset", SOURCE
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that cannot be fully decoded, with the failure reason."""
    lake = Lakehouse.temporary(spark)
    topics.collect_dead_letters(lake, RawData(spark, data_dir).broker())
    return lake.read("bronze_dead_letters").selectExpr(
        "topic",
        "msg_partition",
        "msg_offset",
        "reason",
        "bad_fields",
        "make_valid_utf8(STRING(msg_value)) AS payload",
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed messages in place and return all messages with their replay status. Replay is idempotent."""
    lake = Lakehouse.temporary(spark)
    broker = RawData(spark, data_dir).broker()
    replay.ingest_with_offsets(lake, broker)
    topics.collect_dead_letters(lake, broker)
    for _ in range(2):
        replay.replay_dead_letters(lake)
    return replay.read_replayed_messages(lake)


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order and inventory events and return the messages read back from their topics."""
    raw_data = RawData(spark, data_dir)
    broker = FolderBroker(create_scratch_folder(spark).uri)
    events_by_topic = {
        "orders": raw_data.read("order_events"),
        "inventory": raw_data.read("inventory_events"),
    }
    topics.publish_events(Lakehouse.temporary(spark), broker, events_by_topic)
    return broker.read(spark).selectExpr(
        "topic", "STRING(msg_key) AS msg_key", "STRING(msg_value) AS msg_value"
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header validation result and loaded record count for each landed CSV file."""
    lake = Lakehouse.temporary(spark)
    csv_strict.ingest_csv_strictly(
        lake, explode_file_lines(RawData(spark, data_dir).stream("landing_files"))
    )
    return csv_strict.build_header_report(lake)
