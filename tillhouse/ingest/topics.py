"""Topic jobs: decode messages into bronze, archive raw messages, collect dead letters and publish events."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import messages
from tillhouse.functions.lineage import with_source_lineage
from tillhouse.lake.audit import audited, with_run_numbers
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.scratch import observe_metrics
from tillhouse.operators.rows import union_all
from tillhouse.schemas import EVENT_SCHEMAS, MESSAGE
from tillhouse.session import run_concurrently
from tillhouse.sources.topics import Broker
from tillhouse.streaming.runs import StreamRun, append_stream

ARCHIVE_SOURCE = "confluent_kafka"

# Each topic's message key field, and the name of the key column in its archive table.
KEY_FIELDS = {"orders": "order_id", "inventory": "product_id"}
KEY_COLUMNS = {"orders": "order_key", "inventory": "product_key"}


def ingest_topics(lake: Lakehouse, broker: Broker) -> int:
    """Decode pending messages from both topics into ``bronze_<topic>`` and return the message count."""

    def ingest_topic(topic: str) -> int:
        return append_stream(
            stream_decoded_events(lake, broker, topic), lake.table(f"bronze_{topic}")
        ).rows

    with audited(lake, f"topic_ingestion_{lake.settings.environment}") as run:
        run.records_processed = sum(
            run_concurrently(
                lake.spark, [partial(ingest_topic, topic) for topic in EVENT_SCHEMAS]
            )
        )
    return run.records_processed


def stream_decoded_events(lake: Lakehouse, broker: Broker, topic: str) -> DataFrame:
    """Stream a topic's decoded events with bronze lineage columns."""
    events_df = messages.decode(broker.stream(lake.spark, topic), EVENT_SCHEMAS[topic])
    return with_source_lineage(events_df, f"kafka_{topic}")


def archive_topics(
    lake: Lakehouse, broker: Broker, topics: Iterable[str], max_seconds: float = 60
) -> StreamRun:
    """Append raw messages to ``bronze_<topic>_raw`` until caught up or ``max_seconds`` has elapsed.

    Each batch gets one task per core per minute of the time limit, so little work is in flight at the timeout.
    """
    cores = lake.spark.sparkContext.defaultParallelism
    tasks_per_batch = (
        max(int(cores * max_seconds / 60), 1) if math.isfinite(max_seconds) else None
    )
    with audited(lake, "raw_topic_ingestion") as run:

        def archive_topic(topic: str) -> StreamRun:
            raw_df = messages.select_raw_messages(
                broker.stream(lake.spark, topic, tasks_per_batch), _key_column(topic)
            )
            archive_df = with_source_lineage(raw_df, ARCHIVE_SOURCE).withColumn(
                "_run_id", F.lit(run.run_id)
            )
            return append_stream(
                archive_df, lake.table(f"bronze_{topic}_raw"), max_seconds
            )

        results = run_concurrently(
            lake.spark, [partial(archive_topic, topic) for topic in topics]
        )
        run.records_processed = sum(result.rows for result in results)
    return StreamRun(run.records_processed, all(result.caught_up for result in results))


def read_archived_messages(
    lake: Lakehouse, topics: Iterable[str] = EVENT_SCHEMAS
) -> DataFrame:
    """Return the archived messages in the broker's message schema."""

    def read_archive(topic: str) -> DataFrame:
        binary_columns = {
            "msg_key": F.col(_key_column(topic)).cast("binary"),
            "msg_value": F.col("payload").cast("binary"),
        }
        return (
            lake.read(f"bronze_{topic}_raw")
            .withColumns(binary_columns)
            .select(*MESSAGE.names)
        )

    return union_all(map(read_archive, topics))


def build_archive_report(lake: Lakehouse, topics: Iterable[str]) -> DataFrame:
    """Report the archived offset range per run, topic and partition. Run numbers come from the audit log."""
    archive_df = union_all(
        lake.read(f"bronze_{topic}_raw") for topic in topics
    ).withColumnRenamed("_run_id", "run_id")
    stats_df = archive_df.groupBy("run_id", "topic", "msg_partition").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.expr("coalesce(sum(octet_length(payload)), 0) AS value_bytes"),
    )
    return with_run_numbers(lake, stats_df).select(
        "run_no", *stats_df.drop("run_id").columns
    )


def collect_dead_letters(lake: Lakehouse, broker: Broker) -> int:
    """Append malformed messages, which decode to nulls, to ``bronze_dead_letters`` and return the message count."""

    def stream_malformed_messages(topic: str) -> DataFrame:
        malformed_df = messages.find_malformed_messages(
            broker.stream(lake.spark, topic), EVENT_SCHEMAS[topic]
        )
        return with_source_lineage(malformed_df, f"kafka_{topic}")

    with audited(lake, "dead_letter_collection") as run:
        dead_letters_df = union_all(map(stream_malformed_messages, EVENT_SCHEMAS))
        run.records_processed = append_stream(
            dead_letters_df, lake.table("bronze_dead_letters")
        ).rows
    return run.records_processed


def publish_events(
    lake: Lakehouse, broker: Broker, events_by_topic: Mapping[str, DataFrame]
) -> int:
    """Publish each topic's events as keyed JSON messages and return the message count."""

    def publish_topic(topic: str) -> int:
        encoded_df, observation = observe_metrics(
            messages.encode(
                events_by_topic[topic], EVENT_SCHEMAS[topic], KEY_FIELDS[topic]
            )
        )
        broker.publish(topic, encoded_df)
        return observation.get["rows"]

    with audited(lake, f"event_publishing_{lake.settings.environment}") as run:
        run.records_processed = sum(
            run_concurrently(
                lake.spark, [partial(publish_topic, topic) for topic in events_by_topic]
            )
        )
    return run.records_processed


def _key_column(topic: str) -> str:
    return KEY_COLUMNS.get(topic, "message_key")
