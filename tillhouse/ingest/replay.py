"""Repair dead letters and upsert them over their null-filled rows.

The regular bronze tables are append-only because silver streams from them. Replay therefore uses a separate table per
topic, ``bronze_<topic>_positioned``, with one row per broker partition and offset, partitioned by arrival time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import messages
from tillhouse.functions.columns import all_not_null_sql
from tillhouse.functions.times import utc_day_sql
from tillhouse.lake.audit import audited
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.table import Table
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.rows import latest_per_key, union_all
from tillhouse.schemas import EVENT_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.topics import Broker
from tillhouse.streaming.runs import for_each_load

REPLAY_OUTCOMES_TABLE = "audit_replay_outcomes"
_OFFSET_KEY = ("topic", "msg_partition", "msg_offset")
_ENVELOPE_COLUMNS = (*_OFFSET_KEY, "msg_timestamp")


def ingest_with_offsets(lake: Lakehouse, broker: Broker) -> None:
    """Decode and upsert pending messages from both topics with their offsets, preserving previously repaired rows."""

    def ingest_topic(topic: str) -> None:
        events_df = messages.decode(
            broker.stream(lake.spark, topic),
            EVENT_SCHEMAS[topic],
            keep=_ENVELOPE_COLUMNS,
        )
        for_each_load(
            events_df.withColumn("replayed", F.lit(False)),
            _get_bronze_table(lake, topic),
            partial(_upsert_messages, lake, topic),
        )

    with audited(lake, "positioned_topic_ingestion"):
        run_concurrently(
            lake.spark, [partial(ingest_topic, topic) for topic in EVENT_SCHEMAS]
        )


def replay_dead_letters(lake: Lakehouse) -> int:
    """Repair unprocessed dead letters with ``messages.repair_messages`` and return the number attempted.

    Each outcome is recorded with the original bytes. Only the arrival-time partitions containing repaired messages
    are rewritten. A dead letter with an incomplete offset key gets an outcome but cannot be matched to a row.
    """
    outcomes_table = lake.table(REPLAY_OUTCOMES_TABLE)

    def replay_batch(dead_letters_df: DataFrame, load: str) -> int:
        outcome_dfs = (
            messages.repair_messages(
                dead_letters_df.filter(F.col("topic") == name), event_schema
            )
            for name, event_schema in EVENT_SCHEMAS.items()
        )
        attempted_count = outcomes_table.append(load, union_all(outcome_dfs))["rows"]
        repaired_df = outcomes_table.read_load(load).filter(
            f"replay_status <> 'unrepaired' AND {all_not_null_sql(*_OFFSET_KEY)}"
        )
        for topic, schema in EVENT_SCHEMAS.items():
            updates_df = repaired_df.filter(F.col("topic") == topic).selectExpr(
                *_ENVELOPE_COLUMNS, *schema.names, "true AS replayed"
            )
            _upsert_messages(lake, topic, updates_df, f"replay-{load}")
        return attempted_count

    with audited(lake, "dead_letter_replay") as run:
        run.records_processed = sum(
            for_each_load(
                lake.stream("bronze_dead_letters"), outcomes_table, replay_batch
            )
        )
    return run.records_processed


def read_replayed_messages(lake: Lakehouse) -> DataFrame:
    """Return the stored messages of both topics with their ``replay_status`` (``clean`` if no repair was needed)."""
    bronze_df = union_all(
        _get_bronze_table(lake, topic).read() for topic in EVENT_SCHEMAS
    ).drop("msg_timestamp", "replayed")
    statuses_df = lake.read(REPLAY_OUTCOMES_TABLE).select(*_OFFSET_KEY, "replay_status")
    return lookup_join(bronze_df, statuses_df, _OFFSET_KEY).fillna(
        {"replay_status": "clean"}
    )


def _upsert_messages(lake: Lakehouse, topic: str, rows: DataFrame, load: str) -> None:
    def deduplicate_by_offset(combined_df: DataFrame) -> DataFrame:
        has_offset_key = all_not_null_sql(*_OFFSET_KEY)
        return latest_per_key(
            combined_df.filter(has_offset_key), _OFFSET_KEY, ["replayed"]
        ).unionByName(combined_df.filter(f"NOT ({has_offset_key})"))

    _get_bronze_table(lake, topic).merge(
        load, rows, deduplicate_by_offset, lake.by_period(utc_day_sql("msg_timestamp"))
    )


def _get_bronze_table(lake: Lakehouse, topic: str) -> Table:
    return lake.table(
        f"bronze_{topic}_positioned",
        f"One row per position in the {topic} topic, with repairs applied.",
    )
