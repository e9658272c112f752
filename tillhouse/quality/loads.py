"""Load reconciliation reports: row counts, late-arriving data, offset gaps and job run history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.lineage import INGESTED_AT
from tillhouse.functions.parsing import parse_columns
from tillhouse.functions.times import seconds_between, utc_day
from tillhouse.operators.rows import union_with_label
from tillhouse.operators.timelines import (
    BlockedTimeline,
    Timeline,
    apply_over_timelines,
)
from tillhouse.schemas import AUDIT_ENTRY

# Gap detection splits each topic partition into blocks of this many offsets, with one task per block.
OFFSETS_PER_BLOCK = 1 << 16


def load_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and loads per table and load date, with a running total per table and a daily total across tables."""
    load_times = union_with_label(
        "table_name", {name: df.select(INGESTED_AT) for name, df in tables.items()}
    )
    daily_counts = (
        load_times.groupBy("table_name", INGESTED_AT)
        .count()
        .groupBy("table_name", utc_day(INGESTED_AT).alias("load_date"))
        .agg(F.sum("count").alias("rows_loaded"), F.count("*").alias("loads"))
    )
    return daily_counts.select(
        "*",
        F.sum("rows_loaded")
        .over(Window.partitionBy("table_name").orderBy("load_date"))
        .alias("table_rows"),
        F.sum("rows_loaded")
        .over(Window.partitionBy("load_date"))
        .alias("all_tables_loaded"),
    )


def count_late_arrivals(
    tables: Mapping[str, DataFrame], business_time_cols: Mapping[str, str]
) -> DataFrame:
    """Count each table's rows by days between business date and ingestion, with the cumulative share arrived.

    ``business_time_cols`` maps each table to its date or timestamp column. Invalid values get a null ``days_late``.
    """

    def compute_delays(name: str) -> DataFrame:
        df = parse_columns(tables[name])
        time_col = business_time_cols[name]
        business_date = (
            F.col(time_col)
            if dict(df.dtypes)[time_col] == "date"
            else utc_day(time_col)
        )
        return df.select(
            F.datediff(utc_day(INGESTED_AT), business_date).alias("days_late")
        )

    all_delays = union_with_label(
        "table_name", {name: compute_delays(name) for name in tables}
    )
    counts = all_delays.groupBy("table_name", "days_late").agg(
        F.count("*").alias("row_count")
    )
    valid_count = F.sum(F.expr("IF(days_late IS NULL, NULL, row_count)"))
    table_window = Window.partitionBy("table_name")
    return counts.withColumn(
        "arrived_share",
        valid_count.over(table_window.orderBy("days_late"))
        / valid_count.over(table_window),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""
    partition_cols = ["topic", "msg_partition"]
    position_cols = ["msg_offset", "msg_timestamp"]
    # A topic has few partitions, so all of them are hot keys.
    timeline = BlockedTimeline(
        partition_cols,
        "msg_offset",
        block=F.expr(f"msg_offset DIV {OFFSETS_PER_BLOCK}"),
    )
    positions = messages.select(*partition_cols, *position_cols)
    after_gap = timeline.with_previous(
        positions, position_cols, where="msg_offset > previous.msg_offset + 1"
    )
    return after_gap.selectExpr(
        *partition_cols,
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous.msg_offset AS missing_count",
        "previous.msg_timestamp AS seen_before",
        "msg_timestamp AS seen_after",
    )


def build_run_history(audit_log: DataFrame) -> DataFrame:
    """Reconstruct job runs from an audit log without run IDs.

    Each outcome is assigned to the job's latest start at or before it. Any failure marks the run FAILED, and a run
    without an outcome is UNFINISHED. Identical log rows are deduplicated.
    """
    entries = audit_log.filter("status IN ('STARTED', 'SUCCESS', 'FAILED')").select(
        *AUDIT_ENTRY.names
    )
    runs = apply_over_timelines(entries, ["job_name"], "logged_at", _aggregate_runs)
    outcome = (
        F.when(F.isnotnull("failure"), "FAILED")
        .when(F.isnotnull("ended_at"), "SUCCESS")
        .otherwise("UNFINISHED")
    )
    return runs.select(
        "job_name",
        "started_at",
        outcome.alias("outcome"),
        "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
        F.expr("coalesce(records, 0) AS records_processed"),
        "failure.error_message",
    )


def _aggregate_runs(entries: DataFrame, timeline: Timeline) -> DataFrame:
    """Aggregate log entries by job and timestamp, then forward-fill the start time and aggregate by run."""
    per_timestamp = (
        entries.distinct()
        .groupBy("job_name", "logged_at")
        .agg(
            F.expr("max(logged_at) FILTER (WHERE status = 'STARTED') AS started_at"),
            F.expr("max(logged_at) FILTER (WHERE status <> 'STARTED') AS ended_at"),
            F.expr(
                "sum(records_processed) FILTER (WHERE status = 'SUCCESS') AS records"
            ),
            F.expr(
                "max(struct(logged_at, error_message)) FILTER (WHERE status = 'FAILED') AS failure"
            ),
        )
    )
    return (
        timeline.fill_forward(per_timestamp, "started_at")
        .filter("started_at IS NOT NULL")
        .groupBy("job_name", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("records").alias("records"),
            F.max("failure").alias("failure"),
        )
    )
