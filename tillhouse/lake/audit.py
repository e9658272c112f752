"""Audit logging for job run times, statuses and data quality metrics."""

from __future__ import annotations

import logging
import traceback
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators.rules import unpivot_rule_counts
from tillhouse.settings import Rules

log = logging.getLogger(__name__)


@dataclass
class Run:
    """A single job run. The job adds the number of rows it writes to ``records_processed``.

    ``records_settled`` counts committed rows, which a retry would not count again if the run fails.
    """

    job_name: str
    run_id: str
    records_processed: int = 0
    records_settled: int = 0


@contextmanager
def audited(lake: Lakehouse, job_name: str) -> Iterator[Run]:
    """Log STARTED, then SUCCESS with the run's row count or FAILED with the traceback. Exceptions are re-raised.

    A run that fails after committing some rows (``records_settled``) first logs a SUCCESS entry for those rows.
    """
    run = Run(job_name, uuid.uuid4().hex)
    _log_status(lake, run, "STARTED")
    try:
        yield run
    except Exception:
        try:
            if run.records_settled:
                _log_status(lake, run, "SUCCESS", records=run.records_settled)
            _log_status(lake, run, "FAILED", error=traceback.format_exc())
        except Exception:
            log.exception("could not record the failure of %s", job_name)
        raise
    _log_status(lake, run, "SUCCESS", records=run.records_processed)


def with_run_numbers(lake: Lakehouse, df: DataFrame) -> DataFrame:
    """Add ``run_no`` by joining on ``run_id``. Each job's runs are numbered from 1 in order of start time."""
    run_starts_df = lake.read("audit_log").filter("status = 'STARTED'")
    run_no = F.row_number().over(
        Window.partitionBy("job_name").orderBy("logged_at", "run_id")
    )
    return df.join(run_starts_df.select("run_id", run_no.alias("run_no")), "run_id")


def record_rule_counts(
    lake: Lakehouse, dataset: str, load_id: str, rules: Rules, counts: dict[str, int]
) -> None:
    """Write a load's pass and fail counts per rule. ``counts`` holds the ``rows`` total and each rule's pass count."""
    if not rules:
        return
    totals_df = _create_single_row_df(lake).select(
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items())
    )
    metrics_df = unpivot_rule_counts(totals_df, dataset, rules)
    audit_df = metrics_df.withColumns(
        {"load": F.lit(load_id), "measured_at": F.current_timestamp()}
    )
    lake.table("audit_rule_metrics").append(f"{dataset}-{load_id}", audit_df)


def _log_status(
    lake: Lakehouse, run: Run, status: str, records: int = 0, error: str | None = None
) -> None:
    log.info("%s %s (%d records)", run.job_name, status, records)
    entry_df = _create_single_row_df(lake).select(
        F.lit(run.job_name).alias("job_name"),
        F.current_timestamp().alias("logged_at"),
        F.lit(status).alias("status"),
        F.lit(records).cast("long").alias("records_processed"),
        F.lit(error).cast("string").alias("error_message"),
        F.lit(run.run_id).alias("run_id"),
    )
    lake.table("audit_log").append(f"{run.run_id}-{status}", entry_df)


def _create_single_row_df(lake: Lakehouse) -> DataFrame:
    return lake.spark.range(1, numPartitions=1)
