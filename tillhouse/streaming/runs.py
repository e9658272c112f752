"""Write streams to tables until they catch up or are stopped. Each run resumes from the stream's checkpoint."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.columns import create_empty_df
from tillhouse.lake.catalog import Partitioning
from tillhouse.lake.listing import many_small_files
from tillhouse.lake.scratch import scratch_scope
from tillhouse.lake.table import Table, Transform

Result = TypeVar("Result")

# Spark retains progress for the last 100 micro-batches, far more than can complete in one polling interval.
_POLL_SECONDS = 0.25
# Each stream writing to a table has a *flow* name that identifies its checkpoint. Most tables have just one flow.
_MAIN_FLOW = "stream"


class StreamRun(NamedTuple):
    """The number of rows a run wrote, and whether it processed all available input."""

    rows: int
    caught_up: bool


def load_name(batch_id: int, flow: str = _MAIN_FLOW) -> str:
    """Return the load id for a micro-batch, zero-padded to sort in batch order."""
    return f"{flow}-{batch_id:09d}"


def append_stream(
    stream: DataFrame, table: Table, max_seconds: float = float("inf")
) -> StreamRun:
    """Append the available rows through Spark's file sink, which is idempotent for replayed batches.

    The stream is stopped after ``max_seconds``, even mid-batch. The first batch always completes, so repeated runs
    eventually catch up. Sources for time-limited runs should therefore produce small batches.
    """
    deadline = time.monotonic() + max_seconds
    with many_small_files(table.spark):
        append_query = _AppendQuery(stream, table, live=False)
        try:
            while not (caught_up := append_query.query.awaitTermination(_POLL_SECONDS)):
                if append_query.stored() and time.monotonic() >= deadline:
                    break
        finally:
            append_query.query.stop()
    return StreamRun(sum(append_query.stored()), caught_up)


def for_each_load(
    stream: DataFrame,
    table: Table,
    store: Callable[[DataFrame, str], Result],
    flow: str = _MAIN_FLOW,
) -> list[Result]:
    """Call ``store`` with each available micro-batch and its load id, and return the results.

    A replayed batch keeps its load id. If no rows have ever arrived, ``store`` is called with an empty DataFrame so
    that the table is still created. Data that ``store`` materializes is released after each batch.
    """
    with many_small_files(table.spark):
        query, results = _start_foreach_batch(stream, table, store, flow, live=False)
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not table.exists():
        results.append(store(create_empty_df(table.spark, stream.schema), "empty"))
    return results


def merge_stream(
    changes_df: DataFrame,
    table: Table,
    combine: Transform,
    partitioning: Partitioning,
    find_affected: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Merge each available micro-batch into a table. See ``Table.merge``.

    The table itself serves as the streaming state. Spark's state store only evicts rows behind a watermark, and
    these jobs accept arbitrarily late data, so it would hold a second copy of the whole table on the executors.
    """
    for_each_load(
        changes_df,
        table,
        lambda batch_df, load_id: table.merge(
            load_id, batch_df, combine, partitioning, find_affected
        ),
    )


class LiveStreams:
    """Context manager that runs streaming queries on Spark's default trigger and stops them together.

    If one fails, the others are stopped and its error is raised by ``catch_up``, ``wait`` or on context exit.
    """

    def __init__(self) -> None:
        self._queries: list[StreamingQuery] = []
        self._appending: list[_AppendQuery] = []
        self._failure: Exception | None = None
        self._stopping = threading.Event()
        self._watcher = threading.Thread(target=self._watch, daemon=True)

    def __enter__(self) -> LiveStreams:
        self._watcher.start()
        return self

    def __exit__(self, kind: type | None, *_: object) -> None:
        self._stopping.set()
        self._watcher.join()
        self._stop_all()
        if kind is None:
            self._raise_failure()

    @property
    def appended_rows(self) -> int:
        """The total number of rows written by the streams started with ``append``."""
        return sum(sum(append_query.stored()) for append_query in self._appending)

    def append(self, stream: DataFrame, table: Table) -> None:
        """Start the long-running equivalent of ``append_stream``."""
        self._appending.append(_AppendQuery(stream, table, live=True))
        self._queries.append(self._appending[-1].query)

    def for_each_load(
        self,
        stream: DataFrame,
        table: Table,
        store: Callable[[DataFrame, str], Result],
        flow: str = _MAIN_FLOW,
    ) -> list[Result]:
        """Start the long-running equivalent of the module-level ``for_each_load``.

        The table exists on return, and the returned list is populated as batches complete.
        """
        if not table.exists():
            store(create_empty_df(table.spark, stream.schema), "empty")
        query, results = _start_foreach_batch(stream, table, store, flow, live=True)
        self._queries.append(query)
        return results

    def catch_up(self) -> None:
        """Block until each stream, in start order, has processed all available data."""
        for query in self._queries:
            query.processAllAvailable()
        self._raise_failure()

    def wait(self, seconds: float | None = None) -> None:
        """Block until ``seconds`` have elapsed, if given, or until a stream stops or fails."""
        self._watcher.join(seconds)
        self._raise_failure()

    def _watch(self) -> None:
        while not self._stopping.wait(4 * _POLL_SECONDS) and all(
            query.isActive for query in self._queries
        ):
            for append_query in self._appending:
                append_query.stored()
        # Capture the failure before stopping, because an interrupted query may report an error of its own.
        self._failure = next(
            filter(None, (query.exception() for query in self._queries)), None
        )
        self._stop_all()

    def _stop_all(self) -> None:
        for query in self._queries:
            query.stop()

    def _raise_failure(self) -> None:
        if self._failure:
            raise self._failure


class _AppendQuery:
    """A running streaming query that appends to a table through the file sink."""

    def __init__(self, stream: DataFrame, table: Table, live: bool) -> None:
        table.ensure_columns(stream.schema)
        writer = _writer(
            stream.observe("stored", F.count("*").alias("rows")),
            table,
            _MAIN_FLOW,
            live,
        )
        self.query = writer.format(table.register().format).toTable(table.name)
        self._rows_by_batch: dict[int, int] = {}

    def stored(self) -> list[int]:
        """Return the row count of each batch written so far. Must be polled before Spark evicts a batch's progress."""
        last_progress = self.query.lastProgress
        for progress in (
            self.query.recentProgress
            if last_progress and last_progress.batchId not in self._rows_by_batch
            else []
        ):
            if "stored" in progress.observedMetrics:
                self._rows_by_batch[progress.batchId] = progress.observedMetrics[
                    "stored"
                ]["rows"]
        return list(self._rows_by_batch.values())


def _start_foreach_batch(
    stream: DataFrame,
    table: Table,
    store: Callable[[DataFrame, str], Result],
    flow: str,
    live: bool,
) -> tuple[StreamingQuery, list[Result]]:
    results: list[Result] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            results.append(store(batch_df, load_name(batch_id, flow)))

    return (
        _writer(stream, table, flow, live)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start(),
        results,
    )


def _writer(stream: DataFrame, table: Table, flow: str, live: bool) -> DataStreamWriter:
    checkpoint = table.state / "checkpoints" / flow
    file_sink_log = table.location / "_spark_metadata"
    if not checkpoint.exists() and (
        table.holds(load_name(0, flow)) or file_sink_log.child_names()
    ):
        # Batch ids would restart at 0, and new rows would be skipped as replays.
        raise RuntimeError(
            f"{table.name} holds batches, but their checkpoint {checkpoint.uri} is missing"
        )
    writer = stream.writeStream.option("checkpointLocation", checkpoint.uri)
    return writer if live else writer.trigger(availableNow=True)
