"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.lake.paths import TempFolder, SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Number of narrow rows needed to justify the overhead of an extra task and output file.
ROWS_PER_TASK = 250_000

_folders: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()
_scope: ContextVar[list[TempFolder]] = ContextVar("scratch scope")


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """Create a scratch directory under the cluster's checkpoint directory. It is deleted on application exit."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    folder = TempFolder(SharedPath(spark, base_dir).qualified(), "tillhouse")
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete all data that this thread materialized within the block.

    Yields a function that retains a materialized DataFrame by transferring it to the parent scope.
    """
    parent_folders, scope_folders = _scope.get([]), []

    def retain(df: DataFrame) -> DataFrame:
        scope_folders.remove(_folders[df])
        parent_folders.append(_folders[df])
        return df

    token = _scope.set(scope_folders)
    try:
        yield retain
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (as ``rows``) and ``metrics`` during the next write."""
    observation = Observation()
    return rows.observe(observation, *build_metric_columns(**metrics)), observation


def build_metric_columns(**metrics: Column) -> list[Column]:
    """Return a row count aliased as ``rows``, followed by each aggregate aliased to its keyword."""
    return [
        F.count("*").alias("rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage and gives the optimizer the actual size instead of an estimate, which matters in loops.
    The files are deleted on ``release``, or when the current ``scratch_scope`` or the application exits.
    """
    folder = create_scratch_folder(rows.sparkSession)
    _scope.get([]).append(folder)
    rows.write.parquet((folder / "rows").uri)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        (folder / "rows").uri
    )
    _folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect the row count and ``metrics`` in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _folders.pop(df).remove()


def limit_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to a partition count suited to about ``row_count`` narrow rows. A single partition avoids shuffles."""
    return rows.coalesce(row_count // ROWS_PER_TASK + 1)
