"""SparkSession creation, temporary config overrides and concurrent job execution."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Results do not depend on these settings, so the library also works with an externally created session.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 12

# Reference counts for the active config overrides set by ``preferring``.
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_override_lock = threading.Lock()


def build_session(
    name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a performance setting, unless the user has set it explicitly.

    Contexts may overlap across threads. The override is removed when the last one exits.
    """
    with _conf_override_lock:
        should_override = (
            _conf_override_counts[spark, name] > 0 or spark.conf.get(name, None) is None
        )
        if should_override:
            _conf_override_counts[spark, name] += 1
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if should_override:
            with _conf_override_lock:
                _conf_override_counts[spark, name] -= 1
                if not _conf_override_counts[spark, name]:
                    del _conf_override_counts[spark, name]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run jobs concurrently and return their results in input order.

    Exceptions are raised only after all jobs finish, so a failure leaves no streaming query running.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, _with_job_group(spark, job)) for job in jobs
        ]
    return [future.result() for future in futures]


def _with_job_group(
    spark: SparkSession, job: Callable[[], Result]
) -> Callable[[], Result]:
    """Wrap a job to inherit the calling thread's job group and tags, so that cancellation propagates to it."""
    decorator = inheritable_thread_target(spark)
    return decorator(job) if callable(decorator) else job
