"""File listing and batching settings for directories with many files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.session import preferring
from tillhouse.settings import Settings


def file_stream_options(
    batch_bytes: int = Settings.batch_bytes, batch_files: int | None = None
) -> dict[str, str]:
    """Return file stream options that limit batches by file count (or bytes if unset) and never skip old files."""
    limit = (
        {"maxFilesPerTrigger": str(batch_files)}
        if batch_files
        else {"maxBytesPerTrigger": str(batch_bytes)}
    )
    return {**limit, "maxFileAge": "36500d"}


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark to list and read many small files with fewer tasks.

    By default, Spark launches one listing task per file in a batch, then reads at most 32 files per task.
    Thousands of small uploads would launch thousands of tasks and produce output files that are nearly as small.
    """
    listing_tasks = max(spark.sparkContext.defaultParallelism, 16)
    with (
        preferring(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_tasks,
        ),
        preferring(spark, "spark.sql.files.openCostInBytes", 512 << 10),
    ):
        yield
