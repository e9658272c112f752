"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.lake import scratch
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.skew import HotKeys
from tillhouse.session import preferring

# Smaller groups are never worth splitting, however skewed the data is.
MIN_SPLIT_ROWS = 500
# Several copies of each batch are held off-heap during the round trip to Python.
_ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Read a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.expr(f"make_valid_utf8(coalesce(CAST({quoted(name)} AS STRING), ''))")


def text_digest(name: str = "text") -> Column:
    """Return the SHA-256 digest of a text column. Used as the join key, since ids may be null or duplicated."""
    return F.expr(f"unhex(sha2(coalesce(CAST({quoted(name)} AS STRING), ''), 256))")


def level_of(name: str) -> Column:
    """Encode a categorical column as a null-safe join key, treating null as its own category."""
    return F.expr(f"coalesce(concat('=', CAST({quoted(name)} AS STRING)), '')")


def draw(seed: str, *names: str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seed and the column values.

    Unlike ``rand``, it is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *map(quoted, names)), 11
    ) / float(1 << 53)


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Spark would otherwise re-evaluate it inside a lambda."""
    return F.get(F.transform(F.array(value), func), 0)


class PassthroughFrame:
    """Passes input columns through an operator under positional aliases to avoid name collisions.

    Attributes:
        rows: The aliased input columns, followed by the named working columns.
        columns: The positional aliases.
    """

    def __init__(self, table: DataFrame, **working_cols: Column) -> None:
        self._names = table.columns
        self.columns = [f"_carried_{position}" for position in range(len(self._names))]
        self.rows = table.select("*", *working_cols.values()).toDF(
            *self.columns, *working_cols
        )

    def restore(self, rows: DataFrame, **output_cols: Column) -> DataFrame:
        """Restore the input column names and append ``output_cols``, replacing input columns of the same name."""
        input_cols = (
            F.col(alias).alias(name)
            for alias, name in zip(self.columns, self._names)
            if name.lower() not in output_cols
        )
        return rows.select(
            *input_cols, *(column.alias(name) for name, column in output_cols.items())
        )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, but without shuffling a hot key to one task.

    Regular keys use a window. Hot keys use map-side partial aggregation and are joined back. Keys must not be null.
    ``rows`` is scanned more than once, unless ``max_rows``, an upper bound on its row count, fits in a single task.
    """
    window_cols = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    fits_one_task = max_rows is not None and max_rows < scratch.ROWS_PER_TASK
    if fits_one_task or not (hot_keys := HotKeys(rows, keys, MIN_SPLIT_ROWS)):
        return rows.withColumns(window_cols)
    regular_rows, hot_rows = hot_keys.separate(rows)
    hot_aggregates = hot_rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return regular_rows.withColumns(window_cols).unionByName(
        lookup_join(hot_rows, hot_aggregates, keys)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already configures a limit.

    The setting is not restored, because an operator's result is evaluated lazily after the operator returns.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each job and cap the Arrow batch size. Use when all results are materialized."""
    limit_arrow_batch_size(spark)
    with preferring(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield
