"""Slowly changing dimension (SCD) Type 2 histories: one row per entity version, built from point-in-time states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null_sql, quoted
from tillhouse.operators.rows import latest_per_key
from tillhouse.operators.skew import HotKeys

START_AT = "__start_at"
END_AT = "__end_at"


def build_scd2(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tie_break: Sequence[str] = (),
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Build SCD Type 2 versions, valid from ``__start_at`` (inclusive) to ``__end_at`` (exclusive).

    Args:
        df: Entity states. Rows with a null key or sequence value are dropped.
        keys: Columns that identify an entity.
        sequence_by: Column that orders an entity's states. Input row order does not matter.
        tie_break: Columns that break ties between states with the same key and sequence value. The greatest is kept.
        tracked: Columns whose changes start a new version, using null-safe comparison. Defaults to all.
    """
    prepared = deduplicate_hot_keys(df, keys, sequence_by, tie_break)
    return collapse_to_versions(
        deduplicate_states(prepared, keys, sequence_by, tie_break),
        keys,
        sequence_by,
        tracked,
    )


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], sequence_by: str, tie_break: Sequence[str]
) -> DataFrame:
    """Deduplicate hot keys to avoid a skewed shuffle, and drop rows with a null key or sequence value.

    A key can only be hot if many of its rows share a sequence value, e.g. when documents share a placeholder id.
    Aggregating those duplicates first leaves one row per snapshot, as for any other key.
    """
    valid_df = df.filter(all_not_null_sql(*keys, sequence_by))
    hot_keys = HotKeys(valid_df, keys)
    regular_df, hot_df = hot_keys.separate(valid_df)
    return (
        regular_df.unionByName(latest_per_key(hot_df, [*keys, sequence_by], tie_break))
        if hot_keys
        else valid_df
    )


def deduplicate_states(
    df: DataFrame, keys: Sequence[str], sequence_by: str, tie_break: Sequence[str]
) -> DataFrame:
    """Keep one state per key and sequence value. Later windows with the same ordering reuse this shuffle and sort."""
    other_cols = [
        quoted(name)
        for name in df.columns
        if name not in (*keys, sequence_by, *tie_break)
    ]
    window = Window.partitionBy(*keys).orderBy(sequence_by, *tie_break, *other_cols)
    is_superseded = F.lead(sequence_by).over(window).eqNullSafe(F.col(sequence_by))
    return (
        df.withColumn("_outranked", is_superseded)
        .filter("NOT _outranked")
        .drop("_outranked")
    )


def collapse_to_versions(
    states: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Collapse each key's consecutive unchanged states into versions. Expects the output of ``deduplicate_states``.

    A version takes all its values from its first state. A key's absence from a snapshot does not close its version.
    """
    columns = [name for name in states.columns if name != sequence_by]
    window = Window.partitionBy(*keys).orderBy(sequence_by)
    state = F.struct(*map(quoted, tracked or columns))
    changes = states.withColumn(
        "_repeats", state.eqNullSafe(F.lag(state).over(window))
    ).filter("NOT _repeats")
    validity_cols = F.col(sequence_by).alias(START_AT), F.lead(sequence_by).over(
        window
    ).alias(END_AT)
    return changes.select(*map(quoted, columns), *validity_cols)


def states_at(
    history: DataFrame, lookup_times: DataFrame, keys: Sequence[str], sequence_by: str
) -> DataFrame:
    """Return the state in ``history`` as of each distinct key and time in ``lookup_times``."""
    is_valid = f"{sequence_by} >= {START_AT} AND ({sequence_by} < {END_AT} OR {END_AT} IS NULL)"
    return (
        history.join(lookup_times.distinct(), list(keys))
        .filter(is_valid)
        .drop(START_AT, END_AT)
    )


def versions_to_states(history: DataFrame, sequence_by: str) -> DataFrame:
    """Convert each version back to its initial state row."""
    return history.drop(END_AT).withColumnRenamed(START_AT, sequence_by)


def open_versions(history: DataFrame) -> DataFrame:
    """Return each key's current version."""
    return history.filter(f"{END_AT} IS NULL")
