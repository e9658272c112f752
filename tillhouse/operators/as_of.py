"""As-of (point-in-time) joins, which match each row to the values in effect for its key at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null_sql
from tillhouse.functions.times import utc_day
from tillhouse.operators.history import END_AT, START_AT, build_scd2
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.operators.skew import HotKeys
from tillhouse.operators.timelines import BlockedTimeline, hourly_block


def join_as_of_day(
    df: DataFrame, date_col: str, snapshots: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest snapshot document on or before each row's ``date_col``.

    Also adds ``valid_from``, the date the value took effect, or null if the key had no document yet. Snapshots are
    collapsed to one validity interval per change, so a key has at most one per day and usually only a few in total.
    """
    documents = snapshots.select(key, "snapshot_at", "_id", value_col)
    versions = build_scd2(
        documents, [key], "snapshot_at", tie_break=["_id"], tracked=[value_col]
    )
    intervals = versions.select(
        key,
        value_col,
        utc_day(START_AT).alias("valid_from"),
        utc_day(END_AT).alias("_valid_to"),
    )
    in_interval = (
        f"{date_col} >= valid_from AND ({date_col} < _valid_to OR _valid_to IS NULL)"
    )
    return lookup_join(
        df, intervals.filter("NOT valid_from <=> _valid_to"), [key], where=in_interval
    ).drop("_valid_to")


def join_as_of_time(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the value columns of the key's latest event at or before each row's ``time_col``, or nulls if none exists.

    Timestamp ties are broken by the greatest values. Both sides may be large and share hot keys: they are unioned
    into one timeline, so the cost scales with the sum of their sizes rather than the product.
    """
    key_time_cols = [*keys, time_col]
    values = F.struct(*(name for name in events.columns if name not in key_time_cols))
    events = events.filter(all_not_null_sql(*key_time_cols)).select(
        *key_time_cols, values.alias("_event")
    )
    hot_keys = HotKeys(union_all([df, events]), keys)
    (regular_df, hot_df), (regular_events, hot_events) = hot_keys.separate(
        df
    ), hot_keys.separate(events)
    joined = _join_with_window(regular_df, regular_events, keys, time_col)
    return (
        joined.unionByName(
            _join_by_distinct_timestamp(hot_df, hot_events, keys, time_col)
        )
        if hot_keys
        else joined
    )


def _join_with_window(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Union rows with events and forward-fill event values per key. Events sort first on timestamp ties."""
    window = Window.partitionBy(*keys).orderBy(time_col, F.asc_nulls_last("_event"))
    last_event = F.last("_event", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = union_all([df, events]).withColumn("_answer", last_event)
    return timeline.filter("_event IS NULL").select(*df.columns, "_answer.*")


def _join_by_distinct_timestamp(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Resolve each distinct key and timestamp once, so even heavily duplicated rows cannot overload a task."""
    key_time_cols = [*keys, time_col]
    lookup_times = df.filter(all_not_null_sql(*key_time_cols)).select(
        *key_time_cols, F.lit(True).alias("_asked")
    )
    timeline = (
        union_all([lookup_times, events])
        .groupBy(*key_time_cols)
        .agg(F.max("_asked").alias("_asked"), F.max("_event").alias("_event"))
    )
    filled = BlockedTimeline(keys, time_col, hourly_block(time_col)).fill_forward(
        timeline, "_event"
    )
    return lookup_join(
        df,
        filled.filter("_asked AND _event IS NOT NULL").select(
            *key_time_cols, "_event.*"
        ),
        key_time_cols,
    )
