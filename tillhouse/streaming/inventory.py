"""Streaming jobs that maintain tables from bronze inventory events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null_sql
from tillhouse.functions.parsing import parse_columns, filter_parsed
from tillhouse.functions.times import trunc_to_month, utc_day, utc_day_sql
from tillhouse.lake.catalog import Partitioning
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.scratch import materialize
from tillhouse.lake.table import Table
from tillhouse.operators.lookup import Lookup, lookup_join
from tillhouse.operators.rows import latest_per_key, union_all, union_with_label
from tillhouse.operators.timelines import Timeline, apply_over_timelines
from tillhouse.plans.stock import (
    IS_LOW_STOCK,
    READING_ORDER,
    STORE_PRODUCT_KEYS,
    get_latest_readings,
    filter_valid_readings,
)
from tillhouse.streaming.runs import for_each_load, load_name


def track_positions(lake: Lakehouse, inventory_df: DataFrame) -> DataFrame:
    """Upsert the latest reading per store and product, with a reorder flag, and return the table.

    Rows are partitioned by the period of that reading. Stale and duplicate readings are filtered out before the
    merge, so a batch rewrites only the old and new partitions of the updated keys and leaves the rest untouched.
    """
    table = lake.table("gold_inventory_position")
    partitioning = lake.by_period(utc_day_sql("event_timestamp"))

    def get_latest_positions(df: DataFrame) -> DataFrame:
        return get_latest_readings(df.drop("needs_reorder")).withColumn(
            "needs_reorder", F.expr(IS_LOW_STOCK)
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        if not table.exists():
            table.replace(get_latest_positions(batch_df), partitioning, load_id)
            return
        table.recover()
        batch_lookup = Lookup(get_latest_readings(batch_df), STORE_PRODUCT_KEYS)
        reading = F.struct(*READING_ORDER)
        existing_df = batch_lookup.attach(table.read(), "left_semi").select(
            *STORE_PRODUCT_KEYS, reading.alias("stored")
        )
        updates_df = batch_lookup.table.join(
            existing_df, list(STORE_PRODUCT_KEYS), "left"
        ).filter(F.isnull("stored") | (reading > F.col("stored")))
        updates_df = materialize(updates_df)
        replaced_df = updates_df.filter("stored IS NOT NULL").select(
            "stored.event_timestamp"
        )
        table.merge(
            load_id,
            updates_df.drop("stored"),
            get_latest_positions,
            partitioning,
            lambda *_: replaced_df,
        )

    for_each_load(filter_valid_readings(inventory_df), table, write_batch)
    return table.read()


def raise_reorder_alerts(lake: Lakehouse, inventory_df: DataFrame) -> DataFrame:
    """Record an alert each time a stock level falls to its reorder threshold, and return the table.

    Whether a reading triggers an alert depends on the previous one in event time, which may arrive later. Readings
    are therefore persisted too, and each batch evaluates its own readings and their immediate successors. It reads
    only the months in the batch, plus the first and last reading per store and product of every other month.
    """
    readings_table = lake.table("silver_alert_readings")
    alerts_table = lake.table("gold_reorder_alerts")
    partitioning = lake.by_period(utc_day_sql("alert_at"))

    def merge_alerts(df: DataFrame) -> DataFrame:
        # Existing alerts have a null is_alert, so a re-evaluated row replaces or retracts them.
        return (
            latest_per_key(df, [*STORE_PRODUCT_KEYS, "alert_at"], ["is_alert"])
            .filter("is_alert IS NOT FALSE")
            .drop("is_alert")
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        months = list(
            readings_table.append(
                load_id, batch_df, "month", months=F.collect_set("month")
            )["months"]
        )
        new_df = readings_table.read_load(load_id).withColumn("is_new", F.lit(True))
        if not alerts_table.exists():
            alerts_table.replace(
                _flag_alerts(new_df).filter("is_alert").drop("is_alert"),
                partitioning,
                load_id,
            )
            return
        history_df = readings_table.read_sections(months).unionByName(
            _monthly_boundary_readings(
                lake, readings_table, alerts_table.applied_loads()
            )
        )
        context_df = lookup_join(
            history_df,
            new_df.select(*STORE_PRODUCT_KEYS).distinct(),
            STORE_PRODUCT_KEYS,
            "left_semi",
        )
        alerts_table.merge(
            load_id,
            materialize(_flag_alerts(union_all([new_df, context_df]))),
            merge_alerts,
            partitioning,
        )

    month = F.unix_date(trunc_to_month(utc_day("event_timestamp")))
    for_each_load(
        filter_valid_readings(inventory_df).withColumn("month", month),
        alerts_table,
        write_batch,
    )
    return alerts_table.read()


def _monthly_boundary_readings(
    lake: Lakehouse, readings_table: Table, load_ids: Sequence[str]
) -> DataFrame:
    """Return the first and last reading per store, product and month, after merging any unapplied ``load_ids``."""

    def get_boundary_readings(df: DataFrame) -> DataFrame:
        reading = F.struct(*READING_ORDER)
        first_reading = F.max_by(
            reading, F.struct(-F.unix_micros("event_timestamp"), reading)
        )
        boundaries_df = df.groupBy(*STORE_PRODUCT_KEYS, "month").agg(
            F.array_distinct(F.array(first_reading, F.max(reading))).alias("both")
        )
        return boundaries_df.select(*STORE_PRODUCT_KEYS, "month", F.inline("both"))

    boundary_table = lake.table("silver_edge_readings")
    for load_id in sorted(set(load_ids) - set(boundary_table.applied_loads())):
        boundary_table.merge(
            load_id,
            readings_table.read_load(load_id),
            get_boundary_readings,
            Partitioning("month_no", "month"),
        )
    return boundary_table.read()


def _flag_alerts(readings_df: DataFrame) -> DataFrame:
    """Compute ``is_alert`` for each reading flagged ``is_new`` and for its immediate successor."""

    def evaluate_alerts(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated_df = df.groupBy(*STORE_PRODUCT_KEYS, "event_timestamp").agg(
            F.max(F.struct(*READING_ORDER[1:])).alias("counted"),
            F.bool_or("is_new").alias("is_new"),
        )
        flagged_df = deduplicated_df.select("*", "counted.*").withColumn(
            "is_low", F.expr(IS_LOW_STOCK)
        )
        affected_df = timeline.with_previous(
            flagged_df, ["stock_level", "is_low", "is_new"], "is_new OR previous.is_new"
        )
        return affected_df.selectExpr(
            *STORE_PRODUCT_KEYS,
            "event_timestamp AS alert_at",
            "stock_level",
            "reorder_threshold",
            "previous.stock_level AS previous_level",
            "is_low AND previous.is_low IS NOT TRUE AS is_alert",
        )

    return apply_over_timelines(
        readings_df, STORE_PRODUCT_KEYS, "event_timestamp", evaluate_alerts
    )


def match_low_stock(
    lake: Lakehouse,
    orders_df: DataFrame,
    inventory_df: DataFrame,
    interval: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Join orders to low-stock reports for the same store and product up to ``interval`` later. Return the table.

    Either side can arrive arbitrarily late, so both are persisted in a table. A match is written by the batch that
    completes it, and each batch reads only the periods within ``interval`` of its events.
    """
    events_table = lake.table("silver_low_stock_events")
    matches_table = lake.table("gold_low_stock_orders")
    interval_micros = interval // timedelta(microseconds=1)

    def build_period_sql(offset: int) -> str:
        return f"unix_date({lake.by_period(utc_day_sql(f'timestamp_micros(micros + {offset})')).expression})"

    offsets = [
        *range(
            -interval_micros,
            interval_micros,
            timedelta(days=1) // timedelta(microseconds=1),
        ),
        interval_micros,
    ]
    candidate_periods = F.array_distinct(
        F.concat(
            *(F.collect_set(F.expr(build_period_sql(offset))) for offset in offsets)
        )
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        metrics = events_table.append(
            load_id,
            batch_df.withColumn("load", F.lit(load_id)),
            build_period_sql(0),
            sections=candidate_periods,
        )
        candidates_df = events_table.read_sections(metrics["sections"])
        if load_id != load_name(0):
            candidates_df = materialize(
                lookup_join(
                    candidates_df,
                    events_table.read_load(load_id)
                    .select(*STORE_PRODUCT_KEYS)
                    .distinct(),
                    STORE_PRODUCT_KEYS,
                    "left_semi",
                )
            )
        new_df = candidates_df.filter(F.col("load") == load_id)
        existing_df = candidates_df.filter(F.col("load") != load_id)
        match_dfs = [_join_by_time_bucket(new_df, candidates_df, interval_micros)]
        if load_id != load_name(0):
            match_dfs.append(_join_by_time_bucket(existing_df, new_df, interval_micros))
        matches_table.append(load_id, union_all(match_dfs))

    join_columns = (*STORE_PRODUCT_KEYS, "unix_micros(event_timestamp) AS micros")
    events_by_kind = {
        "order": parse_columns(orders_df).selectExpr(
            *join_columns, "order_id", "quantity"
        ),
        "report": parse_columns(inventory_df)
        .filter(IS_LOW_STOCK)
        .selectExpr(*join_columns, "event_id", "stock_level"),
    }
    for_each_load(
        filter_parsed(
            union_with_label("kind", events_by_kind),
            all_not_null_sql(*STORE_PRODUCT_KEYS, "micros"),
        ),
        matches_table,
        write_batch,
    )
    return matches_table.read()


def _join_by_time_bucket(
    left_df: DataFrame, right_df: DataFrame, interval_micros: int
) -> DataFrame:
    """Range join the orders in ``left_df`` to the reports in ``right_df`` on store, product and time bucket.

    Each order is compared only with reports in its own bucket and the next.
    """
    bucket_sql = f"micros DIV {interval_micros}"
    orders_df = left_df.filter("kind = 'order'").selectExpr(
        *STORE_PRODUCT_KEYS,
        f"explode(array({bucket_sql}, {bucket_sql} + 1)) AS slot",
        "order_id",
        "quantity",
        "micros AS ordered",
    )
    reports_df = right_df.filter("kind = 'report'").selectExpr(
        *STORE_PRODUCT_KEYS,
        f"{bucket_sql} AS slot",
        "event_id",
        "stock_level",
        "micros AS reported",
    )
    matches_df = lookup_join(
        orders_df,
        reports_df,
        [*STORE_PRODUCT_KEYS, "slot"],
        "inner",
        f"reported - ordered BETWEEN 0 AND {interval_micros}",
    )
    return matches_df.selectExpr(
        "order_id",
        "event_id",
        *STORE_PRODUCT_KEYS,
        "quantity",
        "stock_level",
        "timestamp_micros(ordered) AS ordered_at",
        "timestamp_micros(reported) AS reported_at",
    )
