"""Checks for duplicate and missing file deliveries, which ingestion cannot detect on its own."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import row_hash
from tillhouse.functions.lineage import INGESTED_AT, SOURCE_FILE, drop_lineage
from tillhouse.functions.parsing import parse_date, parse_and_filter
from tillhouse.functions.times import Period
from tillhouse.lake.scratch import materialize
from tillhouse.operators.lookup import lookup_join

# Beta prior: the pseudocount added to both a store's active days and its inactive days.
_PRIOR_DAYS = 0.05


def find_duplicate_files(bronze: DataFrame, date_col: str) -> DataFrame:
    """Find file loads that duplicate an earlier load, regardless of file name or row order.

    Loads are compared by the 64-bit hashes of their distinct rows, so duplicates within a load are ignored. A corrected
    and resent file also matches if over half the rows of both files were first ingested with the original.
    ``first_date`` and ``last_date`` span the load's valid ``date_col`` values, which is the period to repair.
    """
    load_key = F.struct(INGESTED_AT, SOURCE_FILE)
    hash_expr = row_hash(drop_lineage(bronze).columns)
    grouped = bronze.groupBy(load_key.alias("load"), hash_expr.alias("hash"))
    row_hashes = materialize(
        grouped.agg(
            F.count("*").alias("copies"), F.min(parse_date(date_col)).alias("date")
        )
    )
    load_stats = materialize(
        row_hashes.groupBy("load").agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("size"),
            F.sum(F.col("hash").cast("decimal(20)")).alias("fingerprint"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    overlaps = (
        _match_to_original_load(row_hashes, "hash")
        .groupBy("load", "original")
        .agg(F.count("*").alias("shared"))
    )
    overlaps = overlaps.join(load_stats.select("load", "size"), "load").filter(
        "2 * shared > size"
    )
    original_sizes = load_stats.selectExpr("load AS original", "size AS original_size")
    near_matches = lookup_join(
        overlaps,
        original_sizes,
        ["original"],
        "inner",
        where="2 * shared > original_size",
    )
    exact_matches = _match_to_original_load(load_stats, "size", "fingerprint")
    matches = exact_matches.select("load", "original").union(
        near_matches.join(exact_matches, "load", "anti").select("load", "original")
    )
    return load_stats.join(matches, "load").selectExpr(
        f"load.{SOURCE_FILE} AS source_file",
        f"load.{INGESTED_AT} AS loaded_at",
        f"original.{SOURCE_FILE} AS original_file",
        f"original.{INGESTED_AT} AS original_loaded_at",
        "row_count",
        "first_date",
        "last_date",
    )


def _match_to_original_load(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return rows whose ``content_cols`` match an earlier load, adding the earliest such load as ``original``."""
    content_stats = df.groupBy(*content_cols).agg(
        F.min("load").alias("original"), F.count("*").alias("loads")
    )
    return lookup_join(
        df,
        content_stats.filter("loads > 1"),
        content_cols,
        "inner",
        where="load > original",
    )


def find_feed_gaps(
    transactions: DataFrame,
    period: Period,
    max_probability: float = 0.001,
    lookback_days: int = 182,
) -> DataFrame:
    """Find gaps in each store's POS feed that are too long to be explained by low sales volume.

    The probability of an inactive day is estimated from the store's other days after its first sale, over ``period``
    and the preceding ``lookback_days``. Fewer observations mean more uncertainty, so a store with only one sale has no
    gaps. A gap that overlaps the period is reported in full, up to the period's end, if its ``chance`` is below
    ``max_probability``.
    """
    date_filter = Period(
        period.first - timedelta(days=lookback_days), period.last
    ).contains()
    filtered = parse_and_filter(
        transactions.filter("store_id IS NOT NULL").filter(date_filter), date_filter
    )
    store_window = Window.partitionBy("store_id")
    end_exclusive = F.date_add(F.lit(period.last), 1)
    next_active_day = F.coalesce(
        F.lead("day").over(store_window.orderBy("day")), end_exclusive
    )
    gaps = (
        filtered.selectExpr("store_id", "transaction_date AS day")
        .distinct()
        .select(
            "store_id",
            F.date_add("day", 1).alias("first_missing"),
            F.date_sub(next_active_day, 1).alias("last_missing"),
            (F.datediff(next_active_day, "day") - 1).alias("missing_days"),
            F.count("*").over(store_window).alias("days_with_lines"),
            F.datediff(end_exclusive, F.min("day").over(store_window)).alias(
                "days_open"
            ),
        )
    )
    # Beta-binomial probability: each inactive day makes the next one slightly more likely.
    inactive_days = "days_open - days_with_lines - unseen"
    total_days = "days_open - 1 - unseen"
    merge_expr = f"(chance, unseen) -> chance * ({inactive_days} + {_PRIOR_DAYS}D) / ({total_days} + {2 * _PRIOR_DAYS}D)"
    probability_expr = (
        f"aggregate(sequence(1, missing_days), 1D, {merge_expr}) AS chance"
    )
    period_gaps = gaps.filter(
        (F.col("missing_days") > 0) & (F.col("last_missing") >= period.first)
    )
    scored_gaps = period_gaps.selectExpr(
        "store_id", "first_missing", "last_missing", "missing_days", probability_expr
    )
    return scored_gaps.filter(F.col("chance") < max_probability)
