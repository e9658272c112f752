"""Tests for duplicate file and feed gap detection."""

from datetime import date, timedelta

from tests.building import create_df
from tests.comparing import assert_rows_equal, parse_utc
from tillhouse.functions.times import Period
from tillhouse.quality import deliveries


def test_detects_duplicate_files_regardless_of_name_or_row_order(spark):
    first = ("2025-07-01", "1", None)
    second = ("2025-07-03", "2", "x")
    loads = {
        ("a.csv", 1): [first, second],
        ("a.csv", 2): [first, second],
        ("renamed.csv", 3): [second, first],
        ("part.csv", 4): [first],
        ("doubled line.csv", 5): [first, second, second],
        ("corrected.csv", 7): [first, second, ("2025-07-02", "3", None)],
        ("null elsewhere.csv", 6): [("2025-07-01", None, "1"), second],
    }
    rows = [
        (*line, name, parse_utc(f"2025-08-0{day}"))
        for (name, day), lines in loads.items()
        for line in lines
    ]
    bronze_df = create_df(
        spark,
        "day string, a string, b string, _source_file string, _ingested_at timestamp",
        rows,
    )
    duplicates_df = deliveries.find_duplicate_files(bronze_df, "day").drop(
        "loaded_at", "original_loaded_at"
    )
    expected_counts = {
        "a.csv": 2,
        "renamed.csv": 2,
        "doubled line.csv": 3,
        "corrected.csv": 3,
    }
    assert_rows_equal(
        duplicates_df,
        [
            (name, "a.csv", row_count, date(2025, 7, 1), date(2025, 7, 3))
            for name, row_count in expected_counts.items()
        ],
    )


def test_reports_feed_gaps_only_for_stores_that_rarely_miss_days(spark):
    period = Period(date(2025, 1, 1), date(2025, 3, 31))
    days = [period.first + timedelta(days=n) for n in range(period.days)]
    trading_days = {
        1: [day for day in days if day != date(2025, 2, 3)],
        2: [day for day in days if day.weekday() != 6],
        3: days[::9],
        4: days[:-5],
        5: days[40:],
    }
    rows = [
        (store_id, str(day))
        for store_id, store_days in trading_days.items()
        for day in store_days
    ]
    gaps_df = deliveries.find_feed_gaps(
        create_df(spark, "store_id bigint, transaction_date string", rows), period
    )
    assert_rows_equal(
        gaps_df.select("store_id", "first_missing", "missing_days"),
        [(1, date(2025, 2, 3), 1), (4, date(2025, 3, 27), 5)],
    )


def test_detects_gap_at_period_start_using_prior_history(spark):
    july = Period(date(2025, 7, 1), date(2025, 7, 31))
    days = [date(2025, 3, 1) + timedelta(days=n) for n in range(153)]
    trading_days = {
        1: [day for day in days if day < july.first],
        2: [day for day in days if not july.first <= day <= date(2025, 7, 10)],
        3: [date(2025, 7, 2)],
        4: [day for day in days if day.month != 5],
    }
    rows = [
        (store_id, str(day))
        for store_id, store_days in trading_days.items()
        for day in store_days
    ]
    gaps_df = deliveries.find_feed_gaps(
        create_df(spark, "store_id bigint, transaction_date string", rows), july
    )
    assert_rows_equal(
        gaps_df.select("store_id", "first_missing", "missing_days"),
        [(1, july.first, 31), (2, july.first, 10)],
    )
    assert gaps_df.filter("chance <= 0").isEmpty()
