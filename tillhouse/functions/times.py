"""Date, month and time bucket helpers. All use UTC and are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot begin on {self.first} and end on {self.last}"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse two ISO dates separated by ``..``, such as ``2025-07-01..2025-07-31``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    def contains(self, date_col: str = "transaction_date") -> Column:
        """Return a predicate that checks whether a date falls within the period.

        Valid dates sort lexicographically, so on an unparsed column this matches every row in the period, plus some
        invalid ones. In both cases the predicate supports Parquet data skipping.
        """
        return F.expr(f"{date_col} >= '{self.first}' AND {date_col} <= '{self.last}'")

    def each_day(self) -> Column:
        """Generate one row per day."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))


def utc_day_sql(timestamp_col: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp column."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_day_sql(timestamp_col))


def trunc_to_month(date_col: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def time_bucket_start(timestamp_col: str, bucket_size: timedelta) -> Column:
    """Return the start of the fixed-size, epoch-aligned time bucket that contains the timestamp."""
    seconds = int(bucket_size.total_seconds())
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / {seconds}) * {seconds})"
    )


def shift_timestamp(timestamp_col: str, delta: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Adding an interval would be affected by DST in the session time zone."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp_col}) + {delta // timedelta(microseconds=1)})"
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
