"""Strict parsing of date, timestamp and numeric strings.

Spark's casts accept values outside the feed formats, such as ``2025-3-7`` or ``NaN``. These functions validate the
format first and return null for invalid input. They never raise, regardless of the session time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted

Parser = Callable[[str], Column]

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_INTEGER_PATTERN = r" *[+-]?\d+ *"
_DECIMAL_PATTERN = r" *[+-]?\d+(?:\.\d+)? *"


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in exactly ``yyyy-MM-dd`` format."""
    return _cast_if(_full_match_sql(column, _DATE_PATTERN), quoted(column), "DATE")


def parse_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd[ T]HH:mm:ss`` with up to six fractional digits and an optional Z or offset (default UTC)."""
    return F.coalesce(
        _cast_if(
            _full_match_sql(column, _LOCAL_TIMESTAMP_PATTERN),
            f"concat({quoted(column)}, 'Z')",
            "TIMESTAMP_LTZ",
        ),
        _cast_if(
            _full_match_sql(column, _LOCAL_TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN),
            quoted(column),
            "TIMESTAMP_LTZ",
        ),
    )


def parse_quantity(column: str) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces."""
    # Fast path: most quantities are a single character, which only casts if it is a digit, so skip the regex.
    return _cast_if(
        f"octet_length({quoted(column)}) = 1 OR {_full_match_sql(column, _INTEGER_PATTERN)}",
        quoted(column),
        "INT",
    )


def parse_id(column: str) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return _cast_if(_full_match_sql(column, _INTEGER_PATTERN), quoted(column), "BIGINT")


def parse_price(column: str) -> Column:
    """Parse a double, allowing a sign, a fractional part and surrounding spaces."""
    return _cast_if(_full_match_sql(column, _DECIMAL_PATTERN), quoted(column), "DOUBLE")


# These column names have the same meaning in every feed.
ID_PARSERS: Mapping[str, Parser] = dict.fromkeys(
    ("store_id", "product_id", "customer_id"), parse_id
)
PARSERS: Mapping[str, Parser] = {
    **ID_PARSERS,
    "transaction_date": parse_date,
    "stock_date": parse_date,
    "return_date": parse_date,
    "event_timestamp": parse_time,
    "quantity": parse_quantity,
    "product_price": parse_price,
}


def parsers_for(
    rows: DataFrame, parsers: Mapping[str, Parser] = PARSERS
) -> dict[str, Parser]:
    """Return the parsers for the columns of ``rows`` that are still strings."""
    return {
        name: parsers[name]
        for name, dtype in rows.dtypes
        if dtype == "string" and name in parsers
    }


def parse_columns(
    rows: DataFrame, parsers: Mapping[str, Parser] = PARSERS
) -> DataFrame:
    """Parse the string columns that have a parser, preserving all rows and other columns."""
    return rows.withColumns(
        {name: parse(name) for name, parse in parsers_for(rows, parsers).items()}
    )


def filter_parsed(rows: DataFrame, condition: str | Column) -> DataFrame:
    """Filter on parsed columns without re-evaluating their parsers.

    Spark pushes a regular filter below the projection by inlining the parser at every column reference, which does
    not enable file skipping anyway. A generator that emits zero or one row is not pushed down, and still allows
    column pruning and pushdown of other predicates.
    """
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return rows.withColumn(
        "_kept", F.explode(F.when(predicate, F.expr("array(true)")))
    ).drop("_kept")


def parse_and_filter(
    rows: DataFrame, condition: str | Column, parsers: Mapping[str, Parser] = PARSERS
) -> DataFrame:
    """Parse and filter the rows. If they are already typed, use a regular filter that is pushed down to the scan."""
    return (
        filter_parsed(parse_columns(rows, parsers), condition)
        if parsers_for(rows, parsers)
        else rows.filter(condition)
    )


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{quoted(column)} RLIKE r'\A{pattern}\z'"


def _cast_if(condition: str, value_sql: str, sql_type: str) -> Column:
    return F.expr(f"CASE WHEN {condition} THEN try_cast({value_sql} AS {sql_type}) END")
