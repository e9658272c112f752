"""Read CSV files with differing headers.

Spark's CSV reader maps fields to a single schema by position, so it silently misreads files with reordered
columns. This module uses two passes: one finds each file's header, and the other maps each record to that header.
Multiline fields are not supported, which keeps large files splittable.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.lineage import LINEAGE_COLUMNS, SOURCE_FILE
from tillhouse.lake.scratch import materialize_with_metrics
from tillhouse.operators.lookup import lookup_join

# Quotes inside a quoted field are escaped by doubling them.
_DIALECT = {"escape": '"'}
_SOURCE_FILE_EXPR = f"_metadata.file_path AS {SOURCE_FILE}"


class CsvHeaders:
    """Per-file CSV headers, extracted from the output of ``with_line_numbers``.

    Attributes:
        width: Upper bound on the number of fields in any header.
    """

    def __init__(self, lines: DataFrame) -> None:
        first_splits = lines.filter("in_first_split").groupBy(SOURCE_FILE)
        headers = first_splits.agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line", "line_no").alias("header"),
        )
        self._by_file, metrics = materialize_with_metrics(
            headers, width=F.max(_max_field_count("header"))
        )
        self.width = metrics["width"] or 1

    def names(self, known_names: Iterable[str] = ()) -> list[str]:
        """Return ``known_names`` followed by any new header names, starting with those from the widest header."""
        headers = (
            self._by_file.select("header")
            .distinct()
            .withColumn("cells", parse_csv_line("header", self.width))
        )
        fields = headers.select(
            "header", F.posexplode(F.array("cells.*")).alias("place", "name")
        ).dropna()
        sort_key = F.min(F.struct(-_max_field_count("header"), "header", "place"))
        sorted_fields = sorted(
            fields.groupBy("name").agg(sort_key).collect(), key=lambda row: row[1]
        )
        return list(
            dict.fromkeys([*known_names, *(name for name, _ in sorted_fields if name)])
        )

    def bind(
        self, records: DataFrame, names: Sequence[str], where: str = "true"
    ) -> DataFrame:
        """Map each record's ``cells`` struct to columns for the given header names, keeping ``_source_file``.

        Empty and missing fields become null, and extra fields are dropped. Whitespace is not trimmed.
        """
        headers = self._by_file.withColumn(
            "header", parse_csv_line("header", self.width)
        )
        positions = [
            F.array_position(F.array("header.*"), name).cast("int") - 1
            for name in names
        ]
        file_layouts = headers.select(
            SOURCE_FILE,
            "header_no",
            F.array(*positions).cast("array<int>").alias("places"),
        )
        joined = lookup_join(
            records, file_layouts, [SOURCE_FILE], "inner", where
        ).withColumn("cells", F.array("cells.*"))
        columns = column_names(names).values()
        fields = [
            F.expr(f"get(cells, places[{index}])").alias(column)
            for index, column in enumerate(columns)
        ]
        return joined.select(*fields, SOURCE_FILE)


def read_csv(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read the given columns (default: all) as strings from the ``.csv`` files at ``path``, ignoring extension case."""
    csv_glob = "*.[cC][sS][vV]"
    headers = CsvHeaders(
        with_line_numbers(
            with_file_metadata(spark.read.text(path, pathGlobFilter=csv_glob))
        )
    )
    records = spark.read.csv(
        path,
        _positional_schema(headers.width),
        header=True,
        pathGlobFilter=csv_glob,
        **_DIALECT,
    )
    return headers.bind(
        records.selectExpr("struct(*) AS cells", _SOURCE_FILE_EXPR),
        headers.names() if names is None else names,
    )


def read_micro_batch(
    batch: DataFrame, known_names: Iterable[str]
) -> tuple[list[str], DataFrame]:
    """Parse a micro-batch from ``with_file_metadata``, returning the known and new header names and the records.

    A micro-batch has fixed partitions, so line numbers are stable across both passes and task retries.
    """
    lines = with_line_numbers(batch)
    headers = CsvHeaders(lines)
    names = headers.names(known_names)
    records = lines.withColumn("cells", parse_csv_line("line", headers.width))
    return names, headers.bind(records, names, where="line_no <> header_no")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and an ``in_first_split`` flag to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        "value AS line",
        _SOURCE_FILE_EXPR,
        "_metadata.file_block_start = 0 AS in_first_split",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add a ``line_no`` that increases monotonically within each file split."""
    return lines.filter(is_record("line")).withColumn(
        "line_no", F.monotonically_increasing_id()
    )


def parse_csv_line(line_col: str, width: int) -> Column:
    """Parse a CSV line into a struct of its first ``width`` fields, named ``c0``, ``c1`` and so on."""
    return F.from_csv(line_col, _positional_schema(width), _DIALECT)


def is_record(line_col: str) -> Column:
    """Return a predicate that is true for lines that are non-empty after trimming spaces."""
    return F.expr(f"trim({line_col}) <> ''")


def column_names(header_names: Iterable[str]) -> dict[str, str]:
    """Map header names to unique column names.

    Header matching is case-sensitive, but Spark column names are not. Underscores are appended to any name that
    collides with an earlier name or a lineage column.
    """
    used_names = set(LINEAGE_COLUMNS)
    columns = {}
    for name in dict.fromkeys(filter(None, header_names)):
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[name] = column
    return columns


def _max_field_count(line_col: str) -> Column:
    """Return an upper bound on a line's field count by treating every comma as a delimiter, even if quoted."""
    return F.regexp_count(line_col, F.lit(",")) + 1


def _positional_schema(width: int) -> str:
    return ", ".join(f"c{index} STRING" for index in range(width))
