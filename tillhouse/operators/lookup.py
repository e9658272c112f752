"""Skew-tolerant joins to lookup tables of any size that have few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.lake.scratch import materialize_with_metrics
from tillhouse.operators.skew import HotKeys

# Maximum table size for a broadcast join, in uncompressed bytes.
BROADCAST_BYTES = 64 << 20


class Lookup:
    """A lookup table that is materialized and measured once, then reused across joins.

    Small tables are broadcast. Larger ones use a sort-merge join with hot keys salted. Pass ``may_broadcast=False``
    to always shuffle a table that is expected to outgrow the broadcast threshold.

    Attributes:
        table: The materialized DataFrame.
        row_count: Number of rows in the table.
        fits_broadcast: Whether broadcasting is allowed and the measured size is within ``BROADCAST_BYTES``.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], may_broadcast: bool = True
    ) -> None:
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, bytes=F.sum(_row_bytes(table))
        )
        self.row_count: int = metrics["rows"]
        self.fits_broadcast = (
            may_broadcast and (metrics["bytes"] or 0) <= BROADCAST_BYTES
        )

    def attach(
        self,
        rows: DataFrame,
        how: str = "left",
        on: Sequence[str] | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, adding its non-key columns. Null keys never match.

        Args:
            rows: Left side of the join, which may have many rows per key.
            how: Join type: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
            on: Join keys in ``rows``, if their names differ from the lookup table's.
            where: Additional SQL join condition.
        """
        row_keys = list(on or self.keys)
        table_keys = [f"_table_{key}" for key in self.keys]
        table = self.table.withColumnsRenamed(dict(zip(self.keys, table_keys)))
        conditions = [
            f"({where})",
            *(f"{a} = {b}" for a, b in zip(row_keys, table_keys)),
        ]

        if not self.fits_broadcast and (hot_keys := HotKeys(rows, row_keys)):
            rows = rows.withColumn(
                "_salt", F.pmod(_stable_hash(rows), hot_keys.splits(row_keys))
            )
            table = table.withColumn(
                "_table_salt",
                F.explode(F.sequence(F.lit(0), hot_keys.splits(table_keys) - 1)),
            )
            conditions.append("_salt = _table_salt")

        # Without a hint, Spark would choose the join strategy from the compressed file size.
        table = table.hint("broadcast" if self.fits_broadcast else "merge")
        return rows.join(table, F.expr(" AND ".join(conditions)), how).drop(
            "_salt", "_table_salt", *table_keys
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``rows`` to a single-use lookup table. See ``Lookup``."""
    return Lookup(table, keys).attach(rows, how, where=where)


def _stable_hash(rows: DataFrame) -> Column:
    """Hash each row deterministically, so task retries cannot drop or duplicate rows.

    Floating-point and complex columns are excluded because sums and collected lists depend on input order.
    The partition ID distinguishes duplicate rows in different partitions.
    """
    stable_cols = [
        quoted(name)
        for name, dtype in rows.dtypes
        if dtype not in ("float", "double") and "<" not in dtype
    ]
    return F.xxhash64(F.spark_partition_id(), *stable_cols)


def _row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size: one 8-byte word per column, plus variable-length data."""
    sizes = [str(8 * (len(table.columns) + 1))]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            sizes.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype in ("array<int>", "array<bigint>", "array<double>"):
            sizes.append(f"8L * (2 + coalesce(array_size({quoted(name)}), 0))")
        elif "<" in dtype:
            # Assume the worst case, an array of single digits: two bytes of JSON per 8-byte word in memory.
            sizes.append(f"4L * coalesce(octet_length(to_json({quoted(name)})), 0)")
    return F.expr(" + ".join(sizes))
