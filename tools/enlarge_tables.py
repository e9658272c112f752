"""Write a scaled-up copy of the raw tables for testing the jobs at scale and under data skew.

    python -m tools.enlarge_tables DATA_DIR NEW_DIR --copies 20 [--hot]

Each copy gets distinct IDs, except for store IDs and the existing hot product and customer keys. With ``--hot``, one
value of every key column accounts for a third of its table's rows, and one file for a third of its entity's text.
"""

from __future__ import annotations

import argparse
from pathlib import Path

import duckdb

ID_OFFSET_EXPRESSIONS = {
    "product_id": "IF(product_id <= 8, product_id, product_id + copy * 100000000)",
    "customer_id": "IF(customer_id = 1, 1, customer_id + copy * 100000000)",
    "transaction_id": "copy || transaction_id",
    "order_id": "copy || order_id",
    "event_id": "copy || event_id",
    "_id": "copy || '-' || _id",
    "job_name": "job_name || copy",
    "file_name": "copy || '_' || file_name",
    "email": "copy || email",
    "phone": "copy || phone",
    "msg_offset": "msg_offset + copy * 4000",
    "logged_at": "logged_at + to_seconds(copy)",
}
HOT_VALUES = {
    "product_id": "1",
    "customer_id": "1",
    "store_id": "17",
    "transaction_id": "'hot'",
    "order_id": "'hot'",
    "event_id": "'hot'",
    "transaction_date": "'2025-07-04'",
    "job_name": "'hot'",
    "email": "'hot@example.com'",
    "phone": "'5550100'",
}
SCALED_TABLES = (
    "landing_files topic_messages customer_snapshots product_snapshots customer_contacts pos_transactions"
    " store_returns order_events inventory_events audit_log"
).split()
FIXED_SIZE_TABLES = ("stores", "calendar_days")

# Repeat the largest POS transactions file until it is half as long as all the others combined.
HOT_FILE_SQL = """
    SELECT 'hot.csv', entity, landed_at, file_text || repeat(body, (total // 2 // length(body))::BIGINT)
    FROM (
        SELECT *, substr(file_text, strpos(file_text, chr(10)) + 1) AS body, sum(length(file_text)) OVER () AS total
        FROM copies WHERE entity = 'transactions' ORDER BY length(file_text) DESC, file_name LIMIT 1
    )
"""


def build_scaled_table_sql(
    connection: duckdb.DuckDBPyConnection, path: str, num_copies: int, add_skew: bool
) -> str:
    """Return the DuckDB SQL that replicates a table, roughly preserving its load order."""

    def build_column_sql(name: str) -> str:
        expr = ID_OFFSET_EXPRESSIONS.get(name, name)
        if add_skew and name in HOT_VALUES:
            expr = f"IF(hash(file_row_number || '-' || copy || '{name}') % 3 = 0, {HOT_VALUES[name]}, {expr})"
        return f"{expr} AS {name}"

    select_list = ", ".join(
        map(build_column_sql, connection.read_parquet(path).columns)
    )
    query = f"""
        SELECT {select_list} FROM read_parquet('{path}', file_row_number = true), range({num_copies}) AS copies(copy)
        ORDER BY file_row_number // 500, copy, file_row_number
    """
    if add_skew and "landing_files" in path:
        return f"WITH copies AS ({query}) FROM copies UNION ALL {HOT_FILE_SQL}"
    return query


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source")
    parser.add_argument("target", type=Path)
    parser.add_argument("--copies", type=int, default=10)
    parser.add_argument("--hot", action="store_true")
    args = parser.parse_args()

    args.target.mkdir()
    with duckdb.connect() as connection:
        for table in (*SCALED_TABLES, *FIXED_SIZE_TABLES):
            path = f"{args.source}/{table}.parquet"
            query = (
                build_scaled_table_sql(connection, path, args.copies, args.hot)
                if table in SCALED_TABLES
                else f"FROM '{path}'"
            )
            connection.execute(
                f"COPY ({query}) TO '{args.target}/{table}.parquet' (COMPRESSION zstd)"
            )


if __name__ == "__main__":
    main()
