"""Edge-case rows for every raw table. All data is synthetic, including the malformed text and contact details."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import parse_utc

MAX_BIGINT = 2**63 - 1
LOADED_AT = parse_utc("2025-07-20 23:59:59.999999")
POS_HEADER = "transaction_id,transaction_date,store_id,product_id,customer_id,quantity,product_price"

DATES = [
    "2025-02-29",
    "2024-02-29",
    "2025-07-1x",
    " 2025-07-01",
    "2025-07-01\n",
    "0001-01-01",
    "9999-12-31",
    "",
    None,
]
NUMBERS = [
    "2147483647",
    "2147483648",
    "-2147483648",
    " +3 ",
    "\t3",
    "3.",
    ".5",
    "1e2",
    "٣",
    "Infinity",
    "",
    None,
]
TIMES = [
    "2025-03-09 06:30:00",
    "2025-03-09T08:30:00+02:00",
    "2025-03-10T06:30:00Z",
    "2025-03-10 06:30:00.000001",
    "2025-03-10 06:30:00.1234567",
    "2025-12-31T23:30:00-01:00",
    "2025-03-09 24:00:00",
    "2025-03-09 06:30",
    "1969-12-31 23:59:59.5",
    None,
]
PAYLOADS = [
    b"{}",
    b' {"quantity": 2, "stock_level": 2} ',
    b'{"quantity": 2} trailing',
    b'{"quantity": 2}{"quantity": 3}',
    b'[{"quantity": 2}]',
    b"{'quantity': 2}",
    b"null",
    b'"text"',
    b'{"Quantity": 2, "order_id": 7, "event_id": true, "stock_date": {"a":[1,2]}}',
    b'{"quantity": 3000000000, "stock_level": 2.0, "product_id": 9223372036854775808, "store_id": 1e2}',
    b'{"unit_price": "NaN", "restock_flag": 1, "store_id": [1], "product_id": {"id": 1}, "order_id": "kept"}',
    b'{"unit_price": 4, "store_id": "", "product_id": null}',
    '{"order_id": "é \\" ✓", "event_id": "\\u00e9"}'.encode(),
]
FILES = {
    ("transactions", "empty.csv"): "",
    ("transactions", "no newline+100%.csv"): f"{POS_HEADER}\nT1,2026-01-03,1,1,1,1,1.0",
    (
        "transactions",
        "header_again.csv",
    ): f"{POS_HEADER}\r\n\r\n{POS_HEADER}\r\n,,,,,,\r\n#1,x\r\n",
    (
        "transactions",
        "other_case.csv",
    ): "Quantity,quantity,_source_file,unit.price `net`\n1,2,3,4\n",
    ("transactions", "upper.CSV"): f"{POS_HEADER}\nT2,2026-01-03,1,1,1,1,1.0\n",
    (
        "returns",
        "quoted.CSV",
    ): 'reason,quantity\n"a, ""b"" \\",NA,surplus\n"", n/a \n😀\n',
    (
        "till_exports",
        "cut_off.json",
    ): '[{"store_id": 1, "quantity": 1, "price": 1.5}, {"store_id": 2',
    (
        "till_exports",
        "sparse.Json",
    ): '[{}, {"quantity": 2, "other": [1]}, {"store_id": 990, "quantity": 1}]',
    ("till_exports", "blank.json"): "",
    ("Gift cards", "cards.csv"): "card\n1\n",
}
EXTRA_FIELDS = [
    '{"email": 5, "tier": 1.0, "tags": []}',
    '{\n"tier": 2, "mixed": {"a": 1}}',
    '{"mixed": [1], "only_null": null, "blank": ""}',
    "[1]",
    "not json",
    "{}",
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows keyed by table name. Omitted columns are null."""
    file_lineage = {"_source_file": "odd.csv", "_ingested_at": LOADED_AT}
    topic_lineage = {"_source": "odd", "_ingested_at": LOADED_AT}
    ids = {"store_id": 1, "product_id": 1, "customer_id": MAX_BIGINT}
    line_item = {
        **file_lineage,
        **ids,
        "transaction_id": "",
        "transaction_date": "2025-07-31",
        "quantity": "1",
    }
    order = {
        **topic_lineage,
        **ids,
        "order_id": "",
        "transaction_date": "2025-07-01",
        "quantity": 1,
        "unit_price": 2.0,
    }
    reading = {**topic_lineage, **ids, "reorder_threshold": 5}
    noon = parse_utc("2025-07-01 12:00")
    end_of_day = parse_utc("2025-07-01 23:59:59")
    started_at = parse_utc("2025-01-01")
    log_entry = {"job_name": "odd", "records_processed": 3}
    return {
        "pos_transactions": [
            file_lineage,
            *(
                {**line_item, "transaction_date": text, "product_price": "2"}
                for text in DATES
            ),
            *(
                {**line_item, "quantity": text, "product_id": MAX_BIGINT}
                for text in NUMBERS * 2
            ),
            *(
                {**line_item, "product_price": text, "store_id": -1}
                for text in NUMBERS[3:]
            ),
        ],
        "store_returns": [
            file_lineage,
            *({**line_item, "return_date": text} for text in DATES),
            *(
                {
                    **line_item,
                    "return_date": "2025-08-01",
                    "quantity": text,
                    "product_id": None,
                }
                for text in NUMBERS
            ),
        ],
        "order_events": [
            topic_lineage,
            *({**order, "event_timestamp": text} for text in TIMES * 2),
            {
                **order,
                "event_timestamp": "2025-03-09 07:00:00",
                "unit_price": -0.0,
                "quantity": 2**31 - 1,
            },
            {
                **order,
                "event_timestamp": "2025-03-09 07:30:00.000001",
                "unit_price": 0.0,
            },
            {
                **order,
                "order_id": "nan",
                "unit_price": math.nan,
                "quantity": -1,
                "store_id": 990,
            },
        ],
        "inventory_events": [
            topic_lineage,
            *(
                {**reading, "event_timestamp": text, "stock_level": 3 - index}
                for index, text in enumerate(TIMES)
            ),
            {
                **reading,
                "event_timestamp": TIMES[0],
                "event_id": "",
                "stock_level": 0,
                "reorder_threshold": None,
            },
            {
                **reading,
                "event_timestamp": TIMES[0],
                "product_id": MAX_BIGINT,
                "stock_level": 2**31 - 1,
            },
        ],
        "product_snapshots": [
            {
                "_id": "a",
                "product_id": 1,
                "snapshot_at": noon,
                "product_retail_price": 9.0,
                "product_brand": "",
            },
            {
                "_id": "Z",
                "product_id": 1,
                "snapshot_at": noon,
                "product_retail_price": 8.0,
            },
            {"_id": "a", "product_id": 1, "snapshot_at": end_of_day},
            {
                "_id": "b",
                "product_id": MAX_BIGINT,
                "snapshot_at": noon,
                "product_retail_price": 0.5,
            },
        ],
        "customer_snapshots": [
            {
                "_id": "é",
                "customer_id": MAX_BIGINT,
                "snapshot_at": noon,
                "member_card": "gold ",
            },
            {
                "_id": "z",
                "customer_id": MAX_BIGINT,
                "snapshot_at": noon,
                "member_card": "loses",
            },
            {"_id": "é", "customer_id": MAX_BIGINT, "snapshot_at": end_of_day},
            {"_id": "nobody", "snapshot_at": parse_utc("2025-10-05")},
        ],
        "customer_contacts": [
            *(
                {"_id": f"extra{n}", "extra": text}
                for n, text in enumerate(EXTRA_FIELDS)
            ),
            *(
                {"_id": f"many{n}", "customer_id": -n, "email": "none@example.com"}
                for n in range(21)
            ),
            *(
                {"_id": f"twenty{n}", "customer_id": -100 - n, "phone": "(555) 01-00"}
                for n in range(20)
            ),
            {
                "_id": "upper",
                "customer_id": MAX_BIGINT,
                "email": " ÖLV@EXAMPLE.COM",
                "phone": "555010",
            },
            {"_id": "lower", "customer_id": -100, "email": "ölv@example.com "},
            {"_id": "short", "customer_id": -200, "email": "@", "phone": "555010"},
        ],
        "stores": [
            file_lineage,
            {**file_lineage, "store_id": 1},
            {**file_lineage, "store_id": 1, "store_region": "na"},
        ],
        "calendar_days": [{**file_lineage, "calendar_date": text} for text in DATES],
        "audit_log": [
            {**log_entry, "logged_at": parse_utc("2024-12-31"), "status": "SUCCESS"},
            *(
                {**log_entry, "logged_at": started_at, "status": status}
                for status in ("STARTED", "SUCCESS", "SUCCESS", "RETRY")
            ),
            *(
                {
                    **log_entry,
                    "logged_at": noon,
                    "status": "FAILED",
                    "error_message": text,
                }
                for text in ("a", "b", None)
            ),
            {**log_entry, "logged_at": end_of_day, "status": "STARTED"},
        ],
        "topic_messages": [
            {
                "topic": topic,
                "msg_partition": 99,
                "msg_offset": n**6,
                "msg_timestamp": noon,
                "msg_value": payload,
            }
            for topic in ("orders", "inventory", "other")
            for n, payload in enumerate(PAYLOADS)
        ],
        "landing_files": [
            {
                "entity": entity,
                "file_name": name,
                "landed_at": parse_utc("2026-01-10"),
                "file_text": text,
            }
            for (entity, name), text in FILES.items()
        ],
    }


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Write each table as a directory of two Parquet files: the source rows and the edge-case rows."""
    for name, rows in make_edge_case_rows().items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(source_table, table_dir / "given.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), table_dir / "odd.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in make_edge_case_rows():
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
