"""Tests for row-level expressions: parsing, timestamps, lineage, messages and sample events."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_rows_equal, parse_utc, collect_sorted_rows
from tillhouse import schemas
from tillhouse.functions import lineage, messages, parsing, times
from tillhouse.retail_data import RawData
from tools import publish_samples as samples

PARSER_CASES = {
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025-3-7",
                "20250307",
                "2025-03-07 ",
                "2025-03-07T",
                "0000-01-01",
                "",
                None,
            ]
        ),
    },
    parsing.parse_time: {
        "2025-03-07 10:15:00": parse_utc("2025-03-07 10:15"),
        "2025-03-07T10:15:00.5Z": parse_utc("2025-03-07 10:15:00.500"),
        "2025-03-07T00:15:00.000001+02:00": parse_utc("2025-03-06 22:15:00.000001"),
        **dict.fromkeys(
            [
                "2025-03-07",
                "2025-03-07 10:15",
                "2025-03-07 10:15:60",
                "2025-03-07 10:15:00 UTC",
                None,
            ]
        ),
    },
    parsing.parse_quantity: {
        "7": 7,
        " +04 ": 4,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "2.5", "1x", "", None, *" +-.x\t"]),
    },
    parsing.parse_id: {
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "S-1"]),
    },
    parsing.parse_price: {
        " 2.75 ": 2.75,
        "-1": -1.0,
        **dict.fromkeys(["4,95", "NaN", "1e3", "$3.20", "2d", ".5"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsers_accept_only_supported_formats(spark, session_conf, parse, ansi):
    session_conf("spark.sql.ansi.enabled", ansi)
    input_df = create_df(
        spark, "text string", [(text,) for text in PARSER_CASES[parse]]
    )
    assert_rows_equal(
        input_df.select("text", parse("text")), PARSER_CASES[parse].items()
    )


def test_parse_columns_is_idempotent(spark):
    parsed_df = parsing.parse_columns(
        create_df(spark, "quantity string, note string", [("3", "3")])
    )
    assert_rows_equal(parsing.parse_columns(parsed_df), [(3, "3")])


def test_time_functions_use_utc_across_dst_transition(spark):
    timestamps_df = create_df(
        spark,
        "t timestamp",
        [(parse_utc("2025-03-09 00:45"),), (parse_utc("1969-12-31 23:59:59.5"),)],
    )
    hour, day = timedelta(hours=1), timedelta(days=1)
    assert_rows_equal(
        timestamps_df.select(
            times.utc_day("t"),
            times.time_bucket_start("t", hour),
            times.shift_timestamp("t", day),
        ),
        [
            (
                date(2025, 3, 9),
                parse_utc("2025-03-09 00:00"),
                parse_utc("2025-03-10 00:45"),
            ),
            (
                date(1969, 12, 31),
                parse_utc("1969-12-31 23:00"),
                parse_utc("1970-01-01 23:59:59.5"),
            ),
        ],
    )


def test_lineage_is_added_and_removed(spark):
    lineage_df = lineage.with_source_lineage(
        create_df(spark, "id int", [(1,)]), "kafka_orders", now=parse_utc("2025-01-01")
    )
    assert_rows_equal(lineage_df, [(1, parse_utc("2025-01-01"), "kafka_orders")])
    assert lineage.drop_lineage(lineage_df).columns == ["id"]


@pytest.mark.parametrize(
    ("table", "topic"), [("order_events", "orders"), ("inventory_events", "inventory")]
)
def test_encode_decode_round_trip(spark, data_dir, table, topic):
    schema = schemas.EVENT_SCHEMAS[topic]
    events_df = RawData(spark, data_dir).read(table).select(*schema.names)
    assert collect_sorted_rows(
        messages.decode(messages.encode(events_df, schema, "product_id"), schema)
    ) == collect_sorted_rows(events_df)


def test_decode_preserves_numeric_literals_in_string_fields(spark):
    # The payloads are synthetic.
    cases = {
        b'{"n": 1, "s": 1.50}': "1.50",
        b'{"n": 2, "s" : 12345678901.2345678901}': "12345678901.2345678901",
        b'{"n": 3, "other": {"s": 1000.0}, "s": 1e3}': "1e3",
        b'{"n": 4, "s": "1.5", "other": {"s": 1.50}}': "1.5",
        b'{"n": 5, "note": "\\"s\\": 2.0", "s": -2.00}': "-2.00",
        b'{"n": 6, "s": 1e999}': "1e999",
        b'{"n": 7, "s": -0}': "-0",
    }
    messages_df = create_df(
        spark, "msg_value binary", [(payload,) for payload in cases]
    )
    decoded_df = messages.decode(
        messages_df, schemas.struct_of(n=schemas.INT, s=schemas.TEXT)
    )
    assert_rows_equal(decoded_df, list(enumerate(cases.values(), 1)))


def test_flags_message_as_malformed_only_when_decoding_loses_data(spark):
    # The malformed payloads are synthetic.
    cases = {
        b'{"n": 1, "s": "a", "other": []}': ((1, "a"), None),
        b'{"n": 1, "n": 2}': ((2, None), None),
        b'{"n": "1", "s": [1, 2]}': ((None, "[1,2]"), ("wrong_type", "n")),
        b'{"n": 1, "s": "a': ((None, None), ("not_object", None)),
        b'{"s": "}", "other": {}} ': ((None, "}"), None),
        b'{"n": 1} x': ((None, None), ("not_object", None)),
        b'{"n": 1,}': ((None, None), ("not_object", None)),
        b"{": ((None, None), ("not_object", None)),
        b"": ((None, None), ("not_object", None)),
        b'{"n": 1}}': ((None, None), ("not_object", None)),
        b'{"n": 1, "s": "raw\nnewline"}': ((None, None), ("not_object", None)),
        b"\xff\xfe": ((None, None), ("not_object", None)),
        None: ((None, None), ("no_value", None)),
    }
    schema = schemas.struct_of(n=schemas.INT, s=schemas.TEXT)
    messages_df = create_df(
        spark, "msg_value binary", [(payload,) for payload in cases]
    )
    assert_rows_equal(
        messages.decode(messages_df, schema), [event for event, _ in cases.values()]
    )
    assert_rows_equal(
        messages.find_malformed_messages(messages_df, schema),
        [(payload, *error) for payload, (_, error) in cases.items() if error],
    )


@pytest.mark.parametrize(
    ("sample", "topic"),
    [(samples.sample_orders, "orders"), (samples.sample_inventory, "inventory")],
)
def test_sample_events_are_valid_and_deterministic_per_seed(spark, sample, topic):
    now = parse_utc("2026-01-05 01:00")
    events_df = sample(spark, 20_000, 7, now)
    assert events_df.schema.toNullable() == schemas.EVENT_SCHEMAS[topic]
    assert (
        events_df.select(events_df.columns[0]).distinct().count()
        == parsing.parse_columns(events_df).dropna().count()
        == 20_000
    )
    assert_rows_equal(
        events_df.agg(F.min("store_id"), F.max("store_id")),
        [samples.FIELD_RANGES["store_id"]],
    )

    small_sample_rows = collect_sorted_rows(sample(spark, 50, 7, now))
    assert set(small_sample_rows) < set(collect_sorted_rows(events_df))
    assert not set(small_sample_rows) & set(
        collect_sorted_rows(sample(spark, 50, 8, now))
    )
