"""Fuzz tests comparing the readers with Python's standard library on random and deliberately malformed text."""

import csv
import io
import json
import random
from datetime import date

from tests.building import create_df, write_files
from tests.comparing import assert_rows_equal
from tillhouse import schemas
from tillhouse.functions import messages, parsing
from tillhouse.ingest.csv_landing import ingest_csv
from tillhouse.sources.files import read_files


def mutate_text(rng, text, alphabet):
    """Insert, replace or delete up to two characters."""
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )
    return text


def test_parse_date_accepts_only_canonical_iso_dates(spark):
    def reference_parse(text):
        try:
            return (
                day if (day := date.fromisoformat(text)).isoformat() == text else None
            )
        except ValueError:
            return None

    rng = random.Random(1)
    samples = {mutate_text(rng, "2024-02-29", "0139-+ T") for _ in range(5000)}
    parsed_df = create_df(spark, "text string", zip(samples)).select(
        "text", parsing.parse_date("text")
    )
    assert_rows_equal(parsed_df, [(text, reference_parse(text)) for text in samples])


def test_message_decoding_matches_strict_json_parser(spark):
    def reference_decode(text):
        try:
            value = json.loads(text)
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return (None, None), "not_object"
        fields = [value.get(name) for name in ("m", "n")]
        event = tuple(field if type(field) is int else None for field in fields)
        return event, "wrong_type" if event.count(None) > fields.count(None) else None

    rng = random.Random(2)
    samples = {
        mutate_text(rng, '{"m":1,"x":"y","n":20}', '{}[]",:.-0 ') for _ in range(5000)
    }
    messages_df = create_df(
        spark, "msg_value binary", [(text.encode(),) for text in samples]
    )
    schema = schemas.struct_of(m=schemas.INT, n=schemas.LONG)
    assert_rows_equal(
        messages.decode(messages_df, schema),
        [reference_decode(text)[0] for text in samples],
    )
    malformed_df = messages.find_malformed_messages(messages_df, schema).selectExpr(
        "STRING(msg_value)", "reason"
    )
    assert_rows_equal(
        malformed_df,
        [(text, reason) for text in samples if (reason := reference_decode(text)[1])],
    )


def test_csv_round_trip_preserves_values(spark, lake, tmp_path):
    rng = random.Random(3)
    columns = ["a", "b", "c", "d"]
    files = {}
    expected = []
    for file_index in range(12):
        header, buffer = rng.sample(columns, rng.randint(2, 4)), io.StringIO()
        writer = csv.DictWriter(
            buffer, header, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        for _ in range(200):
            record = {
                column: "".join(rng.choices("x,\" \\#'\té", k=rng.randrange(5)))
                for column in header
            }
            writer.writerow(record)
            expected.append(tuple(record.get(column) or None for column in columns))
        files[f"{file_index}.csv"] = buffer.getvalue()

    folder = write_files(tmp_path, files)
    assert_rows_equal(read_files(spark, folder, ".csv").select(*columns), expected)
    ingest_csv(lake, {"things": folder})
    assert_rows_equal(lake.read("bronze_things").select(*columns), expected)
