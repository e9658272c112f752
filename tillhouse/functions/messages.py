"""Serialization and deserialization of events as keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import concat_matching_names
from tillhouse.functions.parsing import (
    parse_id,
    parse_price,
    parse_quantity,
    filter_parsed,
)
from tillhouse.schemas import TEXT, struct_of

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CORRUPT_RECORD_COLUMN = "_unparsed_text"
_PAYLOAD_SQL = "CAST(msg_value AS STRING)"
# Matches parser output for numbers it may have reformatted: decimals, exponents, negative zero and overflows.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?[0-9]+\.[0-9]|0\z|"?-?Infinity)'


def encode(events: DataFrame, schema: StructType, key_col: str) -> DataFrame:
    """Serialize events to binary ``msg_key`` (the key as a string) and ``msg_value`` (the non-null fields as JSON)."""
    payload = F.to_json(F.struct(*schema.names), {"ignoreNullFields": "true"})
    return events.select(
        F.col(key_col).cast("string").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def decode(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Deserialize each message into a row with the passthrough columns in ``keep`` and the schema's fields.

    A missing or mistyped field becomes null without affecting the others. If the payload is not a complete JSON object,
    all fields are null. Numbers sent for string fields keep their original formatting.
    """
    fields = {name: F.col("_event")[name] for name in schema.names}
    fields |= {
        field.name: _extract_raw_field(field.name, fields[field.name])
        for field in schema
        if field.dataType == TEXT
    }
    return (
        messages.withColumn("_event", _parse_payload(schema))
        .withColumn(
            "_is_object",
            _is_valid_flat_object(F.col("_event")) | _is_single_json_object(),
        )
        .select(
            *map(F.expr, keep),
            *(
                F.when(F.col("_is_object"), value).alias(name)
                for name, value in fields.items()
            ),
        )
    )


def select_raw_messages(messages: DataFrame, key_alias: str) -> DataFrame:
    """Select the key and payload as strings, with the topic, partition, offset and timestamp. Bytes are unchanged."""
    metadata_cols = ("topic", "msg_partition", "msg_offset", "msg_timestamp")
    return messages.selectExpr(
        f"CAST(msg_key AS STRING) AS {key_alias}",
        f"{_PAYLOAD_SQL} AS payload",
        *metadata_cols,
    )


def find_malformed_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the messages that ``decode`` cannot fully parse, with ``reason`` and ``bad_fields`` columns.

    A field is bad if it is non-null when parsed as a string but null when parsed as its declared type. Only the few
    messages that fail the fast-path check are parsed a second time.
    """
    candidates = messages.filter(
        ~_is_valid_flat_object(_parse_payload(schema))
    ).withColumns(
        {
            "as_typed": _parse_payload(schema),
            "as_text": _parse_payload(struct_of(**dict.fromkeys(schema.names, TEXT))),
        }
    )
    reason = (
        F.when(F.isnull("msg_value"), "no_value")
        .when(
            ~_is_single_json_object()
            | F.expr(f"as_text.{_CORRUPT_RECORD_COLUMN} IS NOT NULL"),
            "not_object",
        )
        .when(F.expr(f"as_typed.{_CORRUPT_RECORD_COLUMN} IS NOT NULL"), "wrong_type")
    )
    type_mismatches = {
        name: F.expr(f"as_typed.{name} IS NULL AND as_text.{name} IS NOT NULL")
        for name in sorted(schema.names)
    }
    return (
        filter_parsed(candidates.withColumn("reason", reason), "reason IS NOT NULL")
        .withColumn(
            "bad_fields",
            F.when(
                F.expr("reason = 'wrong_type'"), concat_matching_names(type_mismatches)
            ),
        )
        .drop("as_typed", "as_text")
    )


def repair_messages(dead_letters: DataFrame, schema: StructType) -> DataFrame:
    """Decode the output of ``find_malformed_messages``, reparsing the bad fields and adding a ``replay_status``.

    Numeric strings are parsed with the same rules as file sources, store IDs may have an ``S-`` prefix, and booleans
    may be ``true``, ``yes``, ``false`` or ``no``. The status is ``repaired``, ``partial`` or ``unrepaired``, depending
    on whether all, some or none of the bad fields were recovered.
    """
    type_parsers = {
        "bigint": parse_id,
        "int": parse_quantity,
        "double": parse_price,
        "boolean": _parse_flag,
    }
    field_parsers = {
        field.name: type_parsers[field.dataType.simpleString()]
        for field in schema
        if field.dataType != TEXT
    }
    bad_fields = F.split("bad_fields", ",")
    raw_values = {
        name: F.when(F.array_contains(bad_fields, name), F.col("_sent")[name])
        for name in field_parsers
    }
    raw_values["store_id"] = F.regexp_replace(raw_values["store_id"], "^S-", "")

    df = decode(dead_letters, schema, keep=dead_letters.columns)
    df = df.withColumn(
        "_sent", _parse_payload(struct_of(**dict.fromkeys(field_parsers, TEXT)))
    )
    df = df.withColumns(
        {f"_{name}": raw_value for name, raw_value in raw_values.items()}
    )
    df = df.withColumns(
        {f"_{name}": parse(f"_{name}") for name, parse in field_parsers.items()}
    )
    repaired_count = sum(F.isnotnull(f"_{name}").cast("int") for name in field_parsers)
    status = F.when(repaired_count == 0, "unrepaired").when(
        repaired_count < F.size(bad_fields), "partial"
    )
    fields = (
        F.coalesce(name, f"_{name}").alias(name) if name in field_parsers else name
        for name in schema.names
    )
    return df.select(
        *dead_letters.columns,
        *fields,
        status.otherwise("repaired").alias("replay_status"),
    )


def is_single_json_value(json_sql: str, opening_bracket: str) -> Column:
    """Check that a SQL expression contains exactly one JSON value, starting with ``opening_bracket``. Never null.

    ``from_json`` ignores trailing content, so the text is wrapped in an array to make that content a syntax error.
    """
    return F.expr(
        rf"json_array_length(concat('[', {json_sql}, ',0]')) <=> 2 AND {json_sql} RLIKE r'\A\s*\{opening_bracket}'"
    )


def _parse_flag(column: str) -> Column:
    return F.when(F.col(column).isin("true", "yes"), True).when(
        F.col(column).isin("false", "no"), False
    )


def _parse_payload(schema: StructType) -> Column:
    """Parse the JSON payload. A corrupt record field holds the raw text if any part fails to parse."""
    options = {
        **STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return F.from_json(
        F.expr(_PAYLOAD_SQL),
        struct_of(schema, **{_CORRUPT_RECORD_COLUMN: TEXT}),
        options,
    )


def _extract_raw_field(name: str, parsed: Column) -> Column:
    """Return a string field's original text. If it may be a reformatted number, reparse with that number quoted."""
    quoted_payload = F.regexp_replace(
        F.expr(_PAYLOAD_SQL), rf'("{name}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"'
    )
    return F.when(
        parsed.rlike(_REFORMATTED_NUMBER_PATTERN),
        F.from_json(quoted_payload, struct_of(**{name: TEXT}))[name],
    ).otherwise(parsed)


def _is_valid_flat_object(parsed: Column) -> Column:
    """Check for the common case of a flat, fully parsed JSON object. This fast path avoids a second parse. Never null."""
    payload_prefix_sql = "CAST(substr(msg_value, 1, length(msg_value) - 1) AS STRING)"
    is_flat = F.expr(
        f"(startswith({_PAYLOAD_SQL}, '{{') AND NOT contains({payload_prefix_sql}, '}}')) IS TRUE"
    )
    return is_flat & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def _is_single_json_object() -> Column:
    return is_single_json_value(_PAYLOAD_SQL, "{")
