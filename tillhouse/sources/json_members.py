"""Convert JSON objects to columns, inferring the schema from all records.

Spark's built-in inference treats empty strings as null, drops empty objects and fails on names that differ only in
case. This module instead aggregates each member's name and type, and builds its column from the member's raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.functions.messages import STRICT_JSON_OPTIONS
from tillhouse.sources.csv_files import column_names

# Metadata key that holds the original JSON member name of a renamed column.
MEMBER_NAME = "member"

# Spark type for a member whose values all have the same type. Values nested in arrays and objects stay JSON strings.
_TYPES = {
    "BOOLEAN": BooleanType(),
    "BIGINT": LongType(),
    "HUGE": DecimalType(38, 0),
    "FRACTION": DoubleType(),
    "STRING": StringType(),
    "ARRAY": ArrayType(StringType()),
    "OBJECT": MapType(StringType(), StringType()),
}
# Numeric type widening order, from narrowest to widest.
_NUMERIC_KINDS = ("BIGINT", "HUGE", "FRACTION")
_KIND_SQL = r"""
    CASE WHEN shape NOT IN ('DECIMAL', 'DOUBLE') THEN shape
         WHEN text RLIKE r'\A-?\d{1,38}\z' THEN 'HUGE' ELSE 'FRACTION' END
"""


def parse_object(json_col: str) -> list[Column]:
    """Parse a JSON object into two maps of its members, ``texts`` and ``variants``. Both are null for other input."""
    return _parse_members(json_col, "{}")


def explode_objects(json_col: str) -> Column:
    """Explode a JSON array into one row per element, with the same columns as ``parse_object``."""
    return F.inline(F.arrays_zip(*_parse_members(json_col, "array<{}>")))


def infer_schema(objects_df: DataFrame) -> StructType:
    """Infer a schema with a field for each member that has at least one non-null value.

    Mixed integers and fractional numbers widen to double. Any other mix of types falls back to string.
    """
    members_df = objects_df.selectExpr(
        "inline(arrays_zip(map_keys(texts), map_values(texts), map_values(variants)))"
    )
    members_df = members_df.toDF("name", "text", "variant").filter("text IS NOT NULL")
    typed_df = members_df.withColumn(
        "shape", F.regexp_extract(F.schema_of_variant("variant"), r"^\w+", 0)
    )
    fields = []
    for name, type_names in sorted(
        typed_df.groupBy("name").agg(F.collect_set(F.expr(_KIND_SQL))).collect()
    ):
        if set(type_names) <= set(_NUMERIC_KINDS):
            type_names = [max(type_names, key=_NUMERIC_KINDS.index)]
        fields.append(
            StructField(
                name, _TYPES[type_names[0] if len(type_names) == 1 else "STRING"]
            )
        )
    return StructType(fields)


def member_columns(schema: StructType) -> list[Column]:
    """Extract the schema's fields from parsed objects. Values that cannot be cast exactly become null."""
    columns = []
    for name, alias in column_names(schema.names).items():
        text = F.col("texts")[name]
        dtype = schema[name].dataType
        if isinstance(dtype, ArrayType | MapType):
            value = F.from_json(text, dtype)
        else:
            value = (
                F.regexp_replace(text, r"\.0+\z", "")
                if isinstance(dtype, IntegralType)
                else text
            ).try_cast(dtype)
        columns.append(
            value.alias(alias, metadata={MEMBER_NAME: name} if alias != name else {})
        )
    return columns


def _parse_members(json_col: str, ddl_template: str) -> list[Column]:
    map_types = {"texts": "map<string,string>", "variants": "map<string,variant>"}
    return [
        F.from_json(json_col, ddl_template.format(ddl), STRICT_JSON_OPTIONS).alias(name)
        for name, ddl in map_types.items()
    ]
