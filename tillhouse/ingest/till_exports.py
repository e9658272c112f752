"""Ingest JSON till exports into bronze. Each file is loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lineage import SOURCE_FILE, with_load_time
from tillhouse.lake.audit import audited
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.listing import file_stream_options
from tillhouse.schemas import DOUBLE, TILL_EXPORT, struct_of
from tillhouse.sources.files import JSON_FILE_OPTIONS, parse_json_arrays
from tillhouse.sources.json_members import member_columns
from tillhouse.streaming.runs import for_each_load


def ingest_till_exports(lake: Lakehouse, folder: str) -> int:
    """Append line items from a folder's new ``*.json`` files to ``bronze_transactions`` and return the row count.

    The ``price_column`` setting names the price field. Bronze stores line items as strings, so numbers are written
    without scientific notation, which lets the CSV feed share the table.
    """
    table = lake.table("bronze_transactions")
    price_col = lake.settings.price_column
    field_types = {
        field.name: field.dataType for field in TILL_EXPORT if field.name != "price"
    }
    string_columns = {
        name: F.col(name).cast("string") for name in [*field_types, price_col]
    }
    fixed_point_price = F.col(price_col).try_cast("decimal(38,18)").try_cast("string")
    string_columns[price_col] = F.when(
        string_columns[price_col].contains("E"), fixed_point_price
    ).otherwise(string_columns[price_col])

    def write_batch(batch_df: DataFrame, load_id: str) -> int:
        line_items_df = batch_df.select(
            *member_columns(struct_of(**field_types, **{price_col: DOUBLE})),
            SOURCE_FILE,
        )
        return table.append(
            load_id, with_load_time(line_items_df.withColumns(string_columns))
        )["rows"]

    with audited(lake, "till_export_ingestion") as run:
        reader = lake.spark.readStream.options(
            **file_stream_options(lake.settings.batch_bytes)
        )
        records_df = parse_json_arrays(reader.text(folder, **JSON_FILE_OPTIONS)).drop(
            "variants"
        )
        run.records_processed = sum(
            for_each_load(records_df, table, write_batch, "exports")
        )
    return run.records_processed
