"""Helpers for building small test inputs."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.retail_data import RawData
from tillhouse.sources.parquet import DECLARED_SCHEMAS


def create_df(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class IncrementalDataset(RawData):
    """A directory of raw tables that tests append to one batch at a time."""

    def deliver(self, table: str, rows: pa.Table | list[dict]) -> IncrementalDataset:
        if isinstance(rows, list):
            rows = pa.Table.from_pylist(rows, to_arrow_schema(DECLARED_SCHEMAS[table]))
        table_dir = Path(self.path(table))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")
        return self


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)
