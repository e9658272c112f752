"""Data access layer for retail queries, backed by a directory of raw tables or a lakehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import conform_to_schema
from tillhouse.functions.lineage import INGESTED_AT
from tillhouse.functions.parsing import ID_PARSERS, parsers_for, parse_columns
from tillhouse.functions.times import Period
from tillhouse.ingest.topics import read_archived_messages
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators.history import versions_to_states
from tillhouse.plans import dimensions, sales, stock
from tillhouse.plans.histories import CollectionHistory
from tillhouse.schemas import CALENDAR_DAY, TIMESTAMP, STORE, TEXT, struct_of
from tillhouse.sources.parquet import DECLARED_SCHEMAS, TableFolder
from tillhouse.sources.topics import FolderBroker

# A report's input: a directory of raw tables or a lakehouse.
Source = str | Lakehouse

# Bronze table key -> corresponding raw table name.
RAW_TABLES = {
    "bronze_transactions": "pos_transactions",
    "bronze_returns": "store_returns",
    "bronze_orders": "order_events",
    "bronze_inventory": "inventory_events",
    "bronze_stores": "stores",
    "bronze_calendar": "calendar_days",
    "bronze_customers": "customer_snapshots",
    "bronze_products": "product_snapshots",
    "bronze_contacts": "customer_contacts",
}
_BRONZE_KEYS = {table: key for key, table in RAW_TABLES.items()}
# Schemas that reports expect. Bronze schemas can drift with their source files or documents.
_EXPECTED_COLUMNS = {
    **DECLARED_SCHEMAS,
    "stores": struct_of(STORE, _source_file=TEXT, _ingested_at=TIMESTAMP),
    "calendar_days": struct_of(CALENDAR_DAY, _source_file=TEXT, _ingested_at=TIMESTAMP),
}


def open_data(spark: SparkSession, source: Source) -> RetailData:
    """Return the ``RetailData`` implementation for a raw directory or a lakehouse."""
    return LakeData(source) if isinstance(source, Lakehouse) else RawData(spark, source)


class RetailData(ABC):
    """Access to tables by raw table name, and to the derived views that reports share."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Return a table as ingested, including lineage columns. Dates and amounts may still be strings."""

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the given tables, keyed by name."""
        return {name: self.read(name) for name in names}

    def events(self, dataset: str) -> DataFrame:
        """Return transactions, orders or inventory events from the layer that needs the least parsing."""
        return self.read(RAW_TABLES[f"bronze_{dataset}"])

    def states(self, collection: str) -> DataFrame:
        """Return customer or product records with ``snapshot_at``, covering at least the snapshots where they changed."""
        return self.read(RAW_TABLES[f"bronze_{collection}"])

    def sale_lines(self) -> DataFrame:
        """Return all POS line items and web orders, parsed into a common schema."""
        return sales.sale_lines(self.events("transactions"), self.events("orders"))

    def purchases(self, period: Period | None = None) -> DataFrame:
        """Return purchases, optionally limited to ``period``. The date filter is pushed down to the scans."""
        channels = [self.events("transactions"), self.events("orders")]
        if period:
            channels = [df.filter(period.contains()) for df in channels]
        lines = sales.sale_lines(*channels)
        return (
            sales.purchases(lines)
            if any(map(parsers_for, channels))
            else lines.filter(sales.IS_PURCHASE)
        )

    def stock_readings(self) -> DataFrame:
        """Return inventory events with a valid store, product, stock level and timestamp."""
        return stock.filter_valid_readings(self.events("inventory"))

    def latest_products(self, *columns: str) -> DataFrame:
        """Return the ID and the given columns from each product's latest document."""
        return dimensions.latest_documents(
            self.states("products"), "product_id", *columns
        )

    def latest_customers(self, *columns: str) -> DataFrame:
        """Return the ID and the given columns from each customer's latest document."""
        return dimensions.latest_documents(
            self.states("customers"), "customer_id", *columns
        )

    def latest_stores(self) -> DataFrame:
        """Return the most recently ingested row for each store."""
        return dimensions.latest_stores(self.read("stores"))


class RawData(TableFolder, RetailData):
    """A directory of raw Parquet tables, such as an export from another system."""

    def broker(self) -> FolderBroker:
        """Return a broker backed by the ``topic_messages`` table."""
        return FolderBroker(self.path("topic_messages"))

    def bronze(self) -> RawBronze:
        """Expose the raw tables as the bronze input for a refresh."""
        return RawBronze(self)


@dataclass(frozen=True)
class RawBronze:
    """Adapter that reads raw tables in place as a refresh's bronze layer, using ``snapshot_at`` as ingestion time."""

    folder: TableFolder

    def read(self, key: str) -> DataFrame:
        return self.folder.read(RAW_TABLES[key]).withColumnRenamed(
            "snapshot_at", INGESTED_AT
        )

    def stream(self, key: str) -> DataFrame:
        return self.folder.stream(RAW_TABLES[key]).withColumnRenamed(
            "snapshot_at", INGESTED_AT
        )

    def stream_snapshots(self, collection: str) -> DataFrame:
        return self.stream(f"bronze_{collection}")


@dataclass(frozen=True)
class LakeData(RetailData):
    """A populated lakehouse. Events are read from silver and past snapshots from the history tables."""

    lake: Lakehouse

    def read(self, table: str) -> DataFrame:
        key = _BRONZE_KEYS.get(table, table)
        if table.endswith("_snapshots"):
            return CollectionHistory(self.lake, key.removeprefix("bronze_")).snapshots()
        df = (
            read_archived_messages(self.lake)
            if table == "topic_messages"
            else parse_columns(self._stored(key), ID_PARSERS)
        )
        return df.select(*conform_to_schema(df, _EXPECTED_COLUMNS[table]))

    def events(self, dataset: str) -> DataFrame:
        return self._stored(f"silver_{dataset}")

    def states(self, collection: str) -> DataFrame:
        return versions_to_states(
            CollectionHistory(self.lake, collection).read(), "snapshot_at"
        )

    def _stored(self, key: str) -> DataFrame:
        """Read a table, exposing the configured POS price column as ``product_price`` for reports."""
        df = self.lake.read(key)
        price_col = self.lake.settings.price_column
        has_price = key.endswith("_transactions") and price_col in df.columns
        return df.withColumn("product_price", df[price_col]) if has_price else df
