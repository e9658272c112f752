"""Data quality and load reconciliation queries. Those that take a ``source`` also run on a lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import Period
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.quality import contacts, deliveries, expectations, loads, profiles
from tillhouse.retail_data import RawData, Source, open_data

CHECKED_YEAR = Period.year(2025)

# Transactional table -> its business date or timestamp column.
BUSINESS_TIME_COLUMNS = {
    "pos_transactions": "transaction_date",
    "order_events": "transaction_date",
    "inventory_events": "event_timestamp",
    "store_returns": "return_date",
}
# Source table for each dataset that has quality rules.
DATASET_TABLES = {
    "transactions": "pos_transactions",
    "orders": "order_events",
    "inventory": "inventory_events",
    "customers": "customer_contacts",
}


def expectation_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count passes and failures for each data quality rule."""
    data = open_data(spark, source)
    return expectations.rule_report(
        {dataset: data.read(table) for dataset, table in DATASET_TABLES.items()}
    )


def expectation_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the POS line items and customer contacts that pass their quality rules."""
    data = open_data(spark, source)
    valid_df = expectations.valid_rows(
        {
            name: data.read(DATASET_TABLES[name])
            for name in ("transactions", "customers")
        }
    )
    return valid_df.selectExpr(
        "dataset",
        "coalesce(transaction_id, _id) AS row_ref",
        "customer_id",
        "quantity",
        "email",
    )


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined orders with the rules they failed."""
    orders = RawData(spark, data_dir).stream("order_events")
    return expectations.quarantine(Lakehouse.temporary(spark), "orders", orders)


def cleanse_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer contacts with invalid emails and missing phone numbers flagged."""
    return contacts.cleanse_contacts(open_data(spark, source).read("customer_contacts"))


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that likely belong to the same person or household."""
    return contacts.cluster_identities(
        open_data(spark, source).read("customer_contacts")
    )


def bronze_load_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows loaded into each bronze table per day."""
    return loads.load_counts(
        open_data(spark, source).tables(
            *BUSINESS_TIME_COLUMNS, "stores", "calendar_days"
        )
    )


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report ingestion lag, which indicates how long to wait before reporting on a day."""
    return loads.count_late_arrivals(
        open_data(spark, source).tables(*BUSINESS_TIME_COLUMNS), BUSINESS_TIME_COLUMNS
    )


def duplicate_file_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate POS file loads and the date ranges they inflate in the fact table."""
    return deliveries.find_duplicate_files(
        open_data(spark, source).read("pos_transactions"), "transaction_date"
    )


def store_feed_gaps(
    spark: SparkSession, source: Source, period: Period = CHECKED_YEAR
) -> DataFrame:
    """Find unexpected date gaps in each store's POS feed, such as those caused by a missing file."""
    return deliveries.find_feed_gaps(
        open_data(spark, source).events("transactions"), period
    )


def topic_offset_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find offset ranges where messages may have been lost."""
    return loads.find_offset_gaps(open_data(spark, source).read("topic_messages"))


def audit_run_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each job run with its outcome, duration, record count and error message."""
    return loads.build_run_history(open_data(spark, source).read("audit_log"))


def bronze_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, cardinality, skew and unparseable values in each column of the large bronze tables."""
    return profiles.profile_columns(
        open_data(spark, source).tables(*BUSINESS_TIME_COLUMNS)
    )


def orphan_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Find store, product and customer IDs that are referenced but missing from their master table."""
    data = open_data(spark, source)
    master_tables = {
        "store_id": data.read("stores"),
        "product_id": data.read("product_snapshots"),
        "customer_id": data.read("customer_snapshots"),
    }
    return profiles.find_orphan_keys(data.tables(*BUSINESS_TIME_COLUMNS), master_tables)
