"""Scheduler entry points, configured with a deployment's sources and tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import partial

from pyspark.sql import SparkSession

from tillhouse import registry
from tillhouse.deployment import Deployment
from tillhouse.functions.times import Period
from tillhouse.ingest import (
    csv_landing,
    csv_strict,
    documents,
    replay,
    till_exports,
    topics,
)
from tillhouse.lake.audit import audited
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.scratch import scratch_scope
from tillhouse.operators.rows import union_all
from tillhouse.plans import fact, medallion, products, returns
from tillhouse.plans.histories import CollectionHistory
from tillhouse.quality import expectations
from tillhouse.retail_data import LakeData
from tillhouse.schemas import EVENT_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.files import stream_landed_files
from tillhouse.streaming import inventory, live, orders, rule_monitor

# Maps each streaming table's name to a function that incrementally updates it from bronze.
STREAMS: dict[str, Callable[[Lakehouse], object]] = {
    "current-orders": lambda lake: orders.upsert_orders(
        lake, lake.stream("bronze_orders")
    ),
    "hourly-sales": lambda lake: orders.aggregate_hourly_sales(
        lake, lake.stream("bronze_orders")
    ),
    "sessions": lambda lake: orders.track_sessions(lake, lake.stream("bronze_orders")),
    "enriched-orders": lambda lake: orders.enrich_orders(
        lake,
        lake.stream("bronze_orders"),
        products=lake.read(products.MASTER),
        stores=LakeData(lake).latest_stores(),
        customers=lake.read("gold_dim_customers"),
    ),
    "quarantine": lambda lake: expectations.quarantine(
        lake, "orders", lake.stream("bronze_orders")
    ),
    "positions": lambda lake: inventory.track_positions(
        lake, lake.stream("bronze_inventory")
    ),
    "reorder-alerts": lambda lake: inventory.raise_reorder_alerts(
        lake, lake.stream("bronze_inventory")
    ),
    "low-stock-orders": lambda lake: inventory.match_low_stock(
        lake, lake.stream("bronze_orders"), lake.stream("bronze_inventory")
    ),
    "rule-monitor": lambda lake: rule_monitor.monitor_rules(
        lake,
        {
            dataset: lake.stream(f"bronze_{dataset}")
            for dataset in rule_monitor.MONITORED_DATASETS
        },
    ),
}


class Jobs:
    """One method per job. Every job that writes data is logged in the audit table and is safe to retry."""

    def __init__(self, spark: SparkSession, deployment: Deployment) -> None:
        self.spark = spark
        self.deployment = deployment
        self.lake = Lakehouse(spark, deployment.settings)

    def ingest_csv(self, strict: bool = False) -> None:
        """Load new CSV files into bronze."""
        landing = self.deployment.landing()
        if strict:
            lines_df = union_all(
                stream_landed_files(self.spark, entity, folder)
                for entity, folder in landing.items()
            )
            csv_strict.ingest_csv_strictly(self.lake, lines_df)
        else:
            csv_landing.ingest_csv(self.lake, landing)

    def ingest_till_exports(self) -> None:
        """Load new JSON till exports into bronze."""
        if not (folder := self.deployment.till_exports()):
            raise ValueError(
                "the configuration has no folder in a [till_exports] section"
            )
        till_exports.ingest_till_exports(self.lake, folder)

    def ingest_documents(self) -> None:
        """Snapshot the document collections into bronze."""
        documents.ingest_documents(
            self.lake, self.deployment.documents(), self.deployment.collections()
        )

    def ingest_topics(self) -> None:
        """Decode pending order and inventory messages into bronze."""
        topics.ingest_topics(self.lake, self.deployment.broker())

    def archive_topics(
        self, names: Iterable[str] = EVENT_SCHEMAS, seconds: float = 60
    ) -> None:
        """Archive pending messages in raw form, up to a time limit."""
        topics.archive_topics(self.lake, self.deployment.broker(), names, seconds)

    def dead_letters(self) -> None:
        """Write messages that cannot be fully decoded to the dead-letter table."""
        topics.collect_dead_letters(self.lake, self.deployment.broker())

    def replay_dead_letters(self) -> None:
        """Maintain a copy of each topic keyed by partition and offset, repairing malformed messages where possible."""
        replay.ingest_with_offsets(self.lake, self.deployment.broker())
        self.dead_letters()
        replay.replay_dead_letters(self.lake)

    def refresh(
        self, record_sizes: bool = False, subjects: Iterable[str] = medallion.SUBJECTS
    ) -> None:
        """Refresh the silver and gold tables."""
        medallion.refresh(self.lake, record_sizes=record_sizes, subjects=subjects)

    def refresh_returns(self) -> None:
        """Refresh the silver returns table and the returns fact table."""
        returns.refresh_returns(
            self.lake,
            self.lake.stream("bronze_returns"),
            self.lake.read("silver_transactions"),
        )

    def load_and_refresh(self) -> None:
        """Load files, collections and topics into bronze, then refresh silver and gold."""
        config = self.deployment
        sources = (
            config.landing(),
            config.documents(),
            config.broker(),
            config.collections(),
            config.till_exports(),
        )
        medallion.load_and_refresh(self.lake, *sources)

    def live_orders(self, seconds: float | None = None) -> None:
        """Stream orders from the topic into the sales fact table until interrupted."""
        with live.live_orders(self.lake, self.deployment.broker()) as streams, suppress(
            KeyboardInterrupt
        ):
            streams.wait(seconds)

    def merge_products(self) -> None:
        """Merge new product snapshots into the product master and the product history."""
        stream_snapshots = partial(self.lake.stream_snapshots, "products")
        with audited(self.lake, "product_merge") as run:
            products.update_master(self.lake, stream_snapshots())
            run.records_processed = CollectionHistory(self.lake, "products").update(
                stream_snapshots()
            )

    def repair_fact(self, period: Period) -> None:
        """Rebuild the sales fact table for a period, deduplicating redelivered records."""
        # Refresh first: the repair reads bronze, so rows not yet merged into the fact would later be double-counted.
        self.refresh()
        with audited(self.lake, "fact_repair"):
            fact.repair_fact(
                self.lake,
                self.lake.read("bronze_transactions"),
                self.lake.read("bronze_orders"),
                period,
            )

    def stream(self, names: Iterable[str]) -> None:
        """Incrementally update the named streaming tables from bronze."""

        def run_stream(name: str) -> None:
            with audited(self.lake, f"stream_{name}"):
                STREAMS[name](self.lake)

        run_concurrently(
            self.spark, [partial(run_stream, name) for name in dict.fromkeys(names)]
        )

    def report(self, names: Iterable[str], period: Period | None = None) -> None:
        """Run reports or models on the lakehouse and write each result to gold_<name>."""
        reports = {name: registry.get_query(name, period) for name in names}
        for name, report in reports.items():
            table = self.lake.table(
                f"gold_{name}", description=registry.REPORTS[name].__doc__
            )
            with audited(self.lake, f"report_{name}") as run, scratch_scope():
                run.records_processed = table.replace(report(self.spark, self.lake))

    def status(self) -> None:
        """Show the size, rule failures and totals of the silver and gold tables."""
        medallion.table_report(self.lake).show(truncate=False)

    def show(self, table: str, rows: int = 20) -> None:
        """Show the first rows of a stored table, such as gold_fact_sales or audit_log."""
        self.lake.read(table).show(rows, truncate=60)
