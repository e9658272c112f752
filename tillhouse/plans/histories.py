"""SCD Type 2 history tables and snapshot-based change feeds for the document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    all_not_null_sql,
    concat_matching_names,
    row_hash,
)
from tillhouse.functions.lineage import INGESTED_AT, SOURCE
from tillhouse.functions.times import utc_day_sql
from tillhouse.lake.audit import record_rule_counts
from tillhouse.lake.catalog import Partitioning
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.scratch import materialize, scratch_scope
from tillhouse.operators import history
from tillhouse.operators.lookup import Lookup, lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.operators.rules import pass_counters
from tillhouse.operators.timelines import BlockedTimeline, hourly_block
from tillhouse.schemas import COLLECTION_KEYS
from tillhouse.streaming.runs import for_each_load

# When a snapshot has duplicate keys, the document with the highest values in these columns is kept.
TIE_BREAK = ("_id",)
# History partitions are named closed-<day> or open-<bucket>, so they sort by version end date.
OPEN_PARTITIONS = "validity >= 'open'"


class CollectionHistory:
    """SCD Type 2 history of customers or products, stored in ``silver_<collection>_scd2``.

    Snapshots may arrive out of order or more than once. The versions alone are not enough to handle late data: a
    state B arriving between two snapshots of A must split that version into A, B, A, but the second A never created
    a version. A narrow observation log, ``silver_<collection>_sightings``, therefore records when each key was seen,
    so any snapshot can be reconstructed from the versions. The log also stores a hash of each document to detect
    the few keys that a load changes.

    Closed versions are partitioned by end date, separately from open versions. A load reads and rewrites only
    versions that had not ended before its timestamp, so an in-order load never touches older history.
    """

    def __init__(self, lake: Lakehouse, collection: str) -> None:
        self._lake = lake
        self._collection = collection
        self._key = COLLECTION_KEYS[collection]
        self._versions = lake.table(f"silver_{collection}_scd2")
        self._sightings = lake.table(f"silver_{collection}_sightings")

    def read(self) -> DataFrame:
        """Return the stored versions."""
        return self._versions.read()

    def snapshots(self) -> DataFrame:
        """Reconstruct all deduplicated snapshots merged so far, with their timestamps in ``snapshot_at``."""
        return self._states_at(self.read(), self._sightings.read()).withColumnRenamed(
            INGESTED_AT, "snapshot_at"
        )

    def update(self, bronze_df: DataFrame) -> int:
        """Merge unprocessed documents from a bronze stream and return their count."""
        return sum(for_each_load(bronze_df, self._versions, self.merge))

    def merge(self, bronze_df: DataFrame, load: str) -> int:
        """Idempotently merge a load of documents and return its row count. Ingestion time is the snapshot time.

        Documents with a null key are excluded from the history and recorded as quality rule failures.
        """
        key_rules = {f"has_{self._key}": all_not_null_sql(self._key)}
        documents = bronze_df.drop(SOURCE)
        observations = documents.select(
            self._key,
            F.unix_micros(INGESTED_AT).alias("micros"),
            row_hash(documents.drop(INGESTED_AT).columns).alias("state"),
            F.lit(load).alias("load"),
        )
        metrics = self._sightings.append(
            load, observations, earliest=F.min("micros"), **pass_counters(key_rules)
        )
        earliest_micros = metrics.pop("earliest")
        if not self._versions.exists():
            self._versions.replace(self._to_versions(documents), self._layout(), load)
        elif earliest_micros is not None:
            with scratch_scope():
                self._apply(documents, load, earliest_micros)
        record_rule_counts(self._lake, self._collection, load, key_rules, metrics)
        return metrics["rows"]

    def _layout(self) -> Partitioning:
        closed_expr = _closed_partition(history.END_AT)
        bucket_expr = self._lake.by_key(self._key).expression
        return Partitioning(
            "validity", f"coalesce({closed_expr}, concat('open-', {bucket_expr}))"
        )

    def _apply(self, documents: DataFrame, load: str, earliest_micros: int) -> None:
        """Rebuild the versions of changed keys from ``earliest_micros`` onward, leaving all others unchanged."""
        self._versions.recover()
        cutoff = f"timestamp_micros({earliest_micros})"
        in_range = f"({history.END_AT} IS NULL OR {history.END_AT} >= {cutoff})"
        candidate_versions = self._versions.read(
            f"validity >= {_closed_partition(cutoff)}"
        ).filter(in_range)
        changed_keys = Lookup(self._changed_keys(candidate_versions, load), [self._key])
        # Existing observations that a late load must be interleaved with. Empty for an in-order load.
        later_observations = self._sightings.read().filter(
            (F.col("micros") >= earliest_micros) & (F.col("load") != load)
        )

        stale_df = changed_keys.attach(candidate_versions, "left_semi")
        existing_states = history.versions_to_states(
            stale_df, INGESTED_AT
        ), self._states_at(stale_df, later_observations)
        rebuilt_df = materialize(
            self._to_versions(
                changed_keys.attach(documents, "left_semi"), *existing_states
            )
        )

        def replace_stale_versions(existing_df: DataFrame) -> DataFrame:
            return changed_keys.attach(
                existing_df, "left_anti", where=in_range
            ).unionByName(rebuilt_df)

        self._versions.rewrite(
            load, lambda _: stale_df.unionByName(rebuilt_df), replace_stale_versions
        )

    def _changed_keys(self, versions: DataFrame, load: str) -> DataFrame:
        """Return the keys with a document in ``load`` that differs from the version valid at its timestamp."""
        version_hashes = versions.select(
            F.col(self._key).alias("stored_key"),
            F.unix_micros(history.START_AT).alias("start"),
            F.unix_micros(history.END_AT).alias("end"),
            row_hash(versions.drop(history.START_AT, history.END_AT).columns).alias(
                "state"
            ),
        )
        # If a key has conflicting documents in one snapshot, its min and max hashes cannot both match.
        hash_bounds = F.min("state").alias("least"), F.max("state").alias("greatest")
        observations = (
            self._sightings.read_load(load)
            .dropna()
            .groupBy(self._key, "micros")
            .agg(*hash_bounds)
        )
        is_unchanged = f"""
            {self._key} = stored_key AND state = least AND state = greatest
            AND micros >= start AND (micros < end OR end IS NULL)
        """
        return (
            observations.join(version_hashes, F.expr(is_unchanged), "left_anti")
            .select(self._key)
            .distinct()
        )

    def _to_versions(
        self, documents: DataFrame, *existing_states: DataFrame
    ) -> DataFrame:
        states = union_all(
            [
                history.deduplicate_hot_keys(
                    documents, [self._key], INGESTED_AT, TIE_BREAK
                ),
                *existing_states,
            ]
        )
        deduplicated_df = history.deduplicate_states(
            states, [self._key], INGESTED_AT, TIE_BREAK
        )
        return history.collapse_to_versions(deduplicated_df, [self._key], INGESTED_AT)

    def _states_at(self, versions: DataFrame, observations: DataFrame) -> DataFrame:
        timestamps = observations.select(
            self._key, F.timestamp_micros("micros").alias(INGESTED_AT)
        )
        return history.states_at(versions, timestamps, [self._key], INGESTED_AT)


def _closed_partition(end_expr: str) -> str:
    return f"concat('closed-', {utc_day_sql(end_expr)})"


def build_change_feed(snapshots: DataFrame, key: str = "customer_id") -> DataFrame:
    """Derive inserts, updates and deletes from consecutive full snapshots, listing the changed fields of each update.

    Each document is joined to the next snapshot's timestamp. A key missing from that snapshot is treated as deleted
    at that time, which avoids a cross join of all keys and snapshots.
    """
    fields = sorted(name for name in snapshots.columns if name != "snapshot_at")
    documents = history.deduplicate_hot_keys(snapshots, [key], "snapshot_at", TIE_BREAK)
    deduplicated_df = history.deduplicate_states(
        documents, [key], "snapshot_at", TIE_BREAK
    )

    key_window = Window.partitionBy(key).orderBy("snapshot_at")
    comparison_df = lookup_join(
        deduplicated_df, _snapshot_intervals(snapshots), ["snapshot_at"]
    ).withColumns(
        {
            "before": F.lag(F.struct(*fields, "next_snapshot")).over(key_window),
            "next_seen": F.lead("snapshot_at").over(key_window),
        }
    )
    changed_fields = concat_matching_names(
        {name: F.expr(f"NOT {name} <=> before.{name}") for name in fields}
    )
    candidate_changes_sql = """
        stack(3,
            snapshot_at,   'insert', NULL,      NOT stayed,
            snapshot_at,   'update', differing, stayed AND differing <> '',
            next_snapshot, 'delete', NULL,      NOT next_seen <=> next_snapshot
        ) AS (snapshot_at, change_type, changed_fields, happened)
    """
    return (
        comparison_df.withColumns(
            {
                "differing": changed_fields,
                "stayed": F.expr("before.next_snapshot <=> snapshot_at"),
            }
        )
        .selectExpr(key, candidate_changes_sql)
        .filter("happened")
        .drop("happened")
    )


def _snapshot_intervals(snapshots: DataFrame) -> DataFrame:
    """Return each distinct snapshot timestamp with the following one as ``next_snapshot``."""
    descending_timeline = BlockedTimeline(
        [], F.desc("snapshot_at"), hourly_block("snapshot_at")
    )
    timestamps = descending_timeline.with_previous(
        snapshots.select("snapshot_at").distinct(), ["snapshot_at"]
    )
    return timestamps.selectExpr("snapshot_at", "previous.snapshot_at AS next_snapshot")
