"""Tests for idempotent table writes, crash recovery, persistence across sessions and audit logging."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_rows_equal
from tillhouse.lake import scratch
from tillhouse.lake.audit import audited
from tillhouse.lake.catalog import Partitioning
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.lake.paths import SharedPath
from tillhouse.quality.loads import build_run_history
from tillhouse.session import preferring, run_concurrently

TENS_PARTITIONING = Partitioning("tens", "k DIV 10")


def create_amounts_df(spark, *rows):
    return create_df(spark, "k int, n bigint", rows)


def add(table, load_id, *rows):
    """Merge rows into the table by summing amounts per key, deleting keys whose sum is zero."""

    def sum_by_key(combined_df):
        return combined_df.groupBy("k").agg(F.sum("n").alias("n")).filter("n <> 0")

    table.merge(
        load_id, create_amounts_df(table.spark, *rows), sum_by_key, TENS_PARTITIONING
    )


def list_data_files(table, pattern="**/*.parquet"):
    return set(Path(table.location.uri.removeprefix("file:")).glob(pattern))


def with_empty_catalog(lake):
    """Return a lakehouse on the same storage with no tables registered, simulating a new session."""
    schemas = {layer: f"{name}_again" for layer, name in lake.settings.schemas.items()}
    return Lakehouse(lake.spark, replace(lake.settings, schemas=schemas))


def test_reading_missing_table_raises(lake):
    with pytest.raises(LookupError, match="gold_fact_sales"):
        lake.read("gold_fact_sales")


def test_replace_overwrites_data_and_schema(spark, lake):
    table = lake.table("gold_dim_stores")
    table.replace(create_amounts_df(spark, (1, 1), (22, 2)), TENS_PARTITIONING)
    assert table.replace(create_df(spark, "name string", [("only",)])) == 1
    assert_rows_equal(spark.table(table.name), [("only",)])
    assert spark.catalog.getTable(table.name).description == "The stores, as delivered."


def test_replace_preserves_existing_rows_when_source_fails(spark, lake):
    table = lake.table("bronze_products")
    table.replace(create_amounts_df(spark, (1, 1)))
    with pytest.raises(Exception, match="connection lost"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('connection lost'), id) AS id"
            )
        )
    assert_rows_equal(table.read(), [(1, 1)])


def test_derived_table_is_rewritten_only_when_source_changes(spark, lake):
    source = lake.table("silver_stores")
    derived = lake.table("gold_dim_stores")
    source.append("a", create_amounts_df(spark, (1, 1)))
    derived.derive(source.read())
    initial_files = list_data_files(derived)
    derived.derive(source.read())
    assert list_data_files(derived) == initial_files
    source.append("b", create_amounts_df(spark, (2, 2)))
    derived.derive(source.read())
    assert_rows_equal(derived.read(), [(1, 1), (2, 2)])


def test_append_is_idempotent_and_supports_schema_evolution(spark, lake):
    table = lake.table("bronze_things")
    for _ in range(2):
        assert table.append(
            "a/1", create_amounts_df(spark, (1, 5)), total=F.sum("n")
        ) == {"rows": 1, "total": 5}
    table.append("b", create_df(spark, "note string, k int", [("new", 2)]))
    assert_rows_equal(table.read(), [(1, 5, None), (2, None, "new")])


def test_failed_append_commits_no_rows(spark, lake):
    table = lake.table("bronze_things")
    with pytest.raises(Exception, match="broken row"):
        table.append(
            "a",
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('broken row'), id) AS id"
            ),
        )
    assert table.read().isEmpty()
    assert table.append("a", spark.range(100))["rows"] == table.read().count() == 100


def test_table_supports_concurrent_appends(spark, lake):
    table = lake.table("audit_things")
    run_concurrently(
        spark,
        [partial(table.append, f"load{n}", spark.range(n, n + 1)) for n in range(6)],
    )
    assert_rows_equal(table.read(), [(n,) for n in range(6)])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(lake):
    table = lake.table("gold_sums")
    add(table, "a", (1, 1), (11, 1), (None, 1))
    unaffected_files = list_data_files(table, "tens=1/*.parquet")
    for load_id in ("a", "b", "b", "a"):
        add(table, load_id, (1, 10), (21, 10), (None, 10))
    assert_rows_equal(table.read(), [(1, 11), (11, 1), (21, 10), (None, 11)])
    assert unaffected_files and unaffected_files <= list_data_files(table)
    assert table.applied_loads() == ["a", "b"]


def test_merge_can_delete_all_rows_in_partition(lake):
    table = lake.table("gold_sums")
    add(table, "a", (1, 1), (11, 1), (None, 1))
    add(table, "b", (11, -1), (None, -1))
    assert_rows_equal(table.read(), [(1, 1)])


def test_writes_clean_up_only_their_own_staging_directories(spark, lake):
    merged = lake.table("gold_sums")
    appended = lake.table("bronze_things")
    (merged.state / "staged-by-another-run").make_folder()
    for load_id in "ab":
        add(merged, load_id, (1, 1))
        appended.append(load_id, create_amounts_df(spark, (1, 1)))
    assert [
        name for name in merged.state.child_names() if name.startswith("staged")
    ] == ["staged-by-another-run"]
    assert appended.state.child_names() == ["definition.json"]


@pytest.mark.parametrize("next_load", ["b", "c"])
def test_next_merge_recovers_interrupted_commit(lake, next_load):
    table = lake.table("gold_sums")
    add(table, "a", (1, 1), (11, 1))
    with mock.patch.object(
        SharedPath, "touch", side_effect=OSError("crash")
    ), pytest.raises(OSError):
        add(table, "b", (1, 10), (11, 10))
    # Simulate a crash mid-commit: one partition is already updated and the other is corrupt.
    for file in list_data_files(table, "tens=1/*.parquet"):
        file.write_bytes(b"")

    reopened_table = with_empty_catalog(lake).table("gold_sums")
    add(reopened_table, next_load, (1, 10), (11, 10))
    expected_total = 11 if next_load == "b" else 21
    assert_rows_equal(
        reopened_table.read(), [(1, expected_total), (11, expected_total)]
    )


def test_empty_catalog_discovers_existing_tables(spark, lake):
    lake.table("bronze_appended").append("a", create_amounts_df(spark, (1, 1)))
    lake.table("bronze_replaced").replace(create_amounts_df(spark))
    add(lake.table("gold_merged"), "a", (1, 1), (11, 1))
    expected_counts = {"bronze_appended": 1, "bronze_replaced": 0, "gold_merged": 2}
    assert_rows_equal(
        with_empty_catalog(lake).row_counts(list(expected_counts)),
        expected_counts.items(),
    )


def test_replace_rejects_table_name_owned_by_another_deployment(spark, lake, tmp_path):
    other_lake = Lakehouse(
        spark, replace(lake.settings, root=str(tmp_path / "other lake é"))
    )
    for _ in range(2):
        other_lake.table("gold_dim_stores").replace(create_amounts_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="is taken"):
        lake.table("gold_dim_stores").replace(create_amounts_df(spark, (2, 2)))
    assert_rows_equal(other_lake.read("gold_dim_stores"), [(1, 1)])


def test_audited_logs_outcomes_and_propagates_errors(lake):
    with audited(lake, "good") as run:
        run.records_processed = 150
    with pytest.raises(ValueError, match="no such feed"), audited(lake, "bad") as run:
        run.records_processed = 7
        raise ValueError("no such feed")

    audit_df = lake.read("audit_log")
    assert_rows_equal(
        audit_df.select("job_name", "status", "records_processed"),
        [
            ("good", "STARTED", 0),
            ("good", "SUCCESS", 150),
            ("bad", "STARTED", 0),
            ("bad", "FAILED", 0),
        ],
    )
    runs = {row["job_name"]: row for row in build_run_history(audit_df).collect()}
    assert runs["good"]["error_message"] is None
    assert (
        runs["bad"]["error_message"].startswith("Traceback")
        and "no such feed" in runs["bad"]["error_message"]
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(10).count())]
        )
    assert results == [10]


def test_preferred_config_respects_explicit_values_and_is_unset_on_exit(spark):
    config_key = "spark.sql.files.openCostInBytes"
    with preferring(spark, config_key, 1), preferring(
        spark, "spark.sql.shuffle.partitions", 3
    ):
        with preferring(spark, config_key, 1):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get(config_key) == "1"
    assert spark.conf.get(config_key, None) is None


def test_scratch_folder_uses_configured_checkpoint_directory(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        spark.conf, "get", {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}.get
    )
    assert scratch.create_scratch_folder(spark).uri.startswith(f"file:{tmp_path}/")


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_folder(mock_spark)
