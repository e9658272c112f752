"""Test that retrying partially completed tasks does not lose or duplicate rows, counts or files."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from tillhouse.plans import silver
from tillhouse.registry import QUERIES
from tillhouse.retail_data import RawData
from tillhouse.sources.parquet import TableFolder


@pytest.fixture
def first_attempts_fail(monkeypatch, tmp_path):
    """Fail the first attempt of each task that reads a raw table, after it has emitted some rows."""
    marker_path = str(tmp_path / "a task died")

    # The UDF runs on the executors, so it imports TaskContext locally.
    @F.udf("boolean", useArrow=False)
    def fail_on_first_attempt(row_index):
        from pyspark import TaskContext

        if row_index > 1000 and TaskContext.get().attemptNumber() == 0:
            open(marker_path, "w").close()
            raise OSError("executor lost")
        return True

    def inject_failure(read_fn):
        return lambda folder, table: read_fn(folder, table).filter(
            fail_on_first_attempt("_metadata.row_index")
        )

    monkeypatch.setattr(TableFolder, "read", inject_failure(TableFolder.read))
    monkeypatch.setattr(TableFolder, "stream", inject_failure(TableFolder.stream))
    yield
    assert (tmp_path / "a task died").exists()


@pytest.mark.parametrize(
    "name", ["medallion_refresh", "sales_by_store", "product_abc_classes"]
)
def test_task_retries_do_not_change_results(
    spark, data_dir, as_if_large, first_attempts_fail, name
):
    assert_matches_sql(spark, QUERIES[name], data_dir)


def test_rule_metrics_exclude_failed_attempts(
    spark, lake, data_dir, first_attempts_fail
):
    added_count = silver.update_silver(
        lake, "inventory", RawData(spark, data_dir).stream("inventory_events")
    )
    silver_df = lake.read("silver_inventory")
    valid_count = silver_df.filter("stock_level >= 0").count()
    assert added_count == silver_df.count()
    assert_rows_equal(
        lake.read("audit_rule_metrics").select("passed", "failed"),
        [(valid_count, added_count - valid_count)],
    )
