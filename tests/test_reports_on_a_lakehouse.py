"""Tests that reports return the same results on a lakehouse as on its raw source tables."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql
from tests.test_physical_plans import get_plan_operators
from tillhouse.functions.parsing import ID_PARSERS
from tillhouse.ingest import topics
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.plans import medallion
from tillhouse.plans.histories import CollectionHistory
from tillhouse.registry import REPORTS
from tillhouse.retail_data import RAW_TABLES, RawData
from tillhouse.schemas import EVENT_SCHEMAS
from tillhouse.sql import get_query_sql

# Exclude audit_run_history because a lakehouse has its own audit log.
COMPARABLE_REPORTS = [
    name
    for name, report in REPORTS.items()
    if get_query_sql(report) and name != "audit_run_history"
]


@pytest.fixture(scope="module")
def filled_lake(spark, data_dir):
    data = RawData(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    for key in RAW_TABLES:
        df = data.bronze().read(key)
        file_sourced_id_columns = [
            name for name in ID_PARSERS if {name, "_source_file"} <= set(df.columns)
        ]
        lake.table(key).append(
            "all",
            df.withColumns(
                {name: F.col(name).cast("string") for name in file_sourced_id_columns}
            ),
        )
    topics.archive_topics(lake, data.broker(), EVENT_SCHEMAS)
    medallion.refresh(lake)
    CollectionHistory(lake, "products").update(lake.stream("bronze_products"))
    return lake


@pytest.mark.parametrize("name", COMPARABLE_REPORTS)
def test_report_matches_sql_without_cross_joins_or_python_udfs(
    spark, filled_lake, data_dir, name
):
    report = REPORTS[name](spark, filled_lake)
    assert not [
        op
        for op in get_plan_operators(report)
        if "Cartesian" in op or "NestedLoop" in op or "Python" in op
    ]
    assert_rows_equal(
        report, collect_sorted_rows(run_sql(data_dir, get_query_sql(REPORTS[name])))
    )


def test_run_history_reads_lakehouse_audit_log(spark, filled_lake):
    runs = REPORTS["audit_run_history"](spark, filled_lake).select(
        "job_name", "outcome"
    )
    assert_rows_equal(
        runs, [("raw_topic_ingestion", "SUCCESS"), ("medallion_refresh", "SUCCESS")]
    )
