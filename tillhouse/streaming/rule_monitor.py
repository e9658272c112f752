"""Daily data quality rule metrics, updated as bronze rows arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import build_map_column
from tillhouse.functions.lineage import INGESTED_AT
from tillhouse.functions.parsing import parse_columns
from tillhouse.functions.times import utc_day
from tillhouse.lake.catalog import Partitioning
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators.rows import union_with_label
from tillhouse.settings import Rules
from tillhouse.streaming.runs import merge_stream

MONITORED_DATASETS = ("transactions", "orders", "inventory")


def monitor_rules(
    lake: Lakehouse, streams: Mapping[str, DataFrame], alert_percent: float = 5
) -> DataFrame:
    """Maintain pass and fail counts per dataset, rule and load date, and return the table.

    A date is flagged with ``is_alert`` if more than ``alert_percent`` percent of its rows fail the rule.
    """

    def aggregate_results(results_df: DataFrame) -> DataFrame:
        grouped = results_df.groupBy("dataset", "rule_name", "load_date")
        totals_df = grouped.agg(
            F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
        )
        return totals_df.withColumn(
            "is_alert", F.expr(f"100 * failed > {alert_percent} * (passed + failed)")
        )

    rule_results = {
        name: _explode_rule_results(stream, lake.settings.rules_for(name))
        for name, stream in streams.items()
    }
    table = lake.table("audit_daily_rule_metrics")
    merge_stream(
        union_with_label("dataset", rule_results),
        table,
        aggregate_results,
        Partitioning("load_year", "year(load_date)"),
    )
    return table.read()


def _explode_rule_results(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one pass/fail row per input row and rule, so that all datasets share the same schema."""
    results_map = build_map_column(
        {name: F.expr(condition) for name, condition in rules.items()},
        "map<string,boolean>",
    )
    load_date = utc_day(INGESTED_AT).alias("load_date")
    results_df = parse_columns(df).select(
        load_date, F.explode(results_map).alias("rule_name", "holds")
    )
    return results_df.selectExpr(
        "rule_name",
        "load_date",
        "IF(holds, 1, 0) AS passed",
        "IF(holds, 0, 1) AS failed",
    )
