"""Apply the configured data quality rules to report metrics, filter rows and quarantine failures."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.lineage import SOURCE, SOURCE_FILE
from tillhouse.functions.parsing import parse_columns
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators.rows import union_all, union_with_label
from tillhouse.operators.rules import keep_invalid, keep_valid, count_rule_results
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULT_RULES, Rules
from tillhouse.streaming.runs import for_each_load


def rule_report(
    datasets: Mapping[str, DataFrame], rules: Mapping[str, Rules] = DEFAULT_RULES
) -> DataFrame:
    """Count passes and failures per dataset and rule. Datasets missing from ``rules`` are not checked."""
    return union_all(
        count_rule_results(parse_columns(df), name, rules.get(name, {}))
        for name, df in datasets.items()
    )


def valid_rows(
    datasets: Mapping[str, DataFrame], rules: Mapping[str, Rules] = DEFAULT_RULES
) -> DataFrame:
    """Union the parsed rows that pass all their rules, labeled by ``dataset``."""
    valid_dfs = {
        name: keep_valid(parse_columns(df), rules.get(name, {}))
        for name, df in datasets.items()
    }
    return union_with_label("dataset", valid_dfs)


def quarantine(lake: Lakehouse, dataset: str, bronze: DataFrame) -> DataFrame:
    """Split a stream's new rows into ``silver_valid_<dataset>`` and ``silver_quarantined_<dataset>``.

    Each row is written to exactly one table and keeps its ingestion timestamp, so invalid rows can be traced to
    their load. Returns the quarantined rows.
    """
    rules = lake.settings.rules_for(dataset)
    valid_table = lake.table(f"silver_valid_{dataset}")
    quarantine_table = lake.table(f"silver_quarantined_{dataset}")

    def write_batch(batch: DataFrame, load_id: str) -> None:
        parsed = parse_columns(batch)
        outputs = {
            valid_table: keep_valid(parsed, rules),
            quarantine_table: keep_invalid(parsed, rules),
        }
        run_concurrently(
            lake.spark,
            [partial(table.append, load_id, df) for table, df in outputs.items()],
        )

    for_each_load(bronze.drop(SOURCE, SOURCE_FILE), quarantine_table, write_batch)
    return quarantine_table.read()
