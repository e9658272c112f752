"""Data quality rules, defined as named SQL conditions. A row fails a rule if it evaluates to false or null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import concat_matching_names
from tillhouse.settings import Rules


def passes_all(rules: Rules) -> Column:
    """Test whether a row passes every rule. The result is never null."""
    return F.expr(f"({_conjunction(rules)}) IS TRUE")


def keep_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule, using a plain filter to allow predicate pushdown."""
    return df.filter(_conjunction(rules))


def keep_invalid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with the names of those rules in ``failed_rules``."""
    violations = {
        name: F.expr(f"({condition}) IS NOT TRUE") for name, condition in rules.items()
    }
    return df.filter(~passes_all(rules)).withColumn(
        "failed_rules", concat_matching_names(violations)
    )


def pass_counters(rules: Rules) -> dict[str, Column]:
    """Return one aggregate per rule that counts passing rows, for use in ``agg`` or as observed write metrics."""
    return {
        _counter_name(index): F.count_if(F.expr(condition))
        for index, condition in enumerate(rules.values())
    }


def count_rule_results(
    df: DataFrame, dataset: str, rules: Rules, *group_cols: str
) -> DataFrame:
    """Count ``passed`` and ``failed`` rows per rule and group in a single pass."""
    counters = [counter.alias(name) for name, counter in pass_counters(rules).items()]
    return unpivot_rule_counts(
        df.groupBy(*group_cols).agg(F.count("*").alias("rows"), *counters),
        dataset,
        rules,
        *group_cols,
    )


def unpivot_rule_counts(
    totals: DataFrame, dataset: str, rules: Rules, *group_cols: str
) -> DataFrame:
    """Unpivot the pass counters into one row per rule, deriving ``failed`` from the ``rows`` column."""
    rule_names = F.lit(list(rules)).cast("array<string>")
    pass_counts = F.array(*map(_counter_name, range(len(rules)))).cast("array<bigint>")
    per_rule = totals.select(
        "*",
        F.explode(F.map_from_arrays(rule_names, pass_counts)).alias(
            "rule_name", "passed"
        ),
    )
    failed = F.expr("rows - passed").alias("failed")
    return per_rule.select(
        F.lit(dataset).alias("dataset"), "rule_name", *group_cols, "passed", failed
    )


def _conjunction(rules: Rules) -> str:
    return " AND ".join(f"({condition})" for condition in rules.values()) or "true"


def _counter_name(index: int) -> str:
    return f"passed_{index}"
