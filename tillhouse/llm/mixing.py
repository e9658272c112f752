"""Corpus sampling that matches target token shares on several margins at once, using iterative proportional fitting.

Tokens are summed per cell, a combination of levels such as one source, language and topic. Raking (Deming and
Stephan, 1940) then rescales the cells' sampling rates to each margin in turn until all margins converge. Effective
rates are capped at 1, so when a cell is exhausted, the other cells of its level compensate.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import build_map_column, quoted
from tillhouse.lake.scratch import materialize_with_metrics, scratch_scope
from tillhouse.llm.frames import PassthroughFrame, draw, level_of, sanitize_text
from tillhouse.operators.lookup import Lookup, lookup_join

# Up to this many cells are raked in a single task, without shuffles. Larger tables need a groupBy and join per step.
ONE_TASK_CELLS = 100_000
_SWEEPS_PER_JOB = 4
# Prevents the rate from growing without bound when a level's target is unreachable.
_MAX_RATE = 1e9
# Shorter words are mostly stop words, which carry no topic information.
_TOPIC_WORD_BYTES = 6


class UnmetTargetWarning(UserWarning):
    """The corpus does not have enough tokens in the required cells to meet every target."""


@dataclass(frozen=True)
class TemperatureTarget:
    """A target proportional to each level's token count raised to ``exponent``: 1 keeps the shares, 0 is uniform."""

    exponent: float


Target = Mapping[str | int | None, float] | TemperatureTarget


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens``, the whitespace-delimited word count, and a lexical ``topic`` for a corpus without topic labels.

    The topic is the MinHash of the text's long words, modulo ``topics``. The more vocabulary two texts share, the
    more likely they get the same topic. A text without long words, including a null or empty one, gets topic 0.
    """
    frame = PassthroughFrame(
        docs, words=F.regexp_extract_all(sanitize_text(), F.lit(r"\S+"), 0)
    )
    min_hash_sql = f"array_min(transform(words, word -> IF(octet_length(word) >= {_TOPIC_WORD_BYTES}, xxhash64(word), NULL)))"
    topic = F.expr(f"CAST(coalesce(pmod({min_hash_sql}, {topics}), 0) AS INT)")
    return frame.restore(frame.rows, n_tokens=F.size("words").cast("long"), topic=topic)


def with_mixture_sample(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep: float,
    tokens: str = "n_tokens",
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
) -> DataFrame:
    """Add each row's calibrated sampling ``probability`` and a ``sampled`` flag.

    Null is treated as a regular level. Null or negative token counts are treated as 0, and such rows are sampled at
    their cell's rate. Duplicate rows are all counted and are sampled together. Empty input gives empty output, and
    existing columns with the output names are replaced. If the targets cannot all be met, the last margin takes
    precedence as far as the corpus allows, and an ``UnmetTargetWarning`` reports the error.

    Args:
        docs: The corpus. It is scanned twice, and is not shuffled unless the cell table is too large to broadcast.
        targets: Maps each column to its levels' relative weights, or to a ``TemperatureTarget``. Omitted levels get
            zero weight, and the weight of a level without tokens is redistributed to the others.
        keep: The fraction of all tokens to sample.
        tokens: The name of the token count column.
        key_cols: The columns that determine a row's random draw.
        seed: The random seed for sampling.
        tolerance: The relative error allowed in any level's expected token count.
        max_sweeps: The maximum number of sweeps over the margins.
    """
    if not targets or not 0 < keep <= 1:
        raise ValueError(
            "give at least one target, and a share to keep above 0 and at most 1"
        )
    margins = {
        f"margin_{index}": target for index, target in enumerate(targets.values())
    }
    frame = PassthroughFrame(
        docs,
        tokens=F.greatest(F.col(quoted(tokens)).cast("double"), F.lit(0.0)),
        drawn=draw(f"mix {seed}", *key_cols),
        **dict(zip(margins, map(level_of, targets))),
    )
    with scratch_scope() as retain:
        cells = frame.rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens"))
        rate_lookup = Lookup(
            _rake_cells(cells, margins, keep, tolerance, max_sweeps), list(margins)
        )
        retain(rate_lookup.table)
    df = rate_lookup.attach(frame.rows)
    return frame.restore(
        df, probability=F.col("probability"), sampled=F.expr("drawn < probability")
    )


def _rake_cells(
    cells: DataFrame,
    margins: dict[str, Target],
    keep: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Run iterative proportional fitting and return each cell's levels and sampling ``probability``."""
    cells, totals = materialize_with_metrics(
        cells.withColumn("rate", F.lit(float(keep))), tokens=F.sum("tokens")
    )
    single_task = totals["rows"] <= ONE_TASK_CELLS
    cells = _with_token_targets(
        cells, margins, keep * (totals["tokens"] or 0.0), single_task
    )

    expected_tokens_sql = "tokens * least(rate, 1)"
    max_error = float("inf")
    for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
        for margin in [*margins] * _SWEEPS_PER_JOB:
            factor_sql = f"coalesce(try_divide({margin}_goal, total), 1)"
            rate = F.expr(f"least(rate * {factor_sql}, {_MAX_RATE}D)")
            error = F.expr(f"abs({factor_sql} - 1)")
            cells = _with_marginal_total(
                cells, margin, expected_tokens_sql, single_task
            )
            cells = cells.withColumns({"rate": rate, f"{margin}_gap": error}).drop(
                "total"
            )
        errors = F.array(*(f"{margin}_gap" for margin in margins))
        cells, metrics = materialize_with_metrics(cells, gap=F.max(F.array_max(errors)))
        prev_max_error = max_error
        max_error = metrics["gap"] or 0.0
        if (
            max_error <= tolerance
            or abs(prev_max_error - max_error) <= tolerance * max_error
        ):
            break
    if max_error > tolerance:
        warnings.warn(
            f"the mixture misses a target by {max_error:.1%} of that level's tokens",
            UnmetTargetWarning,
            3,
        )
    return cells.selectExpr(*margins, "least(rate, 1) AS probability")


def _with_token_targets(
    cells: DataFrame, margins: dict[str, Target], budget: float, single_task: bool
) -> DataFrame:
    """Add, for each margin, the target token count of the cell's level."""
    weight_sums = []
    for margin, target in margins.items():
        cells = _with_marginal_total(cells, margin, "tokens", single_task).withColumn(
            f"{margin}_goal", _target_weight(margin, target)
        )
        cells = cells.withColumnRenamed("total", f"{margin}_tokens")
        weight_sums.append(
            F.expr(f"sum({margin}_goal * try_divide(tokens, {margin}_tokens))")
        )
    scales = (
        budget / total_weight if total_weight else 0.0
        for total_weight in cells.agg(*weight_sums).first()
    )
    return cells.withColumns(
        {
            f"{name}_goal": F.col(f"{name}_goal") * scale
            for name, scale in zip(margins, scales)
        }
    )


def _target_weight(margin: str, target: Target) -> Column:
    if isinstance(target, TemperatureTarget):
        return F.when(F.col("total") > 0, F.pow("total", target.exponent)).otherwise(
            0.0
        )
    if any(weight < 0 for weight in target.values()):
        raise ValueError("a target weight cannot be negative")
    weights = {
        "" if level is None else f"={level}": F.lit(float(weight))
        for level, weight in target.items()
    }
    return F.coalesce(
        F.try_element_at(build_map_column(weights, "map<string,double>"), margin),
        F.lit(0.0),
    )


def _with_marginal_total(
    cells: DataFrame, margin: str, value_sql: str, single_task: bool
) -> DataFrame:
    """Add ``total``, the sum of a SQL expression over all cells of the same level."""
    if single_task:
        return cells.coalesce(1).selectExpr(
            "*", f"sum({value_sql}) OVER (PARTITION BY {margin}) AS total"
        )
    return lookup_join(
        cells, cells.groupBy(margin).agg(F.expr(f"sum({value_sql}) AS total")), [margin]
    )
