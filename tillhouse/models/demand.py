"""Store-level demand forecasting and brand-level price elasticity."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import filter_parsed
from tillhouse.functions.times import Period
from tillhouse.lake.scratch import materialize, materialize_with_metrics
from tillhouse.plans.sales import filter_to_period

_WEEKDAYS = range(7)
# Candidate half-lives in weeks, and the number of most recent weeks used to backtest them.
_HALF_LIVES = (16, 8, 4, 2, 1, 0.5)
_BACKTEST_WEEKS = 8


def forecast_store_demand(
    purchases: DataFrame,
    period: Period,
    horizon_days: int = 28,
    prior_units: float = 2000,
) -> DataFrame:
    """Train on ``period`` and forecast each store's daily units for the next ``horizon_days``.

    The forecast is chain-wide level * store share * weekday factor. Level and share are exponentially weighted
    weekly means. Each uses the half-life with the lowest backtest error, to track recent shifts while smoothing
    noise. Shares and factors are normalized by weekly chain volume, so high-volume weeks do not dominate. Weekday
    factors are shrunk toward the chain's pattern with a prior weight of ``prior_units``, which stabilizes the
    estimates for small stores. ``baseline_units`` is a seasonal naive forecast that repeats the last week.
    """
    sales = filter_to_period(purchases.filter("store_id IS NOT NULL"), period)
    daily = sales.groupBy("store_id", "transaction_date").agg(
        F.sum("quantity").alias("units")
    )
    week = (F.datediff(F.lit(period.last), "transaction_date") / 7).cast("int")
    daily = materialize(
        daily.withColumns({"week": week, "weekday": F.weekday("transaction_date")})
    )

    totals = dict(daily.groupBy("week").sum("units").collect())
    chain_units = np.array(
        [
            totals.get(n, 0) / min(period.days - 7 * n, 7)
            for n in range(max(totals, default=0) + 1)
        ]
    )
    residuals = [
        [
            chain_units[n] - chain_units @ _decay_weights(chain_units, half_life, n + 1)
            for n in _backtest_weeks(chain_units)
        ]
        for half_life in _HALF_LIVES
    ]
    level = chain_units @ _decay_weights(
        chain_units, _HALF_LIVES[np.square(residuals).sum(axis=1).argmin()]
    )

    stores, metrics = materialize_with_metrics(
        _summarize_stores(daily, chain_units, period),
        pattern=_per_weekday("coalesce(sum(by_weekday[{day}]), 0)"),
        errors=F.array(
            *(_share_error(chain_units, half_life) for half_life in _HALF_LIVES)
        ),
    )
    factors = []
    for day in _WEEKDAYS:
        prior = (
            prior_units
            / (level or 1)
            * metrics["pattern"][day]
            / (sum(metrics["pattern"]) or 1)
        )
        day_count = len(range((period.last.weekday() - day) % 7, period.days, 7))
        factors.append((F.col("by_weekday")[day] + float(prior)) / max(day_count, 1))
    share = F.expr(
        _weighted_share_sql(chain_units, _HALF_LIVES[np.argmin(metrics["errors"])])
    )
    stores = stores.withColumns(
        {"factors": F.array(*factors), "scale": 7 * float(level) * share / sum(factors)}
    )

    horizon = Period(
        period.last + timedelta(days=1), period.last + timedelta(days=horizon_days)
    )
    return stores.withColumn("forecast_date", horizon.each_day()).selectExpr(
        "store_id",
        "forecast_date",
        "scale * factors[weekday(forecast_date)] AS forecast_units",
        "last_week[weekday(forecast_date)] AS baseline_units",
    )


def brand_elasticity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each brand's price elasticity by regressing log quantity on log price with product fixed effects.

    Centring within each product removes price differences between products. The centred sums are computed in one
    pass, so the brand join sees only one row per product. Elasticity is null when prices never vary.
    """
    per_product = (
        filter_parsed(purchases, "unit_price > 0")
        .selectExpr("product_id", "ln(unit_price) AS x", "ln(quantity) AS y")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_sxx("y", "x").alias("sxx"),
        )
    )
    with_brand = per_product.join(
        products.filter("product_brand IS NOT NULL"), "product_id"
    )
    return with_brand.groupBy("product_brand").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("products"),
        F.expr("IF(sum(sxx) < 1e-9, NULL, sum(sxy) / sum(sxx)) AS elasticity"),
    )


def _summarize_stores(
    daily: DataFrame, chain_units: np.ndarray, period: Period
) -> DataFrame:
    """Aggregate each store's weekly shares, normalized units per weekday, and daily units in the last week."""
    normalized = daily.withColumn(
        "relative", F.col("units") / F.get(F.lit(chain_units), "week")
    )
    shares = (
        f"sum(IF(week = {n}, relative, 0)) / {min(period.days - 7 * n, 7)}"
        for n in range(len(chain_units))
    )
    return normalized.groupBy("store_id").agg(
        F.expr(f"array({', '.join(shares)}) AS shares"),
        _per_weekday("sum(IF(weekday = {day}, relative, 0))").alias("by_weekday"),
        _per_weekday("sum(IF(weekday = {day} AND week = 0, units, 0))").alias(
            "last_week"
        ),
    )


def _backtest_weeks(chain_units: np.ndarray) -> range:
    """Return the week indices to backtest. ``chain_units`` holds mean daily units per week, most recent first."""
    return range(min(_BACKTEST_WEEKS, len(chain_units) - 1))


def _decay_weights(
    chain_units: np.ndarray, half_life: float, min_age: int = 0
) -> np.ndarray:
    """Return exponential decay weights that sum to 1, excluding the ``min_age`` most recent weeks."""
    ages = np.arange(len(chain_units))
    weights = 0.5 ** (ages / half_life) * (ages >= min_age)
    return weights / weights.sum()


def _weighted_share_sql(
    chain_units: np.ndarray, half_life: float, min_age: int = 0
) -> str:
    """Return SQL for a store's exponentially weighted share, ignoring weeks in which the chain had no sales."""
    weights = _decay_weights(chain_units, half_life, min_age) * (chain_units > 0)
    weights_sql = ", ".join(f"{weight}D" for weight in weights / (weights.sum() or 1))
    return f"aggregate(zip_with(shares, array({weights_sql}), (a, b) -> a * b), 0D, (a, b) -> a + b)"


def _share_error(chain_units: np.ndarray, half_life: float) -> Column:
    squared_errors = (
        f"pow(shares[{n}] - {_weighted_share_sql(chain_units, half_life, n + 1)}, 2)"
        for n in _backtest_weeks(chain_units)
        if chain_units[n]
    )
    return F.expr(f"coalesce(sum({' + '.join(squared_errors) or '0D'}), 0)")


def _per_weekday(agg_template: str) -> Column:
    """Return an array with the SQL aggregate evaluated for each ``{day}``, where Monday is 0."""
    return F.array(*(F.expr(agg_template.format(day=day)) for day in _WEEKDAYS))
