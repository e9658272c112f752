"""Tests that evaluate approximate queries against exact values and models against holdout months."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.building import IncrementalDataset
from tests.comparing import assert_rows_equal, run_sql_to_pandas, collect_sorted_rows
from tillhouse.analytics import queries as analytics
from tillhouse.models import queries as models
from tillhouse.retail_data import RAW_TABLES

HISTORY_FILTER = (
    "customer_id IS NOT NULL AND transaction_date BETWEEN '2025-01-01' AND '2025-09-30'"
)
LAST_QUARTER_FILTER = (
    "customer_id IS NOT NULL AND transaction_date BETWEEN '2025-10-01' AND '2025-12-31'"
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["as given", "with a backlog"])
def sales_dir(request, spark, data_dir, tmp_path):
    """Return the base dataset, or a copy with the first half-year's POS lines duplicated onto a single date."""
    if request.param == "as given":
        return data_dir
    dataset = IncrementalDataset(spark, str(tmp_path))
    for table in RAW_TABLES.values():
        dataset.deliver(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    first_half = pq.read_table(dataset.path("pos_transactions")).filter(
        pc.field("transaction_date") < "2025-07-01"
    )
    dataset.deliver(
        "pos_transactions",
        [{**line, "transaction_date": "2025-07-04"} for line in first_half.to_pylist()],
    )
    return dataset.folder


def result(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def test_approx_distinct_customers_within_tolerance_at_every_grain(spark, any_dir):
    exact = run_sql_to_pandas(
        any_dir,
        """SELECT store_id, sales_month, count(*) AS lines, count(DISTINCT customer_id) AS customers FROM purchases
        WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY CUBE (store_id, sales_month)""",
    )
    merged = result(analytics.approx_distinct_customers, spark, any_dir).merge(
        exact, how="outer", validate="1:1"
    )
    assert (merged.line_count == merged.lines).all()
    assert (
        abs(merged.customers_estimate - merged.customers)
        <= np.maximum(0.05 * merged.customers, 2)
    ).all()
    assert (merged.grain.str.contains("store") == merged.store_id.notna()).all()
    assert (merged.grain.str.contains("month") == merged.sales_month.notna()).all()


def test_approx_receipt_quantiles_within_rank_error_tolerance(spark, any_dir):
    receipts = run_sql_to_pandas(
        any_dir,
        """SELECT store_id, sum(quantity * product_price) AS value FROM typed_transactions
        WHERE transaction_id IS NOT NULL AND product_price IS NOT NULL AND quantity > 0
        GROUP BY store_id, transaction_id ORDER BY value""",
    )
    estimates = result(
        analytics.approx_receipt_value_quantiles, spark, any_dir
    ).set_index("store_id")
    assert len(estimates) == receipts.store_id.nunique()
    for store, values in receipts.groupby("store_id").value:
        n = len(values)
        assert estimates.receipts[store] == n
        for column, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            low, high = np.clip(
                [np.floor((q - 0.005) * n), np.ceil((q + 0.005) * n + 1)], 1, n
            ).astype(int)
            assert (
                values.iloc[low - 1] - 1e-6
                <= estimates[column][store]
                <= values.iloc[high - 1] + 1e-6
            )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sales_dir):
    sales = run_sql_to_pandas(
        sales_dir,
        "SELECT store_id, transaction_date, sum(quantity)::BIGINT FROM purchases GROUP BY ALL",
    )
    units = {(store, day): n for store, day, n in sales.itertuples(index=False)}
    forecast = result(models.store_demand_forecast, spark, sales_dir)
    keys = list(zip(forecast.store_id, forecast.forecast_date))
    actual = np.array([units.get(key, 0) for key in keys])

    assert set(forecast.groupby("store_id").forecast_date.nunique()) == {28}
    last_week = {
        day.weekday(): day for day in pd.date_range("2025-10-25", "2025-10-31").date
    }
    assert list(forecast.baseline_units) == [
        units.get((store, last_week[day.weekday()]), 0) for store, day in keys
    ]
    assert ((forecast.forecast_units - actual) ** 2).sum() < 0.8 * (
        (forecast.baseline_units - actual) ** 2
    ).sum()
    assert forecast.forecast_units.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_segments_have_lower_inertia_than_single_feature_quartiles(spark, data_dir):
    customers = result(models.customer_segments, spark, data_dir).sort_values(
        "customer_id", ignore_index=True
    )
    metrics = run_sql_to_pandas(
        data_dir,
        """SELECT customer_id, count(DISTINCT transaction_date) AS purchase_days,
            count(*) / purchase_days AS lines_per_day, avg((channel = 'online')::INT) AS online_share
        FROM purchases WHERE customer_id IS NOT NULL AND year(transaction_date) = 2025 GROUP BY 1 ORDER BY 1""",
    )
    pd.testing.assert_frame_equal(customers.drop(columns="segment"), metrics)

    features = pd.concat(
        [
            np.log(metrics.purchase_days),
            np.log(metrics.lines_per_day),
            metrics.online_share,
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroids = features.groupby(customers.segment).mean()
    nearest_centroid = np.linalg.norm(
        features.values[:, None] - centroids.values, axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (nearest_centroid == customers.segment).mean() >= 0.97
    )
    for column in features:
        assert inertia(customers.segment) < inertia(
            pd.qcut(features[column].rank(method="first"), 4, labels=False)
        )


def write_orders(spark, path, orders):
    """Write (date, customer ID, quantity) tuples as online orders for store 1 and return the dataset directory."""
    rows = [
        {
            "transaction_date": str(day),
            "customer_id": cust,
            "store_id": 1,
            "quantity": n,
        }
        for day, cust, n in orders
    ]
    return (
        IncrementalDataset(spark, str(path))
        .deliver("order_events", rows)
        .deliver("pos_transactions", [])
        .folder
    )


def test_forecast_adapts_to_recent_level_shift(spark, tmp_path):
    days = pd.date_range("2025-01-01", "2025-10-31").date
    folder = write_orders(
        spark,
        tmp_path,
        [(day, 1, 10 if str(day) >= "2025-10-03" else 1) for day in days],
    )
    assert list(
        result(models.store_demand_forecast, spark, folder).forecast_units
    ) == pytest.approx([10] * 28, rel=0.1)


def test_churn_model_handles_strong_weekly_seasonality(spark, data_dir, tmp_path):
    rng = np.random.default_rng(1)
    days = pd.date_range("2025-01-01", "2025-12-31")
    orders = []
    for customer in range(1200):
        lifetime_days = rng.integers(30, 270) if customer % 3 == 0 else len(days)
        visit_mask = rng.random(len(days)) < np.where(days.weekday == 5, 0.7, 0.01)
        orders += [
            (day, customer, 1)
            for day in days[:lifetime_days][visit_mask[:lifetime_days]].date
        ]
    for table in ("store_returns", "calendar_days", "inventory_events"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir}/{table}.parquet")
    assert_churn_is_predicted(spark, write_orders(spark, tmp_path, orders))


def test_churn_scores_meet_recency_baseline_auc_and_are_calibrated(spark, sales_dir):
    assert_churn_is_predicted(spark, sales_dir)


def assert_churn_is_predicted(spark, sales_dir):
    ground_truth = run_sql_to_pandas(
        sales_dir,
        f"""SELECT customer_id, DATE '2025-09-30' - max(transaction_date) AS recency_days,
            count(DISTINCT transaction_date) AS purchase_days,
            customer_id NOT IN (SELECT customer_id FROM purchases WHERE {LAST_QUARTER_FILTER}) AS churned
        FROM purchases WHERE {HISTORY_FILTER} GROUP BY customer_id""",
    )
    scored = result(models.customer_churn_scores, spark, sales_dir).merge(
        ground_truth, how="outer"
    )
    assert (
        len(scored) == len(ground_truth)
        and scored.churn_probability.between(0, 1).all()
    )

    def roc_auc(scores):
        n_churned = scored.churned.sum()
        n_retained = (~scored.churned).sum()
        return (
            scores.rank()[scored.churned].sum() - n_churned * (n_churned + 1) / 2
        ) / (n_churned * n_retained)

    assert roc_auc(scored.churn_probability) > roc_auc(scored.recency_days) - 0.01
    assert (
        (scored.churn_probability - scored.churned) ** 2
    ).mean() < 0.7 * scored.churned.var(ddof=0)


def get_products_by_customer(data_dir, period):
    purchases = run_sql_to_pandas(
        data_dir, f"SELECT * FROM purchases WHERE product_id IS NOT NULL AND {period}"
    )
    return purchases.groupby("customer_id").product_id.agg(set).to_dict()


def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, odd_dir, as_if_large
):
    purchased = get_products_by_customer(odd_dir, HISTORY_FILTER)
    catalog = set().union(*purchased.values())
    recommendations = result(
        models.product_recommendations, spark, odd_dir
    ).sort_values("product_rank")
    assert set(recommendations.customer_id) <= purchased.keys()
    for customer, products in purchased.items():
        customer_recs = recommendations[recommendations.customer_id == customer]
        assert list(customer_recs.product_rank) == list(
            range(1, min(10, len(catalog - products)) + 1)
        )
        assert (
            customer_recs.product_id.is_unique
            and set(customer_recs.product_id) <= catalog - products
        )
        assert customer_recs.score.is_monotonic_decreasing


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    train = get_products_by_customer(data_dir, HISTORY_FILTER)
    holdout = get_products_by_customer(data_dir, LAST_QUARTER_FILTER)
    buyer_counts = pd.Series(
        [product for products in train.values() for product in products]
    ).value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = [
        (c, p)
        for c in train
        for p in [p for p in best_sellers if p not in train[c]][:10]
    ]
    recommendations = result(models.product_recommendations, spark, data_dir)

    def count_hits(pairs):
        return sum(product in holdout.get(customer, ()) for customer, product in pairs)

    assert len(recommendations) == len(baseline)
    assert count_hits(
        zip(recommendations.customer_id, recommendations.product_id)
    ) > 1.15 * count_hits(baseline)


@pytest.mark.parametrize(
    ("model", "last_day"),
    [
        (models.store_demand_forecast, "2025-10-31"),
        (models.customer_churn_scores, "2025-09-30"),
        (models.product_recommendations, "2025-09-30"),
    ],
)
def test_models_do_not_leak_purchases_after_training_cutoff(
    spark, odd_dir, tmp_path, model, last_day
):
    train_dataset = IncrementalDataset(spark, str(tmp_path))
    for table in ("pos_transactions", "order_events"):
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        train_dataset.deliver(
            table, rows.filter(pc.field("transaction_date") <= last_day)
        )
    full_result = collect_sorted_rows(model(spark, odd_dir))
    assert_rows_equal(model(spark, train_dataset.folder), full_result)
    assert all(
        np.isfinite(value) and value >= 0
        for row in full_result
        for value in row
        if isinstance(value, float)
    )


def test_models_handle_single_purchase(spark, tmp_path):
    order = {
        "transaction_date": "2025-03-01",
        "customer_id": 1,
        "store_id": 1,
        "product_id": 1,
        "quantity": 1,
    }
    folder = (
        IncrementalDataset(spark, str(tmp_path))
        .deliver("order_events", [order])
        .deliver("pos_transactions", [])
        .folder
    )
    assert_rows_equal(models.customer_segments(spark, folder), [(1, 1, 1.0, 1.0, 0)])
    assert_rows_equal(models.customer_churn_scores(spark, folder), [(1, 213, 1, 2 / 3)])
    assert (
        models.store_demand_forecast(spark, folder).where("forecast_units >= 0").count()
        == 28
    )
    assert models.product_recommendations(spark, folder).isEmpty()
