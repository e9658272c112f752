"""Tests for quality scoring. Both the clean and the deliberately degraded texts are synthetic."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tillhouse.llm import quality
from tillhouse.llm.quality import (
    FtrlParams,
    fit_quality_model,
    fit_ftrl_weights,
    with_quality_score,
)
from tillhouse.llm.queries import IS_HELD_OUT, quality_scores
from tillhouse.llm.training import bounded_sample, deduplicate_examples, join_labels

EXAMPLE = "text string, label int"


def generate_examples(seed, count):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        text = generate_text(rng, rng.randrange(20, 80))
        repetitive_text = " ".join(word for word in text.split()[:5] for _ in range(9))
        low_quality_text = rng.choice(
            [text.upper(), repetitive_text, generate_text(rng, 60, common="click buy")]
        )
        rows.append((text, 1) if rng.random() < 0.6 else (low_quality_text, 0))
    return rows


def test_ftrl_matches_published_update_rule():
    rng = random.Random(11)
    params = FtrlParams(alpha=0.3, beta=1, l1=0.4, l2=0.2, epochs=1, min_updates=0)
    rows = [
        (rng.sample(range(12), 4), [rng.random() for _ in range(4)], rng.random() < 0.5)
        for _ in range(60)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i):
        return (
            0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.2)
        )

    for features, values, label in rows:
        error = (
            1
            / (1 + math.exp(-sum(get_weight(i) * x for i, x in zip(features, values))))
            - label
        )
        for i, x in zip(features, values):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.3 * get_weight(i)
            n[i] += (error * x) ** 2
    weights = fit_ftrl_weights(
        [
            (np.array(features), np.array(values), label)
            for features, values, label in rows
        ],
        params,
    )
    assert weights[:12] == pytest.approx([get_weight(i) for i in range(12)])
    assert 0 < np.count_nonzero(weights) < 12


def test_sharded_training_on_sample_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_BYTES", 100_000)
    train_df = create_df(spark, EXAMPLE, generate_examples(1, 900))
    model, refit_model = (
        fit_quality_model(df, max_bytes=250_000)
        for df in (train_df, train_df.repartition(5))
    )
    assert np.array_equal(model.features, refit_model.features) and np.allclose(
        model.weights, refit_model.weights
    )
    scored_rows = collect_records(
        with_quality_score(create_df(spark, EXAMPLE, generate_examples(2, 200)), model)
    )
    assert (
        np.mean([(row["score"] > 0.5) == row["label"] for row in scored_rows]) >= 0.98
    )


def test_held_out_documents_are_scored_accurately_and_excluded_from_training(
    spark, data_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_by_id = {
        row["doc_id"]: row for row in collect_records(quality_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    is_correct = [
        scored_by_id[row["doc_id"]]["predicted"] == row["quality"]
        for row in collect_records(labels_df.filter(IS_HELD_OUT))
    ]
    assert np.mean(is_correct) >= 0.95

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    labels_df.withColumn(
        "quality", F.expr(f"IF({IS_HELD_OUT}, 0, quality)")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        row["doc_id"]: row
        for row in collect_records(quality_scores(spark, str(tmp_path)))
    } == scored_by_id


def test_bounded_sample_approaches_size_limit_without_exceeding_it(spark):
    examples_df = deduplicate_examples(
        spark.range(5000).selectExpr("STRING(id) AS text", "1 AS label")
    )
    sample_df, size = bounded_sample(examples_df, F.lit(10), 3000)
    assert 2950 <= size == 10 * sample_df.count() <= 3000


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels = [
        (None, 1),
        (9001, 0),
        (9003, None),
        (9004, 1),
        (9004, 0),
        (9005, 1),
        (1, 1),
    ]
    model = fit_quality_model(
        join_labels(docs, create_df(spark, "doc_id bigint, good int", labels), "good")
    )
    rows = collect_records(with_quality_score(docs, model))
    scores = {(row["text"] or "", row["score"]) for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and len(scores) == len(dict(scores))
    assert 0 <= dict(scores)[""] < 0.5 < dict(scores)[make_edge_case_rows()[5][1]] <= 1
    assert_columns_preserved(rows, "score")


def test_handles_empty_training_data_and_documents(spark):
    model = fit_quality_model(create_df(spark, EXAMPLE, []))
    assert {
        row["score"]
        for row in collect_records(
            with_quality_score(documents(spark, make_edge_case_rows()), model)
        )
    } == {0.5}
    assert collect_records(with_quality_score(documents(spark, []), model)) == []
