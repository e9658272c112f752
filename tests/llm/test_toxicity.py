"""Toxicity model tests. All texts are synthetic, with nonsense words as placeholders for toxic terms."""

import random

import numpy as np
import pytest

from tests.building import create_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tillhouse.llm.ordinal import fit_ordinal
from tillhouse.llm.texts import SparseRows
from tillhouse.llm.toxicity import fit_toxicity_model, with_toxicity

EXAMPLE = "text string, label int"
TOXIC_WORDS = ["", "grumph", "blarg", "skronk"]


def generate_labeled_examples(seed, count):
    rng = random.Random(seed)
    grades = rng.choices(range(4), [7, 1, 1, 1], k=count)
    return [
        (
            f"{generate_text(rng, rng.randrange(20, 90))} {TOXIC_WORDS[grade]} {generate_text(rng, 9)}",
            grade,
        )
        for grade in grades
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        create_df(
            spark,
            EXAMPLE,
            [*generate_labeled_examples(1, 1500), (None, 0), ("unlabelled", None)],
        ),
        max_entries=1500,
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(12)
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        len(features), *np.indices(features.shape).reshape(2, -1), features.ravel()
    )
    fitted_params = fit_ordinal(rows, grades, levels=4, width=3, l2=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_predicts_grades_for_held_out_texts(spark, model):
    predictions = (
        with_toxicity(
            create_df(spark, EXAMPLE, generate_labeled_examples(2, 400)), model
        )
        .toArrow()
        .to_pandas()
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert (predictions.toxic == (predictions.label > 0)).all() and (
        predictions.grade == predictions.label
    ).mean() >= 0.97
    assert predictions.groupby(
        "label"
    ).expected_severity.mean().tolist() == pytest.approx([0, 1, 2, 3], abs=0.2)


def test_binary_labels_are_split_into_tiers_by_toxic_word_frequency(spark):
    rng = random.Random(3)
    rows = [
        (generate_text(rng, 60) + " blarg" * count, min(count, 1))
        for count in [0, 0, 0, 1, 5, 20] * 60
    ]
    examples_df = create_df(spark, EXAMPLE, rows)
    predictions = collect_records(
        with_toxicity(examples_df, fit_toxicity_model(examples_df, tiers=3))
    )
    assert {(row["text"].count("blarg"), row["grade"]) for row in predictions} == {
        (0, 0),
        (1, 1),
        (5, 2),
        (20, 3),
    }


def test_duplicate_toxic_examples_do_not_bias_model_against_benign_words(spark):
    benign_text = generate_text(random.Random(4), 50)
    model = fit_toxicity_model(
        create_df(
            spark,
            EXAMPLE,
            generate_labeled_examples(1, 600) + [(f"{benign_text} blarg", 2)] * 300,
        )
    )
    assert [
        row["toxic"]
        for row in collect_records(
            with_toxicity(documents(spark, [(1, benign_text)]), model)
        )
    ] == [False]


def test_handles_edge_case_rows(spark, model):
    toxic_suffix_row = (1, make_edge_case_rows()[5][1] + " skronk" * 500)
    rows = collect_records(
        with_toxicity(
            with_conflicting_columns(
                documents(spark, [*make_edge_case_rows(), toxic_suffix_row])
            ),
            model,
        )
    )
    assert len(rows) == len(make_edge_case_rows()) + 1 and [
        row["doc_id"] for row in rows if row["toxic"]
    ] == [1]
    assert len({row["expected_severity"] for row in rows if not row["text"]}) == 1
    assert_columns_preserved(rows, "grade", "toxic")


@pytest.mark.parametrize("rows", [[], [("blarg", 1)], [("fine", 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    model = fit_toxicity_model(create_df(spark, EXAMPLE, rows), tiers=3)
    assert [
        row["grade"]
        for row in collect_records(
            with_toxicity(documents(spark, [(1, "blarg")]), model)
        )
    ] == [0]


def test_empty_input_returns_no_rows(spark, model):
    assert collect_records(with_toxicity(documents(spark, []), model)) == []
