import random

import numpy as np
import pandas as pd
import pytest

from tests.building import create_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    collect_records,
    uses_python_udf,
    with_conflicting_columns,
)
from tillhouse.llm import mixing
from tillhouse.llm.mixing import (
    TemperatureTarget,
    UnmetTargetWarning,
    with_mixture_sample,
    with_tokens_and_topic,
)

TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 6, "de": 4},
    "topic": {0: 1, 1: 1, 2: 2},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with correlated source and language, so fitting one marginal distribution shifts the other."""
    rng, rows = random.Random(2), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = "de" if rng.random() < (0.6 if source == "books" else 0.25) else "en"
        rows.append((doc_id, "", lang, source, rng.randrange(3), rng.randint(1, 200)))
    return create_df(
        spark,
        "doc_id bigint, text string, lang string, source string, topic int, n_tokens bigint",
        rows,
    )


def compute_token_shares(pdf, weights, column):
    token_counts = (pdf.n_tokens * weights).groupby(pdf[column], dropna=False).sum()
    return {
        None if pd.isna(level) else level: count / token_counts.sum()
        for level, count in token_counts.items()
    }


def normalized(weights):
    return {level: weight / sum(weights.values()) for level, weight in weights.items()}


@pytest.mark.parametrize("keep", [0.2, 0.5])
def test_probabilities_match_row_level_raking_and_target_marginals(docs, keep):
    result_df = with_mixture_sample(docs, TARGETS, keep, tolerance=1e-5)
    pdf = result_df.toArrow().to_pandas()
    rates = np.full(len(pdf), keep)
    for column, target in [*TARGETS.items()] * 60:
        for level, share in normalized(target).items():
            mask = (
                pdf[column].isna() if level is None else pdf[column] == level
            ).to_numpy()
            rates[mask] *= (
                share
                * keep
                * pdf.n_tokens.sum()
                / (pdf.n_tokens[mask] @ rates[mask].clip(max=1))
            )

    assert pdf.probability.to_numpy() == pytest.approx(rates.clip(max=1), rel=1e-3)
    assert (pdf.probability.max() == 1) == (keep == 0.5)
    for column, target in TARGETS.items():
        assert compute_token_shares(pdf, pdf.probability, column) == pytest.approx(
            normalized(target), rel=1e-3
        )
        assert compute_token_shares(pdf, pdf.sampled, column) == pytest.approx(
            normalized(target), abs=0.04
        )
    assert not uses_python_udf(result_df)


def test_sample_is_unchanged_by_distributed_fit_and_repartitioning(
    docs, monkeypatch, as_if_large
):
    def get_sampled_ids(df):
        result_df = with_mixture_sample(
            df, {"lang": TemperatureTarget(0.5), "topic": TemperatureTarget(0)}, 0.3
        )
        return {row["doc_id"] for row in collect_records(result_df.where("sampled"))}

    expected = get_sampled_ids(docs)
    monkeypatch.setattr(mixing, "ONE_TASK_CELLS", 0)
    assert get_sampled_ids(docs.repartition(5)) == expected


def test_temperature_sampling_flattens_token_shares(docs):
    pdf = (
        with_mixture_sample(docs, {"source": TemperatureTarget(0.5)}, 0.4)
        .toArrow()
        .to_pandas()
    )
    sqrt_shares = {
        level: share**0.5
        for level, share in compute_token_shares(pdf, 1, "source").items()
    }
    assert compute_token_shares(pdf, pdf.probability, "source") == pytest.approx(
        normalized(sqrt_shares)
    )


def test_infeasible_target_warns_and_samples_all_matching_rows(docs):
    with pytest.warns(UnmetTargetWarning):
        result_df = with_mixture_sample(
            docs, {"source": {"books": 1, "absent": 5}}, 0.9
        )
    assert {
        (row["source"], row["probability"]) for row in collect_records(result_df)
    } == {("books", 1), ("web", 0), (None, 0)}


def test_adds_token_counts_and_topics(spark):
    texts = [
        None,
        "",
        " a\tb\nc ",
        "lengthy wording here",
        "wording, no: wording lengthy",
    ]
    result_df = with_tokens_and_topic(documents(spark, enumerate(texts)))
    rows = collect_records(result_df.orderBy("doc_id"))
    assert [row["n_tokens"] for row in rows] == [0, 0, 3, 3, 4]
    assert [row["topic"] for row in rows[:3]] == [0, 0, 0] and all(
        0 <= row["topic"] < 8 for row in rows
    )
    assert not uses_python_udf(result_df)


def test_edge_case_rows_are_sampled_at_their_stratum_rate(spark):
    docs = with_tokens_and_topic(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    docs = docs.withColumn("n_tokens", docs.n_tokens * docs.doc_id / docs.doc_id)
    rows = collect_records(
        with_mixture_sample(
            docs, dict.fromkeys(["source", "lang", "topic"], TemperatureTarget(1)), 0.5
        )
    )
    assert [row["probability"] for row in rows] == pytest.approx(
        [0.5] * len(make_edge_case_rows())
    )
    assert (
        len(
            {
                row["sampled"]
                for row in rows
                if (row["doc_id"], row["lang"]) == (9005, "en")
            }
        )
        == 1
    )
    assert_columns_preserved(rows, "topic", "probability")


def test_empty_input_returns_no_rows(docs):
    assert collect_records(with_mixture_sample(docs.limit(0), TARGETS, 0.5)) == []
