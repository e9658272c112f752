"""Web page language identification by Bayesian fusion of text, markup and URL signals.

The posterior of a language is proportional to the product of

- the likelihood of the page's visible text under a character trigram model of that language;
- the likelihood of the language declared in the markup, given the accuracy of declarations in this crawl;
- a URL prior: the language distribution of the other pages on the same host, smoothed towards that of the site,
  the top-level domain (TLD) and the whole crawl, with a country-code TLD biased towards that country's language.

The text likelihood dominates for long texts. The other signals resolve pages with little or no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import build_map_column
from tillhouse.lake.scratch import materialize
from tillhouse.llm.frames import given, sanitize_text, limit_arrow_batch_size
from tillhouse.llm.html_text import render_html_column
from tillhouse.llm.texts import (
    TextBatch,
    to_list_array,
    map_texts,
    concat_ranges,
    iter_text_batches,
)
from tillhouse.operators.lookup import lookup_join

# Country-code TLDs, grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_NGRAM_SIZE = 3
_FEATURE_BITS = 16
# Probability mass spread uniformly over each language's features to account for unseen trigrams.
_UNSEEN_PROBABILITY_MASS = 0.01
# Priors for declaration accuracy and for the weight of a country's dominant language. Crawl data updates both.
_DECLARED_LANG_ACCURACY = 0.9
_COUNTRY_SHARE = 0.7

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*[^/?#:\s.])"
)
_SITE_PATTERN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
_DECLARED_LANG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed character trigrams."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: TextBatch) -> pa.Array:
        """Return each text's log-likelihood per language, divided by 3 as each character occurs in three trigrams."""
        text_indices, features = _hash_trigrams(texts)
        scores = [
            np.bincount(text_indices, row.take(features), len(texts)) / _NGRAM_SIZE
            for row in self.log_probabilities
        ]
        return to_list_array(
            np.repeat(np.arange(len(texts)), len(scores)),
            np.stack(scores, axis=1).ravel(),
            len(texts),
        )


def fit_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit a trigram model on all rows of ``text`` and ``lang`` for the ``max_languages`` most frequent languages.

    Rows without a language or text are ignored. If no rows remain, the only language is ``und`` (undetermined).
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(
        F.lower(F.col("lang").cast("string")).alias("lang"),
        sanitize_text().alias("text"),
    ).dropna()
    top_languages = (
        docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
    )
    training_docs = docs.filter(
        F.col("lang").isin([row.lang for row in top_languages.collect()])
    )
    partial_counts = training_docs.mapInArrow(
        _count_trigrams, "lang string, feature bigint, times bigint"
    )
    table = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )

    languages = sorted(table["lang"].unique().to_pylist()) or ["und"]
    counts = np.zeros((len(languages), 1 << _FEATURE_BITS))
    counts[
        pc.index_in(table["lang"], pa.array(languages)).to_numpy(),
        table["feature"].to_numpy(),
    ] = table["times"]
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        1 - _UNSEEN_PROBABILITY_MASS
    ) * frequencies + _UNSEEN_PROBABILITY_MASS / counts.shape[1]
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the language of each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``lang``, its posterior ``confidence``, and the evidence columns ``text_lang`` (null without
    text), ``declared_lang`` and ``host``. Pages are not truncated. Nulls, empty values and languages unknown to the
    model provide no evidence, and a page with no evidence gets the crawl's most frequent language. Ties are broken
    alphabetically. Duplicate rows are all counted, extra columns are ignored, and empty input gives empty output.

    ``smoothing`` is the pseudo-count, in pages, given to the parent level's prior.
    """
    limit_arrow_batch_size(pages.sparkSession)
    evidence = materialize(_extract_evidence(pages, model))
    crawl_prior, p_correct = _compute_crawl_statistics(
        evidence, len(model.languages), smoothing
    )
    p_incorrect = (1 - p_correct) / max(len(p_correct) - 1, 1)

    df = _with_url_prior(evidence, model.languages, crawl_prior, smoothing)
    declared_scores = F.transform(
        F.lit(np.log(p_incorrect)),
        lambda log_p_incorrect, lang_index: F.when(F.isnull("declared"), 0.0)
        .when(
            F.col("declared") == lang_index, F.get(F.lit(np.log(p_correct)), lang_index)
        )
        .otherwise(log_p_incorrect),
    )
    text_url_scores = F.zip_with(
        "likelihoods",
        "prior",
        lambda log_likelihood, prior: log_likelihood + F.log(prior),
    )
    df = df.withColumn(
        "posterior",
        _softmax(F.zip_with(text_url_scores, declared_scores, lambda a, b: a + b)),
    )
    return df.select(
        "page_id",
        _most_likely_language("posterior", model.languages).alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(
            F.array_max("votes") > 0, _most_likely_language("votes", model.languages)
        ).alias("text_lang"),
        "declared_lang",
        "host",
    )


def _extract_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Reduce each page to its language signals. ``votes`` is the text-only posterior, or all zeros without text."""
    html = sanitize_text("html")
    df = pages.select(
        "page_id",
        _extract_or_null(F.lower(sanitize_text("url")), _HOST_PATTERN).alias("host"),
        F.lower(
            F.coalesce(
                *(
                    _extract_or_null(html, pattern)
                    for pattern in _DECLARED_LANG_PATTERNS
                )
            )
        ).alias("declared_lang"),
        map_texts(
            model.log_likelihoods, "array<double>", render_html_column(html)["text"]
        ).alias("likelihoods"),
    )
    zero_votes = F.array_repeat(F.lit(0.0), len(model.languages))
    return df.withColumns(
        {
            "site": _extract_or_null(F.col("host"), _SITE_PATTERN),
            "suffix": _extract_or_null(F.col("host"), r"\.([^.]*[a-z][^.]*)$"),
            "declared": F.nullif(
                F.array_position(F.lit(model.languages), F.col("declared_lang")),
                F.lit(0),
            )
            - 1,
            "votes": F.when(
                F.array_min("likelihoods") < 0, _softmax(F.col("likelihoods"))
            ).otherwise(zero_votes),
        }
    )


def _compute_crawl_statistics(
    evidence: DataFrame, num_langs: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's share of the crawl, and its declaration accuracy among pages that declare a language."""
    confusion = np.zeros((num_langs + 1, num_langs))
    for declared, votes in (
        evidence.groupBy("declared").agg(_sum_vectors("votes", num_langs)).collect()
    ):
        confusion[num_langs if declared is None else declared] = votes
    lang_totals = confusion.sum(axis=0) + smoothing / num_langs
    accuracy = (confusion.diagonal() + smoothing * _DECLARED_LANG_ACCURACY) / (
        confusion[:num_langs].sum(axis=0) + smoothing
    )
    return lang_totals / lang_totals.sum(), accuracy


def _with_url_prior(
    evidence: DataFrame, languages: list[str], crawl_prior: np.ndarray, smoothing: float
) -> DataFrame:
    """Add ``prior``, refined by TLD, site, then host. A page's own vote is excluded to avoid double-counting its text."""
    lang_index_by_suffix = {
        suffix: F.lit(lang_index)
        for lang_index, language in enumerate(languages)
        for suffix in COUNTRY_SUFFIXES.get(language, "").split()
    }
    df = evidence.withColumns(
        {
            "prior": F.lit(crawl_prior),
            "native": F.try_element_at(
                build_map_column(lang_index_by_suffix, "map<string,int>"), "suffix"
            ),
        }
    )
    country_prior_sql = f"coalesce(share + {_COUNTRY_SHARE}D * (CAST(language = native AS INT) - share), share)"
    df = df.withColumn(
        "prior", F.expr(f"transform(prior, (share, language) -> {country_prior_sql})")
    )

    host_votes = materialize(
        evidence.groupBy("suffix", "site", "host").agg(
            _sum_vectors("votes", len(languages)).alias("seen")
        )
    )
    other_votes_sql = "greatest(coalesce(seen[language], 0) - votes[language], 0)"
    updated_prior = _normalize_vector(
        F.expr(
            f"transform(prior, (share, language) -> {smoothing}D * share + {other_votes_sql})"
        )
    )
    for level in ("suffix", "site", "host"):
        level_votes = host_votes.groupBy(level).agg(
            _sum_vectors("seen", len(languages)).alias("seen")
        )
        df = (
            lookup_join(df, level_votes, [level])
            .withColumn("prior", updated_prior)
            .drop("seen")
        )
    return df


def _hash_trigrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.normalized()
    counts = np.maximum(np.diff(texts.starts) - _NGRAM_SIZE + 1, 0)
    hashes = texts.gram_hashes(_NGRAM_SIZE).take(
        concat_ranges(texts.starts[:-1], counts)
    )
    return np.repeat(np.arange(len(texts)), counts), (
        hashes >> np.uint32(32 - _FEATURE_BITS)
    ).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            text_batches = iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = sum(
                np.bincount(_hash_trigrams(texts)[1], minlength=1 << _FEATURE_BITS)
                for texts in text_batches
            )
            features = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(features)),
                    "feature": features,
                    "times": counts[features],
                }
            )


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _sum_vectors(vector_col: str, length: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({vector_col}[{i}])' for i in range(length))})"
    )


def _normalize_vector(vector: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return given(
            total, lambda total: F.transform(values, lambda value: value / total)
        )

    return given(vector, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate_shifted(values: Column) -> Column:
        return given(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalize_vector(given(logits, exponentiate_shifted))


def _most_likely_language(probs_col: str, languages: list[str]) -> Column:
    return F.element_at(
        F.lit(languages),
        F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
    )
