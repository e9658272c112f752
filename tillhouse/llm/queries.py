"""Queries that apply the corpus operators, with production settings, to a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of them (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.bag_minhash import near_duplicates
from tillhouse.llm.decontamination import with_contamination
from tillhouse.llm.html_text import with_visible_text
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.mixing import (
    TemperatureTarget,
    with_mixture_sample,
    with_tokens_and_topic,
)
from tillhouse.llm.quality import fit_quality_model, with_quality_score
from tillhouse.llm.repeats import with_repeats_removed
from tillhouse.llm.sharding import with_shards
from tillhouse.llm.spot_signatures import cluster_similar_texts
from tillhouse.llm.toxicity import fit_toxicity_model, with_toxicity
from tillhouse.llm.training import join_labels
from tillhouse.sources.parquet import TableFolder

SHARDS = 24
# Downweight large sources, languages and topics, and sample half of the tokens.
MIXTURE = {
    "topic": TemperatureTarget(0.7),
    "lang": TemperatureTarget(0.7),
    "source": TemperatureTarget(0.5),
}
MIXTURE_SAMPLE_FRACTION = 0.5
# Toxicity labels are binary, so toxic texts are graded as mild, strong or severe based on their abusive content.
SEVERITY_TIERS = 3
QUALITY_THRESHOLD = 0.3
# Hold out 20% of the documents from training to evaluate the quality model.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 24 stratified shards of equal row count, with a size and checksum for auditing."""
    return with_shards(TableFolder(spark, folder).read("documents"), SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def raked_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sampling probabilities that meet the source, language and topic targets, and flag sampled documents."""
    docs = with_tokens_and_topic(TableFolder(spark, folder).read("documents"))
    mixture_df = with_mixture_sample(docs, MIXTURE, MIXTURE_SAMPLE_FRACTION)
    return mixture_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, using a model trained on all documents."""
    tables = TableFolder(spark, folder)
    return identify_languages(
        tables.read("pages"), fit_language_model(tables.read("documents"))
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by weighted Jaccard similarity of five-word shingles, at a threshold of 0.8."""
    docs = TableFolder(spark, folder).read("documents")
    return (
        near_duplicates(docs)
        .mark(docs)
        .select("doc_id", "class_id", "class_size", "duplicate")
    )


def spot_signature_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of spot signatures, at a threshold of 0.8."""
    docs = TableFolder(spark, folder).read("documents")
    return (
        cluster_similar_texts(docs)
        .mark(docs)
        .select("doc_id", "class_id", "class_size", "duplicate")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeats of 400 bytes or more. Return per-document removal stats and a hash of the remaining text."""
    return with_repeats_removed(
        TableFolder(spark, folder).read("documents")
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "aggregate(removed_spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "size(removed_spans) > 0 AS has_repeats",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return with_visible_text(TableFolder(spark, folder).read("pages")).select(
        "page_id", "url", "title", "text"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items contained in each document, allowing one edit per ten characters."""
    tables = TableFolder(spark, folder)
    contamination_df = with_contamination(
        tables.read("documents"), tables.read("benchmark")
    )
    return contamination_df.select("doc_id", "contaminated", "item_ids", "least_edits")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out set."""
    tables = TableFolder(spark, folder)
    docs = tables.read("documents")
    model = fit_quality_model(
        join_labels(
            docs, tables.read("labels").filter(f"NOT ({IS_HELD_OUT})"), "quality"
        )
    )
    return with_quality_score(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"CAST(score >= {QUALITY_THRESHOLD}D AS INT) AS predicted",
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each document's toxicity."""
    tables = TableFolder(spark, folder)
    docs = tables.read("documents")
    model = fit_toxicity_model(
        join_labels(docs, tables.read("labels"), "toxic"), SEVERITY_TIERS
    )
    return with_toxicity(docs, model).select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )
