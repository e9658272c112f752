"""Toxicity scoring using cumulative-link ordinal regression on sparse word features.

Abusive content is often a few words among hundreds, so a model over the full vocabulary would mostly fit noise. A
feature selection pass over all labelled texts first finds the markers: hashed words and stems that are significantly
more frequent in toxic texts. The regression is then fitted on the marker features of a bounded sample of examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.lake.scratch import materialize, materialize_with_metrics, scratch_scope
from tillhouse.llm.frames import (
    PassthroughFrame,
    frugally,
    sanitize_text,
    limit_arrow_batch_size,
)
from tillhouse.llm.ordinal import fit_ordinal
from tillhouse.llm.texts import (
    GOLDEN_GAMMA,
    SparseRows,
    TextBatch,
    Tokens,
    to_list_array,
    map_texts,
    iter_text_batches,
)
from tillhouse.llm.training import bounded_sample, deduplicate_examples

FEATURE_BITS = 22
MAX_GRADE = 100
_STEM_CHARACTERS = 5
# Minimum likelihood-ratio statistic for a marker. About one word in ten thousand reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 15.0
# Minimum frequency ratio for a marker. Without it, minor style differences would qualify on large datasets.
_MIN_RATIO = 3.0
# Length scale, in words, for square-root length normalization. Long texts contain more incidental markers.
_SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class MarkerFeatures:
    """Sorted feature indices and their log frequency ratios between toxic and non-toxic texts."""

    features: np.ndarray
    strengths: np.ndarray

    def found_in(self, texts: TextBatch) -> SparseRows:
        """Return a sparse feature matrix with one row per text and one column per marker."""
        matrix = _extract_features(texts)
        matches = np.flatnonzero(np.isin(matrix.features, self.features, kind="table"))
        column_indices = np.searchsorted(self.features, matrix.features[matches])
        return SparseRows(
            matrix.count,
            matrix.owners[matches],
            column_indices,
            matrix.values[matches] * self.strengths[column_indices],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model with one weight per marker, shared across the ascending grade thresholds."""

    markers: MarkerFeatures
    weights: np.ndarray
    thresholds: np.ndarray


def fit_toxicity_model(
    examples: DataFrame,
    tiers: int = 1,
    max_markers: int = 50_000,
    max_entries: int = 2_000_000,
    l2: float = 1.0,
) -> ToxicityModel:
    """Fit a model on rows of ``text`` and ``label``, a severity grade where 0 is non-toxic.

    Unlabelled rows are ignored, duplicates count once and null texts are treated as empty. If no feature separates
    toxic from non-toxic examples (e.g. one class is missing), the model predicts non-toxic for every text.

    Args:
        examples: The labelled texts.
        tiers: For binary labels, the number of equal-frequency grades to bin toxic examples into, based on their
            marker strength. Labels are used unchanged if any grade is above 1.
        max_markers: Maximum number of markers to select, in order of significance.
        max_entries: Maximum size of the training sample, measured as rows plus non-zero marker entries.
        l2: L2 regularization strength.
    """
    with scratch_scope(), frugally(examples.sparkSession):
        examples, metrics = materialize_with_metrics(
            deduplicate_examples(examples),
            toxic=F.count_if(F.col("label") > 0),
            highest=F.max("label"),
        )
        if (max_label := metrics["highest"] or 1) > MAX_GRADE:
            raise ValueError(f"grades must not exceed {MAX_GRADE}")
        markers = _select_markers(
            examples, metrics["rows"] - metrics["toxic"], metrics["toxic"], max_markers
        )
        matrix, grades = _sample_examples(
            examples if len(markers.features) else examples.limit(0),
            markers,
            max_entries,
        )

    if max_label == 1 and grades.any():
        marker_scores = matrix.dot(np.ones(len(markers.features)))
        bin_edges = np.quantile(marker_scores[grades > 0], np.arange(1, tiers) / tiers)
        grades = grades * (1 + np.searchsorted(bin_edges, marker_scores))
        max_label = tiers
    return ToxicityModel(
        markers, *fit_ordinal(matrix, grades, max_label + 1, len(markers.features), l2)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the toxicity of each full text, without a shuffle.

    Adds ``toxic_probability`` (probability of a grade above 0), ``expected_severity`` (mean grade), ``grade`` (median
    grade) and ``toxic`` (whether ``grade`` is above 0). Scores depend only on the text, so identical texts get the
    same score. Null texts are treated as empty. All rows are preserved, empty input gives empty output, and existing
    output columns are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    score = map_texts(
        lambda texts: pa.array(model.markers.found_in(texts).dot(model.weights)),
        "double",
        sanitize_text(),
    )
    passthrough = PassthroughFrame(docs, score=score)
    exceedance_probs = [
        1 / (1 + F.exp(float(threshold) - F.col("score")))
        for threshold in model.thresholds
    ]
    exceeds_threshold = [
        F.col("score") > float(threshold) for threshold in model.thresholds
    ]
    return passthrough.restore(
        passthrough.rows,
        toxic_probability=exceedance_probs[0],
        expected_severity=sum(exceedance_probs),
        grade=sum(flag.cast("int") for flag in exceeds_threshold),
        toxic=exceeds_threshold[0],
    )


def _extract_features(texts: TextBatch) -> SparseRows:
    tokens = Tokens(texts)
    stem_hashes = tokens.stems(_STEM_CHARACTERS) * GOLDEN_GAMMA
    matrix = SparseRows.counting(
        len(texts),
        FEATURE_BITS,
        (tokens.owners, tokens.hashes),
        (tokens.owners, stem_hashes),
    )
    return replace(
        matrix,
        values=np.sqrt(
            matrix.values / (1 + tokens.counts / _SHORT_TEXT_WORDS).take(matrix.owners)
        ),
    )


def _select_markers(
    examples: DataFrame, num_harmless: int, num_toxic: int, max_markers: int
) -> MarkerFeatures:
    """Select features overrepresented in toxic texts, using a likelihood-ratio test on document frequencies."""
    if not num_harmless or not num_toxic:
        return MarkerFeatures(np.zeros(0, np.int32), np.zeros(0))
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_document_frequencies, "feature int, harmless int, toxic int"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")
    )
    terms = (
        f"IF({count_col} = 0, 0, 2 * {count_col} * ln({count_col} / ((harmless + toxic) * {class_size / (num_harmless + num_toxic)}D)))"
        for count_col, class_size in (("harmless", num_harmless), ("toxic", num_toxic))
    )
    # Smooth the ratio for rare words with one toxic pseudocount and a proportional non-toxic pseudocount.
    ratio_sql = f"(toxic + 1) / (harmless * {num_toxic / num_harmless}D + 1)"
    feature_stats = counts.selectExpr(
        "feature", f"{' + '.join(terms)} AS significance", f"{ratio_sql} AS ratio"
    )
    significant_features = feature_stats.filter(
        f"significance >= {_SIGNIFICANCE_THRESHOLD} AND ratio >= {_MIN_RATIO}"
    )
    table = (
        significant_features.orderBy(F.desc("significance"), "feature")
        .limit(max_markers)
        .toArrow()
        .sort_by("feature")
    )
    return MarkerFeatures(
        table["feature"].to_numpy(), np.log(table["ratio"].to_numpy())
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the non-toxic and toxic texts containing each feature within one partition."""
    harmless_counts, toxic_counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch in batches:
        is_toxic = pc.greater(batch["label"], 0)
        for counts, mask in (
            (harmless_counts, pc.invert(is_toxic)),
            (toxic_counts, is_toxic),
        ):
            for texts in iter_text_batches(batch["text"].filter(mask)):
                np.add.at(counts, _extract_features(texts).features, np.int32(1))
    features = np.flatnonzero(harmless_counts | toxic_counts)
    yield pa.record_batch(
        {
            "feature": features.astype(np.int32),
            "harmless": harmless_counts[features],
            "toxic": toxic_counts[features],
        }
    )


def _sample_examples(
    examples: DataFrame, markers: MarkerFeatures, max_entries: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect the marker feature matrix and labels for a bounded sample of the examples."""

    def vectorize(texts: TextBatch) -> pa.Array:
        matrix = markers.found_in(texts)
        return to_list_array(
            matrix.owners,
            pa.StructArray.from_arrays(
                [matrix.features, matrix.values], ["at", "value"]
            ),
            matrix.count,
        )

    entries = map_texts(
        vectorize, "array<struct<at: bigint, value: double>>", F.col("text")
    )
    vectors = materialize(examples.select("digest", "label", entries.alias("entries")))
    sample, _ = bounded_sample(vectors, F.size("entries") + 1, max_entries)
    table = sample.toArrow().sort_by([("digest", "ascending"), ("label", "ascending")])
    entry_lists = table["entries"].combine_chunks()
    row_indices, (column_indices, values) = (
        entry_lists.value_parent_indices(),
        entry_lists.flatten().flatten(),
    )
    return (
        SparseRows(
            len(table),
            row_indices.to_numpy(),
            column_indices.to_numpy(),
            values.to_numpy(),
        ),
        table["label"].to_numpy(),
    )
