"""Text quality scoring with logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). The
algorithm is sequential, so the examples are hash-partitioned into shards of bounded size, each task trains on one
shard, and Spark averages the resulting weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.lake.scratch import materialize, scratch_scope
from tillhouse.llm.frames import frugally, sanitize_text, limit_arrow_batch_size
from tillhouse.llm.texts import (
    LETTER,
    SparseRows,
    TextBatch,
    Tokens,
    kind_of,
    mix64,
    ngrams,
    map_texts,
    sigmoid,
    iter_text_batches,
)
from tillhouse.llm.training import bounded_sample, deduplicate_examples

FEATURE_BITS = 20
# Bytes of training text per task. Each example adds a fixed overhead, since even an empty one has a cost.
SHARD_BYTES = 16 << 20
_BYTES_PER_EXAMPLE = 256

# Character shape classes. A word's shape combines those of its first and last characters.
_SYMBOL, _DIGIT, _CAPITAL, _SMALL = range(4)
_REPEATED_WORD_SHAPE = 16


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters.

    Attributes:
        alpha, beta: The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: Regularization strengths. L1 keeps the weights of rare features at exactly zero.
        epochs: The number of passes over a shard.
        min_updates: Small shards get extra epochs until roughly this many updates are made.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    min_updates: int = 5_000


@dataclass(frozen=True)
class QualityModel:
    """A sparse logistic regression model, stored as feature indices and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: TextBatch) -> np.ndarray:
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        return sigmoid(extract_features(texts).dot(dense_weights))


def fit_quality_model(
    examples: DataFrame, params: FtrlParams = FtrlParams(), max_bytes: int = 4 << 30
) -> QualityModel:
    """Train a quality model on rows of ``text`` and ``label``, where 0 is low quality and anything above is high.

    At most ``max_bytes`` of text are used, sampled uniformly. Unlabeled rows are ignored, duplicates count once and
    null text is treated as empty. Without examples, every score is 0.5. The model does not depend on partitioning.
    """

    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, params)

    with scratch_scope(), frugally(examples.sparkSession):
        sized_df = deduplicate_examples(examples).withColumn(
            "size", F.octet_length("text") + _BYTES_PER_EXAMPLE
        )
        sample_df, sample_bytes = bounded_sample(
            materialize(sized_df), F.col("size"), max_bytes
        )
        num_shards = sample_bytes // SHARD_BYTES + 1
        sharded_df = sample_df.withColumn(
            "shard", F.pmod(F.hash("digest"), F.lit(num_shards))
        ).repartitionById(num_shards, "shard")
        shard_weights = sharded_df.groupBy("shard").applyInArrow(
            train, "feature int, weight double"
        )
        mean_weights = shard_weights.groupBy("feature").agg(
            (F.sum("weight") / num_shards).cast("float").alias("weight")
        )
        table = mean_weights.toArrow().sort_by("feature")
    return QualityModel(table["feature"].to_numpy(), table["weight"].to_numpy())


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality. Does not shuffle.

    The score depends only on the text, so identical texts get the same score, and null text is scored as empty. All
    rows are kept, empty input gives empty output, and an existing ``score`` column is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "score",
        map_texts(
            lambda texts: pa.array(model.scores(texts)), "double", sanitize_text()
        ),
    )


def extract_features(texts: TextBatch) -> SparseRows:
    """Return the hashed unigrams and bigrams of each text's words and word shapes.

    Runs of symbols count as words. Shapes let the model detect all-caps or repeated words even if out of vocabulary.
    Values are square roots of relative frequencies, which normalizes for text length. Two features of value 1 encode
    the intercept and the log-scale bucket of the text's length.
    """
    words = Tokens(texts, with_symbols=True)
    char_shapes = texts.mapped(_character_shape, np.uint8)
    shapes = char_shapes.take(words.starts) * 4 + char_shapes.take(words.ends - 1)
    shapes[1:][
        (words.hashes[1:] == words.hashes[:-1])
        & (words.owners[1:] == words.owners[:-1])
    ] = _REPEATED_WORD_SHAPE
    sequences = words.hashes, mix64(
        np.arange(1, _REPEATED_WORD_SHAPE + 2, dtype=np.uint64)
    ).take(shapes)
    grams = (
        ngrams(words.owners, sequence, length)
        for sequence in sequences
        for length in (1, 2)
    )
    rows = SparseRows.counting(
        len(texts), FEATURE_BITS, *grams, *_constant_features(words.counts)
    )

    values = np.sqrt(rows.values / np.maximum(words.counts, 1).take(rows.owners))
    is_constant = (rows.features == 0) | (
        rows.features == _length_feature(words.counts).take(rows.owners)
    )
    return replace(rows, values=np.where(is_constant, 1.0, values))


def fit_ftrl_weights(
    examples: list[tuple[np.ndarray, np.ndarray, bool]], params: FtrlParams
) -> np.ndarray:
    """Run FTRL-Proximal on (distinct feature indices, values, label) examples and return the final weights."""
    z = np.zeros(1 << FEATURE_BITS)
    grad_sq_sum = np.zeros(1 << FEATURE_BITS)

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (z.clip(-params.l1, params.l1) - z) / (
            (params.beta + grad_norm) / params.alpha + params.l2
        )

    for features, values, label in examples * max(
        params.epochs, params.min_updates // len(examples)
    ):
        active_z = z.take(features)
        active_sq_sum = grad_sq_sum.take(features)
        grad_norm = np.sqrt(active_sq_sum)
        weights = compute_weights(active_z, grad_norm)
        gradient = (
            np.float64(0.5 + 0.5 * math.tanh((weights * values).sum() / 2) - label)
            * values
        )
        active_sq_sum += gradient * gradient
        z[features] = (
            active_z
            + gradient
            - (np.sqrt(active_sq_sum) - grad_norm) / params.alpha * weights
        )
        grad_sq_sum[features] = active_sq_sum
    return compute_weights(z, np.sqrt(grad_sq_sum))


def _train_shard(shard: pa.Table, params: FtrlParams) -> pa.Table:
    vectors = []
    for texts in iter_text_batches(shard["text"]):
        rows = extract_features(texts)
        splits = np.searchsorted(rows.owners, np.arange(1, rows.count))
        vectors += zip(
            np.split(rows.features.astype(np.int32), splits),
            np.split(rows.values.astype(np.float32), splits),
        )
    labels = shard["label"].to_pylist()
    # Sorting by digest gives a pseudo-random order that is deterministic across task runs.
    order = sorted(zip(shard["digest"].to_pylist(), labels, range(len(labels))))
    weights = fit_ftrl_weights(
        [(*vectors[row_index], label > 0) for _, label, row_index in order], params
    )
    features = np.flatnonzero(weights)
    return pa.table({"feature": features.astype(np.int32), "weight": weights[features]})


def _constant_features(word_counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return one occurrence per text of both the intercept (feature 0) and the length feature."""
    text_indices = np.arange(len(word_counts))
    length_buckets = _length_feature(word_counts).astype(np.uint64)
    return [
        (text_indices, np.zeros_like(length_buckets)),
        (text_indices, length_buckets << np.uint64(64 - FEATURE_BITS)),
    ]


def _length_feature(word_counts: np.ndarray) -> np.ndarray:
    return 1 + np.log2(word_counts + 1).astype(np.int64)


def _character_shape(character: str) -> int:
    if kind_of(character) < LETTER:
        return _SYMBOL
    return (
        _DIGIT if character.isdigit() else _CAPITAL if character.isupper() else _SMALL
    )
