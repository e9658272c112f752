"""Training data preparation for the classifiers."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.llm.frames import text_digest, draw, sanitize_text
from tillhouse.operators.lookup import lookup_join

_SAMPLE_BUCKETS = 1 << 12


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return the ``text`` and ``label`` of each labelled document, using the highest label per ``doc_id``."""
    valid_labels = labels.select(
        "doc_id", F.col(quoted(label_col)).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return lookup_join(
        docs.select("doc_id", "text"), valid_labels, ["doc_id"], "inner"
    ).drop("doc_id")


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return ``digest``, ``text`` and ``label``, deduplicated by text and label so duplicates cannot bias a model.

    Rows with a null or negative label are dropped.
    """
    df = examples.select(
        text_digest().alias("digest"),
        sanitize_text().alias("text"),
        F.col("label").cast("int"),
    )
    return df.filter("label >= 0").dropDuplicates(["digest", "label"])


def bounded_sample(
    examples: DataFrame, row_size: Column, max_size: int
) -> tuple[DataFrame, int]:
    """Return a uniform sample keyed on ``digest`` and its total size, which is at most ``max_size``.

    If all examples fit, they are all returned. Otherwise the hash range expected to contain the cutoff is split into
    buckets, and buckets are included in order for as long as they fit.
    """
    total_size = examples.agg(F.sum(row_size)).first()[0] or 0
    if total_size <= max_size:
        return examples, total_size
    bucket = F.floor(
        draw("sample", "digest") * (_SAMPLE_BUCKETS * total_size / max(2 * max_size, 1))
    )
    bucket_sizes = dict(
        examples.filter(bucket < _SAMPLE_BUCKETS)
        .groupBy(bucket)
        .agg(F.sum(row_size))
        .collect()
    )
    cumulative_sizes = [
        0,
        *accumulate(
            bucket_sizes.get(bucket_id, 0) for bucket_id in range(_SAMPLE_BUCKETS)
        ),
    ]
    cutoff = bisect_right(cumulative_sizes, max_size) - 1
    return examples.filter(bucket < cutoff), cumulative_sizes[cutoff]
