"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, then mix and shard.

Each stage takes the previous stage's output and the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. It returns the five ``documents`` columns with their values unchanged and drops any other input
columns, regardless of name. Texts are evaluated in full, null text is treated as empty, nulls in other columns never
cause a row to be dropped, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.scratch import materialize, release, scratch_scope
from tillhouse.llm.bag_minhash import near_duplicates
from tillhouse.llm.decontamination import with_contamination
from tillhouse.llm.mixing import with_mixture_sample, with_tokens_and_topic
from tillhouse.llm.queries import (
    MIXTURE,
    MIXTURE_SAMPLE_FRACTION,
    SEVERITY_TIERS,
    SHARDS,
)
from tillhouse.llm.sharding import with_shards, write_shards
from tillhouse.llm.toxicity import fit_toxicity_model, with_toxicity
from tillhouse.llm.training import join_labels
from tillhouse.session import build_session
from tillhouse.sources.parquet import TableFolder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity probability above 0.5.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    tables = TableFolder(spark, sf_dir)
    model = fit_toxicity_model(
        join_labels(tables.read("documents"), tables.read("labels"), "toxic"),
        SEVERITY_TIERS,
    )
    return (
        with_toxicity(docs.select(COLUMNS), model).filter("NOT toxic").select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the lowest-ID row in each cluster of exact and near duplicates. All empty texts form one cluster."""
    return near_duplicates(docs).representatives(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage. Duplicate rows are kept or dropped together; empty texts are kept."""
    flagged_df = with_contamination(
        docs.select(COLUMNS), TableFolder(spark, sf_dir).read("benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target mixture. A null source or language is its own category; duplicates are sampled together."""
    flagged_df = with_mixture_sample(
        with_tokens_and_topic(docs.select(COLUMNS)), MIXTURE, MIXTURE_SAMPLE_FRACTION
    )
    return flagged_df.filter("sampled").select(COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (``shard``, ``slot``) pair. A null source is treated like any other source."""
    return with_shards(docs.select(COLUMNS), SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared scratch storage."""
    docs = TableFolder(spark, sf_dir).read("documents")
    materialized_dfs = []
    for _, stage in STAGES:
        with scratch_scope() as retain:
            docs = retain(materialize(stage(spark, docs, sf_dir)))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(
        run(build_session("corpus pipeline"), arguments.tables), arguments.output
    )
