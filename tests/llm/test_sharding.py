import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    collect_records,
    uses_python_udf,
    with_conflicting_columns,
)
from tillhouse.llm.frames import draw, level_of
from tillhouse.llm.sharding import with_shards, write_shards


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 600 + ["middling"] * 290 + ["small"] * 33 + [None] * 80
    random.Random(1).shuffle(sources)
    return documents(
        spark,
        [
            (doc_id, f"text {doc_id}", "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def collect_shard_assignments(sharded_df):
    return {
        row["doc_id"]: (row["shard"], row["slot"])
        for row in collect_records(sharded_df)
    }


def assert_evenly_sharded(rows, shards):
    sizes = Counter(row["shard"] for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_shard_order_matches_sort_by_fractional_rank(docs):
    random_columns = {
        "draw": draw("shuffle 0", "doc_id", "text"),
        "phase": draw("phase 0", "stratum"),
    }
    draws_df = docs.withColumn("stratum", level_of("source")).withColumns(
        random_columns
    )
    rows = sorted(collect_records(draws_df), key=lambda row: row["draw"])
    stratum_ranks = Counter()
    fractional_ranks = {}
    stratum_sizes = Counter(row["stratum"] for row in rows)
    for row in rows:
        fractional_ranks[row["doc_id"]] = (
            stratum_ranks[row["stratum"]] + row["phase"]
        ) / stratum_sizes[row["stratum"]]
        stratum_ranks[row["stratum"]] += 1
    assignments = collect_shard_assignments(with_shards(docs, 7))
    assert sorted(assignments, key=assignments.get) == sorted(
        fractional_ranks, key=fractional_ranks.get
    )


def test_every_shard_preserves_source_distribution(docs):
    sharded_df = with_shards(docs, 7)
    rows = collect_records(sharded_df)
    assert_evenly_sharded(rows, 7)
    shard_source_counts = Counter((row["shard"], row["source"]) for row in rows)
    for source, total in Counter(row["source"] for row in rows).items():
        assert all(
            abs(shard_source_counts[shard, source] - total / 7) < 2
            for shard in range(7)
        )
    assert not uses_python_udf(sharded_df)


def test_single_row_sources_are_distributed_across_shards(docs):
    singleton_sources_df = docs.withColumn(
        "source", F.expr("IF(doc_id < 400, STRING(doc_id), 'big')")
    )
    shard_counts = Counter(
        shard
        for doc_id, (shard, _) in collect_shard_assignments(
            with_shards(singleton_sources_df, 4)
        ).items()
        if doc_id < 400
    )
    assert all(75 < shard_counts[shard] < 125 for shard in range(4))


def test_order_depends_on_seed_but_not_partitioning(docs, session_conf, as_if_large):
    expected = collect_shard_assignments(with_shards(docs, 5))
    session_conf("spark.sql.shuffle.partitions", "3")
    assert (
        collect_shard_assignments(with_shards(docs.repartition(5, "text"), 5))
        == expected
        != collect_shard_assignments(with_shards(docs, 5, seed=1))
    )


@pytest.mark.parametrize("lang", ["'en'", "STRING(id)"])
def test_rows_with_duplicate_id_and_text_are_shuffled_evenly(
    spark, session_conf, as_if_large, lang
):
    columns = (
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "'same' AS text",
        f"{lang} AS lang",
        "'web' AS source",
    )
    docs = spark.range(6000).selectExpr(*columns)
    rows = collect_records(with_shards(docs, 4).orderBy("shard", "slot"))
    assert_evenly_sharded(rows, 4)
    assert Counter((row["doc_id"], row["lang"]) for row in rows) == Counter(
        docs.select("doc_id", "lang").collect()
    )
    shard_counts = Counter(row["shard"] for row in rows if row["doc_id"] is None)
    assert all(420 < shard_counts[shard] < 580 for shard in range(4))
    session_conf("spark.sql.shuffle.partitions", "3")
    assert (
        collect_records(
            with_shards(docs.repartition(5, "lang", "doc_id"), 4).orderBy(
                "shard", "slot"
            )
        )
        == rows
    )


@pytest.mark.parametrize("shards", [2, 24])
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, shards):
    rows = collect_records(
        with_shards(
            with_conflicting_columns(documents(spark, make_edge_case_rows())), shards
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        row[:2] for row in make_edge_case_rows()
    )
    assert_evenly_sharded(rows, shards)
    assert_columns_preserved(rows, "shard", "slot")


def test_empty_input_returns_no_rows(spark):
    assert collect_records(with_shards(documents(spark, []), 3)) == []


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(with_shards(docs, 3), f"{tmp_path}/out")
    for shard, size in enumerate([335, 334, 334]):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
