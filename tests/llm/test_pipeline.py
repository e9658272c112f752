"""End-to-end pipeline tests on a synthetic corpus seeded with toxic text, duplicates and benchmark passages."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.building import create_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
    replace_random_words,
)

CLEAN = range(300)
TOXIC = range(300, 360)
COPIES = range(360, 400)
LEAKS = range(400, 410)

pytestmark = pytest.mark.filterwarnings(
    "ignore::tillhouse.llm.mixing.UnmetTargetWarning"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(13)
    path = tmp_path_factory.mktemp("corpus")
    items = [generate_text(rng, 30) for _ in LEAKS]
    texts = [generate_text(rng, 150) for _ in CLEAN] + [
        generate_text(rng, 100) + " blarg" * rng.randint(2, 6) for _ in TOXIC
    ]
    texts += [
        replace_random_words(rng, texts[doc_id % 7], doc_id % 2) for doc_id in COPIES
    ]
    texts += [
        f"{generate_text(rng, 50)} {item} {generate_text(rng, 50)}" for item in items
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "de"]), rng.choice("aaabc"), len(text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, len(texts), 2)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", enumerate(items)).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_only_expected_rows_and_full_run_matches(
    spark, folder, tmp_path
):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = sorted(row["doc_id"] for row in collect_records(docs))

    assert ids_by_stage["toxicity"] == [*CLEAN, *COPIES, *LEAKS]
    assert ids_by_stage["near_duplicates"] == [*CLEAN, *LEAKS]
    assert ids_by_stage["decontamination"] == [*CLEAN]
    assert (
        120 < len(ids_by_stage["mixing"]) < 180
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )
    assert docs.drop("shard", "slot").exceptAll(input_df).isEmpty()
    assert collect_records(
        corpus_pipeline.run(spark, folder).orderBy("doc_id")
    ) == collect_records(docs.orderBy("doc_id"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = collect_records(stage(spark, docs, folder).drop("shard", "slot"))
    assert all(list(row) == corpus_pipeline.COLUMNS for row in rows)
    assert Counter(tuple(row.values())[:4] for row in rows) <= Counter(
        make_edge_case_rows()
    )
    assert name == "mixing" or len(rows) == (6 if name == "near_duplicates" else 9)
    assert collect_records(stage(spark, docs.limit(0), folder)) == []
