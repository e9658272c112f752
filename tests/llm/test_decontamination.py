"""Tests for benchmark decontamination. All benchmark items and their deliberately corrupted copies are synthetic."""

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
    tokenize,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import MatchConfig, with_contamination

ITEM_SCHEMA = "item_id bigint, text string"


def corrupt_text(rng, text, num_edits):
    edit_types = rng.choice([["insert"], ["delete"], ["insert", "delete", "replace"]])
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        edit_type = rng.choice(edit_types)
        text = (
            text[:pos]
            + ("" if edit_type == "delete" else "ø")
            + text[pos + (edit_type != "insert") :]
        )
    return text


def least_edits(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, by full dynamic programming."""
    code_points = np.array([ord(character) for character in text])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in pattern:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (code_points != ord(character)), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


@pytest.mark.parametrize(
    ("matching", "in_pieces"),
    [(MatchConfig(), False), (MatchConfig(error_rate=0.15, q=4), True)],
)
def test_matches_agree_with_brute_force_edit_distance(
    spark, monkeypatch, matching, in_pieces
):
    if in_pieces:
        monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 300)
        monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 200)
    rng = random.Random(9)
    items = [
        generate_text(rng, 40)[:length].strip()
        for length in (26, 40, 63, 80, 101, 130, 160)
    ] + ["la " * 20 + "la"]
    leaks = (
        corrupt_text(rng, item, rng.randrange(len(item) // 4))
        for item in rng.choices(items, k=200)
    )
    texts = [
        f"{generate_text(rng, rng.choice([0, 9]))} {leak} {generate_text(rng, rng.choice([0, 9]))}"
        for leak in leaks
    ]

    docs = documents(spark, enumerate(texts))
    benchmark_df = create_df(spark, ITEM_SCHEMA, enumerate(items))
    rows = collect_records(with_contamination(docs, benchmark_df, matching))
    max_edits = [
        min(int(len(item) * matching.error_rate), len(item) // matching.q - 1)
        for item in items
    ]
    for row in rows:
        distances = [
            least_edits(item, " ".join(tokenize(row["text"]))) for item in items
        ]
        expected = {
            item_id: edits
            for item_id, edits in enumerate(distances)
            if edits <= max_edits[item_id]
        }
        assert (row["item_ids"], row["least_edits"]) == (
            list(expected),
            min(expected.values(), default=None),
        )
    assert 40 < sum(row["contaminated"] for row in rows) < 180


def test_matches_long_excerpts_and_reformatted_items_but_not_across_documents(spark):
    rng = random.Random(10)
    long_item = generate_text(rng, 300)
    short_item = generate_text(rng, 20)
    texts = [
        long_item[700:940],
        short_item.upper().replace(" ", ",\n"),
        long_item[700:800],
        short_item[:55],
        short_item[55:],
    ]
    docs = create_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(1)
    rows = collect_records(
        with_contamination(
            docs,
            create_df(
                spark, ITEM_SCHEMA, [(1, long_item), (2, short_item), (3, short_item)]
            ),
        )
    )
    assert [row["item_ids"] for row in rows] == [[1], [2, 3], [], [], []]


def test_handles_edge_case_rows_and_benchmark_items(spark):
    rows = make_edge_case_rows()
    items = [
        (1, None),
        (2, ""),
        (3, "the"),
        (4, rows[5][1][-150:]),
        (4, rows[5][1][-150:]),
        (None, rows[6][1][:99]),
    ]
    result = collect_records(
        with_contamination(
            with_conflicting_columns(documents(spark, rows)),
            create_df(spark, ITEM_SCHEMA, items),
        )
    )
    assert len(result) == len(rows)
    matches = sorted(
        (row["doc_id"], row["item_ids"]) for row in result if row["contaminated"]
    )
    assert matches == [(9004, [4]), (9005, []), (9005, [])]
    assert_columns_preserved(result)


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, make_edge_case_rows())
    benchmark_df = create_df(
        spark, ITEM_SCHEMA, [(1, "an item that is long enough to be searched")]
    )
    assert collect_records(with_contamination(docs.limit(0), benchmark_df)) == []
    assert [
        row["contaminated"]
        for row in collect_records(with_contamination(docs, benchmark_df.limit(0)))
    ] == [False] * 9
