import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    brute_force_clusters,
    collect_clusters,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
    replace_random_words,
    tokenize,
)
from tillhouse.llm import classes, frames
from tillhouse.llm.bag_minhash import near_duplicates, signatures
from tillhouse.llm.texts import SparseRows


def compute_signatures(bags, num_hashes):
    entries = [
        (bag_id, element, weight)
        for bag_id, bag in enumerate(bags)
        for element, weight in bag.items()
    ]
    return signatures(SparseRows(len(bags), *np.array(entries).T), num_hashes)


@cache
def shingles(text):
    words = tokenize(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def linked(one, other):
    one, other = sorted([shingles(one), shingles(other)], key=len)
    overlap = (one & other).total()
    return overlap > 0 and 9 * overlap >= 4 * (one.total() + other.total())


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 2}),
        ({1: 5, 2: 1}, {1: 7, 3: 2}),
        ({1: 1000, 2: 300}, {1: 700, 2: 450}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 3}, {2: 3}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    left_sig, right_sig = compute_signatures([one, other], 10_000)
    jaccard = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    assert (left_sig == right_sig).mean() == pytest.approx(jaccard, abs=0.02)


def test_signature_is_batch_independent_and_union_is_elementwise_min():
    left = Counter({1: 90, 2: 1})
    right = Counter({1: 3, 5: 4000})
    left_sig, _, right_sig, union_sig = compute_signatures(
        [left, {}, right, left | right], 64
    )
    assert (left_sig == compute_signatures([left], 64)).all() and (
        union_sig == np.minimum(left_sig, right_sig)
    ).all()


@pytest.mark.parametrize("large", [False, True])
def test_clusters_match_brute_force(spark, request, monkeypatch, large):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(frames, "MIN_SPLIT_ROWS", 6)
        monkeypatch.setattr(classes, "OPENING_PASSES", ((1, True),))
    rng = random.Random(5)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 200)]
    boilerplate = generate_text(rng, 80)
    repeated_phrase = generate_text(rng, 10) + " "
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    threshold_text = generate_text(rng, 104)
    texts = [
        *(replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(80)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randrange(2, 60))}"
            for _ in range(40)
        ),
        *edit_chain,
        *(repeated_phrase * repeats for repeats in (3, 10, 11, 40)),
        *(" ".join(threshold_text.split()[:length]) for length in (104, 84, 67)),
        *(generate_text(rng, 50) for _ in range(30)),
        *["Two words", "two, WORDS!", "words two"],
    ]
    docs = documents(spark, enumerate(texts))
    rows = collect_records(near_duplicates(docs).mark(docs))
    assert collect_clusters(rows) == brute_force_clusters(texts, linked)
    for row in rows:
        member_ids = [
            other["doc_id"] for other in rows if other["class_id"] == row["class_id"]
        ]
        assert (row["class_id"], row["class_size"]) == (
            min(member_ids),
            len(member_ids),
        )
        assert row["duplicate"] == (row["doc_id"] != row["class_id"])


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (9006, make_edge_case_rows()[5][1] + " and more")]
    docs = with_conflicting_columns(documents(spark, rows))
    clusters = near_duplicates(docs)
    marked_rows = collect_records(clusters.mark(docs))
    deduplicated_rows = collect_records(clusters.representatives(docs))
    assert collect_clusters(marked_rows) == brute_force_clusters(
        [row[1] for row in rows], linked
    )
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [None, 9001, 9003, 9004, 9005, 9005]
    )
    assert_columns_preserved(marked_rows, "class_id", "duplicate")
    assert_columns_preserved(deduplicated_rows)


def test_empty_input_has_no_clusters(spark):
    docs = documents(spark, [])
    assert collect_records(near_duplicates(docs).mark(docs)) == []
