import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.llm.corpus import (
    assert_columns_preserved,
    brute_force_clusters,
    collect_clusters,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    uses_python_udf,
    with_conflicting_columns,
    replace_random_words,
    tokenize,
)
from tillhouse.llm.spot_signatures import (
    SpotSignatureConfig,
    jaccard_similarity,
    cluster_similar_texts,
    with_fingerprints,
)


@cache
def chains(text, spots):
    """Compute reference spot signatures by scanning the text in reverse and tracking the following content words."""

    def extract_chains(anchors, skip_words):
        signatures, next_words = set(), []
        for word in reversed(words):
            if word in anchors:
                signatures.add(
                    (word, *next_words[spots.distance - 1 :: spots.distance])
                )
            if word not in skip_words:
                next_words = [word, *next_words][: spots.chain_length * spots.distance]
        return signatures

    words = tokenize(text)
    signatures = extract_chains(spots.anchors, spots.anchors | spots.stop_words)
    if sum(word in spots.anchors for word in words) < max(
        spots.min_anchors, len(words) / spots.words_per_anchor
    ):
        signatures |= extract_chains(set(words), ())
    return signatures or {text}


def jaccard(left, right, spots=SpotSignatureConfig()):
    left = chains(left, spots)
    right = chains(right, spots)
    return len(left & right) / (len(left) + len(right) - len(left & right))


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(chain_length=2, distance=2)]
)
def test_jaccard_similarity_matches_reference(spark, spots):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randrange(5, 200)) for _ in range(40)]
    pairs = [
        (text, replace_random_words(rng, text, rng.randrange(5))) for text in texts
    ]
    pairs += [
        ("", ""),
        ("", "?"),
        ("The", "the!"),
        ("red green blue grey pink", "red green blue grey"),
        ("", texts[0]),
    ]
    similarity_col = jaccard_similarity(
        spots.signatures(F.col("one")), spots.signatures(F.col("other"))
    ).alias("likeness")
    rows = collect_records(
        create_df(spark, "one string, other string", pairs).select(similarity_col)
    )
    assert [row["likeness"] for row in rows] == pytest.approx(
        [jaccard(*pair, spots) for pair in pairs]
    )


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The cat sat on a warm red mat until dusk fell"
    docs = documents(
        spark,
        enumerate(
            [article, f"Home | News | Login\n{article.upper()}.\nImprint | Contact"]
        ),
    )
    fingerprinted_df = with_fingerprints(docs)
    (fingerprint,) = {row["fingerprint"] for row in collect_records(fingerprinted_df)}
    assert len(fingerprint.split()) == 2 and not uses_python_udf(fingerprinted_df)


def test_texts_with_sparse_anchors_are_compared_on_all_words(spark):
    rng = random.Random(8)
    prefix = "The list of new parts, a small price guide"
    first_body, second_body = (
        generate_text(rng, 300, common="iz na po") for _ in range(2)
    )
    texts = [f"{prefix} {first_body}", f"{prefix} {second_body}", first_body]
    docs = documents(spark, enumerate(texts))
    assert collect_clusters(
        collect_records(cluster_similar_texts(docs).mark(docs))
    ) == {frozenset(texts[::2]), frozenset(texts[1:2])}


def test_jaccard_skips_pairs_with_size_ratio_below_threshold(spark):
    pairs_df = create_df(
        spark,
        "a array<bigint>, b array<bigint>",
        [([1, 2, 3, 4], [1, 2, 3, 4, 5]), ([1], [1, 2])],
    )
    assert [
        row[0]
        for row in pairs_df.select(jaccard_similarity("a", "b", at_least=0.8)).collect()
    ] == [0.8, 0.0]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_clusters_match_brute_force(spark, threshold):
    rng, texts = random.Random(7), []
    for _ in range(6):
        words = generate_text(rng, rng.randrange(60, 200)).split()
        prefixes = (
            " ".join(words[: len(words) - rng.randrange(25)]) for _ in range(25)
        )
        texts += [
            replace_random_words(rng, prefix, rng.randrange(25)) for prefix in prefixes
        ]
    docs = documents(spark, enumerate(texts))
    expected = brute_force_clusters(
        texts, lambda left, right: jaccard(left, right) >= threshold
    )
    assert (
        collect_clusters(
            collect_records(cluster_similar_texts(docs, threshold).mark(docs))
        )
        == expected
    )
    assert 6 < len(expected) < 140


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = collect_records(with_fingerprints(docs))
    assert all(
        len(row["signatures"]) == len(chains(row["text"] or "", SpotSignatureConfig()))
        for row in rows
    )
    assert len({row["fingerprint"] for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )
    assert_columns_preserved(rows, "fingerprint")
    assert collect_clusters(
        collect_records(cluster_similar_texts(docs).mark(docs))
    ) == {frozenset([row[1] or ""]) for row in make_edge_case_rows()}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        collect_records(with_fingerprints(docs))
        == collect_records(cluster_similar_texts(docs).mark(docs))
        == []
    )
