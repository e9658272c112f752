import hashlib
import random
import re
from collections import Counter
from itertools import compress

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tillhouse.lake import scratch
from tillhouse.llm import frames, repeats
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.repeats import with_repeats_removed


def assert_equals_brute_force(rows, window):
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for row, text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                keep_mask[start : start + window] = bytes(window)
        assert [tuple(span.values()) for span in row["removed_spans"]] == [
            m.span() for m in re.finditer(b"\0+", keep_mask)
        ]
        assert row["kept_bytes"] == bytes(compress(text, keep_mask))


def generate_overlapping_texts(rng, window, count):
    """Build texts from shared substrings, periodic runs and random letters, with most segments near the window size."""
    sources = ["".join(rng.choices("abcdé\0", k=5 * window)) for _ in range(3)]

    def generate_segment():
        length = rng.choice([window - 1, window, window + 1, rng.randrange(3 * window)])
        start = rng.randrange(2 * window)
        pattern = "".join(rng.choices("xyz", k=rng.randint(1, 7)))
        random_text = "".join(rng.choices("abcdefgh", k=length))
        return rng.choice(
            [
                rng.choice(sources)[start : start + length],
                (pattern * length)[:length],
                random_text,
                random_text,
            ]
        )

    return [
        "".join(generate_segment() for _ in range(rng.randrange(5)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("window", [7, 40, 400])
def test_repeat_removal_matches_brute_force(spark, window):
    texts = generate_overlapping_texts(random.Random(window), window, 150)
    rows = collect_records(
        with_repeats_removed(documents(spark, enumerate(texts + texts[:10])), window)
    )
    assert_equals_brute_force(rows, window)


def test_detects_frequent_passage_when_skewed_group_is_split(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(repeats, "CORES_PER_TASK", 5)
    monkeypatch.setattr(frames, "MIN_SPLIT_ROWS", 6)
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 1000)
    rng = random.Random(8)
    passage = generate_text(rng, 15)
    texts = [
        generate_text(rng, 5) + passage + generate_text(rng, 5) for _ in range(80)
    ] + generate_overlapping_texts(rng, 40, 40)
    assert_equals_brute_force(
        collect_records(with_repeats_removed(documents(spark, enumerate(texts)), 40)),
        40,
    )


def test_repeat_removal_matches_known_examples(spark):
    expected = {
        "1abcdefgh2": "12",
        "3abcdefgh4": "34",
        "zzzzzzzzz": "",
        "yyyyyyyy": "yyyyyyyy",
        "left ijkl": "left ijkl",
        "mnop right": "mnop right",
        "+ijklmnop+": "+ijklmnop+",
        "qrstuvwä": "\ufffd",
        "qrstuvwö!": "\ufffd!",
    }
    rows = collect_records(
        with_repeats_removed(documents(spark, enumerate(expected)), 8)
    )
    assert {row["text"]: row["kept_text"] for row in rows} == expected


def test_handles_edge_case_rows(spark):
    excerpt_row = (9006, f"<{make_edge_case_rows()[5][1][300_000:301_000]}>")
    rows = collect_records(
        with_repeats_removed(
            with_conflicting_columns(
                documents(spark, [*make_edge_case_rows(), excerpt_row])
            )
        )
    )
    assert (
        len(rows) == len(make_edge_case_rows()) + 1
        and sum(bool(row["removed_spans"]) for row in rows) == 4
    )
    assert_equals_brute_force(rows, 400)
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_records(with_repeats_removed(documents(spark, []))) == []


def test_report_flags_only_documents_with_removed_bytes(spark, tmp_path):
    # The texts are synthetic. One shared passage is exactly the window size, and the other is one byte shorter.
    rng = random.Random(6)
    long_passage = generate_text(rng, 200)[:400]
    short_passage = generate_text(rng, 200)[:399]
    unique_text = generate_text(rng, 2000)
    repeat_cases = [
        (f"é{long_passage}1", "é1", 1),
        (f"2{long_passage}3{long_passage}4", "234", 2),
    ]
    unchanged_cases = [
        (text, text or "", 0)
        for text in (f"5{short_passage}6", f"7{short_passage}8", unique_text, "", None)
    ]
    documents(
        spark, enumerate(text for text, _, _ in repeat_cases + unchanged_cases)
    ).write.parquet(f"{tmp_path}/documents.parquet")

    report_df = repeated_passages(spark, str(tmp_path))
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "has_repeats",
    ]
    for row, (text, kept_text, span_count) in zip(
        sorted(report_df.collect()), repeat_cases + unchanged_cases, strict=True
    ):
        digest = hashlib.sha256(kept_text.encode()).hexdigest()
        assert row[1:] == (
            len((text or "").encode()),
            400 * span_count,
            span_count,
            digest,
            span_count > 0,
        )
