"""Helpers for building and checking small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_SYLLABLES = "ba co di fu ga hi jo ku la me no pi qua ro su ti vo wa xe zy".split()
# Names that collide with the operators' temporary and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "base bucket bytes cell class_id count digest duplicate fingerprint grade id label node odd.name probability rank "
    "root SCORE shard size slot start stratum title tokens topic total toxic words"
).split()


def generate_text(
    rng: random.Random, num_words: int, common: str = "the a is of and"
) -> str:
    """Generate random text with about a quarter of its words drawn from ``common``."""
    common_words = common.split()
    return " ".join(
        (
            rng.choice(common_words)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from tuples of ID, text and optional language and source."""
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    rng = random.Random(99)
    duplicate_row = (9005, generate_text(rng, 120), "en", "web")
    return [
        (None, None, None, None),
        (None, generate_text(rng, 40), "en", "web"),
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \n\t?!", "en", None),
        (9004, generate_text(rng, 100_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (9005, "Größe, 大小 and 🙂 in one line", "de", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_columns_preserved(records: list[dict], *output_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except ``output_columns``, which must be overwritten."""
    for name in CONFLICTING_COLUMNS:
        preserved_flags = {
            row.get(name, row.get(name.lower())) == "mine" for row in records
        }
        assert preserved_flags == {name.lower() not in output_columns}, name


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_clusters(
    texts: Iterable[str | None], is_match: Callable[[str, str], bool]
) -> set[frozenset[str]]:
    """Return the connected components of the distinct texts by comparing all pairs."""
    cluster_by_text = {text or "": frozenset([text or ""]) for text in texts}
    for left, right in combinations(list(cluster_by_text), 2):
        if right not in cluster_by_text[left] and is_match(left, right):
            merged = cluster_by_text[left] | cluster_by_text[right]
            cluster_by_text.update(dict.fromkeys(merged, merged))
    return set(cluster_by_text.values())


def collect_clusters(records: list[dict]) -> set[frozenset[str]]:
    """Group texts by assigned cluster. Two clusters may share a duplicate or null ID, so the key includes the size."""
    clusters: dict[tuple, set[str]] = {}
    for row in records:
        clusters.setdefault((row["class_id"], row["class_size"]), set()).add(
            row["text"] or ""
        )
    return set(map(frozenset, clusters.values()))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
