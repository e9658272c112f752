"""Tests for language identification. All pages and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    collect_records,
    with_conflicting_columns,
)
from tillhouse.llm.language import fit_language_model, identify_languages

PAGE_SCHEMA = "page_id bigint, url string, html string"
TEXTS = {
    "de": "der schnelle braune fuchs springt über den faulen hund und schläft nicht",
    "en": "the quick brown fox jumps over the lazy dog and will not sleep",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et ne dort pas",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [(1, text, lang) for lang, text in TEXTS.items()])
    )


@pytest.fixture(scope="module")
def crawl(spark, model):
    """Language predictions, keyed by case name, for test pages in a mostly English crawl with one French host."""
    cases = {
        "nothing": ("http://new.example.com/", ""),
        "declared": ("http://new.example.com/", "<html class=x LANG='de-AT'>"),
        "declared in meta": (None, "<meta content='fr' http-equiv='Content-Language'>"),
        "unknown declaration": (None, "<html lang=zz>"),
        "wrong declaration": (
            "http://paris.cuisine.org/",
            f"<html lang=en><p>{TEXTS['de']}",
        ),
        "country": ("https://user@Neu.Beispiel.DE:8080/x.fr", ""),
        "host": ("http://paris.cuisine.org/empty", f"<script>{TEXTS['en']}</script>"),
        "site": ("http://lyon.cuisine.org/", ""),
        "suffix": ("http://elsewhere.org/", ""),
    }
    english = [
        (
            f"http://www.host{n}.{'org' if n % 2 else 'com'}/",
            f"<html lang=en>{TEXTS['en']}",
        )
        for n in range(30)
    ]
    french = [("http://paris.cuisine.org/", f"<html lang=fr>{TEXTS['fr']}")] * 8
    german = [
        (f"http://haus{n}.com/", f"<html lang=de>{TEXTS['de']}") for n in range(5)
    ]
    pages = [
        (page_id, *page)
        for page_id, page in enumerate([*cases.values(), *english, *french, *german])
    ]
    return dict(
        zip(
            cases,
            collect_records(
                identify_languages(create_df(spark, PAGE_SCHEMA, pages), model).orderBy(
                    "page_id"
                )
            ),
        )
    )


def test_pages_without_text_fall_back_to_markup_and_url(crawl):
    assert {
        name: row["lang"] for name, row in crawl.items() if row["text_lang"] is None
    } == {
        "nothing": "en",
        "declared": "de",
        "declared in meta": "fr",
        "unknown declaration": "en",
        "country": "de",
        "host": "fr",
        "site": "fr",
        "suffix": "en",
    }


def test_unambiguous_text_overrides_markup_and_host(crawl):
    row = crawl["wrong declaration"]
    assert (row["lang"], row["declared_lang"], row["host"]) == (
        "de",
        "en",
        "paris.cuisine.org",
    )
    assert row["confidence"] > 0.99


def test_prior_uses_hierarchical_smoothing(crawl):
    global_prior = (8 + 5 / 3) / (44 + 5)
    suffix_prior = (8 + 5 * global_prior) / (24 + 5)
    site_prior = (8 + 5 * suffix_prior) / (9 + 5)
    host_prior = (8 + 5 * site_prior) / (9 + 5)
    assert (crawl["site"]["confidence"], crawl["host"]["confidence"]) == pytest.approx(
        (site_prior, host_prior)
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html", "lang AS truth"
    )
    held_out_df = pages_df.filter("page_id % 5 = 0")
    predictions_df = identify_languages(
        held_out_df, fit_language_model(docs.filter("doc_id % 5 > 0"))
    ).join(held_out_df, "page_id")
    assert predictions_df.agg(F.avg(F.expr("INT(lang = truth)"))).first()[0] >= 0.98


def test_assigns_language_to_every_edge_case_page(spark, model):
    french_page = (1, "no address at all", TEXTS["fr"] * 10_000)
    pages = [
        (None, None, None),
        french_page,
        french_page,
        (2, "http://192.0.2.1/", "?"),
        (3, "", "<p"),
    ]
    rows = collect_records(
        identify_languages(
            with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages)), model
        )
    )
    assert [row["lang"] for row in rows] == ["fr"] * 5


def test_tie_resolves_to_first_language(spark, model):
    (row,) = collect_records(
        identify_languages(create_df(spark, PAGE_SCHEMA, [(1, None, None)]), model)
    )
    assert (row["lang"], row["confidence"]) == ("de", pytest.approx(1 / 3))


def test_handles_edge_case_and_empty_training_data(spark):
    assert fit_language_model(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).languages == ["de", "en"]
    (row,) = collect_records(
        identify_languages(
            create_df(spark, PAGE_SCHEMA, [(1, "u", "text")]),
            fit_language_model(documents(spark, [])),
        )
    )
    assert row["lang"] == "und"


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_records(identify_languages(create_df(spark, PAGE_SCHEMA, []), model))
        == []
    )
