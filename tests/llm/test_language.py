"""Tests for language identification."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from receiptlens.llm import language, queries
from receiptlens.llm.language import (
    fit_language_model,
    identify_languages,
    extract_page_features,
)
from tests.helpers import read_rows
from tests.llm.corpus import collect_by_id, documents, generate_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
EVIDENCE_SCHEMA = "doc_id bigint, text string, host string, declared string"

# Two symmetric synthetic languages, plus a word that is equally frequent in both.
LETTERS_BY_LANGUAGE = {"de": "abcde", "fr": "klmno"}
SHARED_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 50, letters)} {SHARED_WORD}", code)
        for code, letters in LETTERS_BY_LANGUAGE.items()
        for n in range(20)
    ]
    rows += [(0, "xyz", None), (1, None, "de")]
    return fit_language_model(documents(spark, rows, LABELLED_SCHEMA))


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample_documents):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    model = fit_language_model(docs_df.where("doc_id < 500"))
    actual = collect_by_id(identify_languages(docs_df.where("doc_id >= 500"), model))
    expected = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    assert (
        sum(row.accepted and row.language == expected[n] for n, row in actual.items())
        >= 0.98 * 500
    )


def test_query_matches_language_code_in_url_path(spark, sample_dir):
    actual = collect_by_id(queries.page_languages(spark, sample_dir), "page_id")
    pages = read_rows(sample_dir, "pages")
    expected = {page["page_id"]: re.search("/(..)/", page["url"])[1] for page in pages}
    assert sum(
        actual[n].language == code for n, code in expected.items()
    ) >= 0.98 * len(pages)


def test_host_and_declared_language_resolve_ambiguous_text(spark, model):
    french_text = generate_text(99, 30, LETTERS_BY_LANGUAGE["fr"])
    cases = {
        (SHARED_WORD, "alone.org", None): ("de", False),
        (SHARED_WORD, "alone.info", "FR-ca"): ("fr", True),
        (SHARED_WORD, "alone.fr", None): ("fr", True),
        (SHARED_WORD, "alone.de", "xx"): ("de", True),
        (SHARED_WORD, "www.site.com", None): ("fr", True),
        (SHARED_WORD, "new.site.com", None): ("fr", True),
        (french_text, "alone.at", "de"): ("fr", True),
    }
    background_rows = [(french_text, "www.site.com", "fr")] * 20
    background_rows += [
        (generate_text(99, 30, LETTERS_BY_LANGUAGE["de"]), "other.com", "de")
    ] * 40
    rows = [(n, *row) for n, row in enumerate([*cases, *background_rows])]
    actual = collect_by_id(
        identify_languages(documents(spark, rows, EVIDENCE_SCHEMA), model)
    )
    assert {
        case: (actual[n].language, actual[n].accepted) for n, case in enumerate(cases)
    } == cases


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 34 …",
        "это другой язык",
        generate_text(1, 100_000, LETTERS_BY_LANGUAGE["fr"]),
        "abc",
    ]
    docs_df = documents(spark, [*enumerate(texts), (5, "abc"), (None, "abc")])
    result_df = identify_languages(docs_df, model)
    actual = [(row.language, row.accepted) for row in sorted(result_df.collect())]
    assert actual == [("und", False)] * 4 + [("fr", True), ("de", True), ("de", True)]


def test_extracts_visible_text_host_and_declared_language(spark):
    html = '<HTML xml:lang="de-AT"><script>a="</p>"</script><!-- b --><nav>c</nav>'
    html += "<p>d&amp;e<style>f"
    rows = [(1, "http://me@Site.de:80/x", html), (2, None, None)]
    actual = collect_by_id(
        extract_page_features(
            documents(spark, rows, "page_id long, url string, html string")
        )
    )
    assert (actual[1].text.split(), *actual[1][2:]) == (["d", "e"], "site.de", "de")
    assert actual[2][1:] == ("", "", "")


def test_preserves_text_in_malformed_or_unusual_html(spark):
    cases = {
        "<nav-bar>x</nav-bar><p>text</p>": ["x", "text"],
        '<script src="a.js"/><p>text</p>': ["text"],
        "<div><nav>x</div><p>text</p><nav class=a>menu</nav>": ["x", "text"],
        "<footer>" + "<b>x</b>" * 50_000 + "</footer>text": ["text"],
        "<aside>" * 50_000 + "text": ["text"],
    }
    pages_df = documents(spark, list(cases), "page_id long, html string").selectExpr(
        "*", "'' url"
    )
    assert [
        row.text.split() for row in sorted(extract_page_features(pages_df).collect())
    ] == [*cases.values()]


def test_posterior_matches_row_by_row_bayes_rule(spark, model):
    host_hierarchy = {
        "a.one.co.uk": ("co.uk", "one.co.uk"),
        "b.one.co.uk": ("co.uk", "one.co.uk"),
        "two.co.uk": ("co.uk", "two.co.uk"),
        "a.one.fr": ("fr", "one.fr"),
        "two.fr": ("fr", "two.fr"),
    }
    rng = random.Random(0)
    texts = [SHARED_WORD, f"{SHARED_WORD} x", "abc", "abc klm", "klmno"]
    rows = [
        (n, *map(rng.choice, (texts, list(host_hierarchy), ["de", "fr", None])))
        for n in range(60)
    ]
    batch = pa.record_batch({"text": [row[1] for row in rows]})
    [scored_batch] = language._compute_likelihoods([batch], model)
    likelihoods = np.array(scored_batch["likelihood"].to_pylist())
    codes = np.array(model.languages)
    agreements = [
        codes[scores.argmax()] == row[3]
        for scores, row in zip(likelihoods, rows)
        if row[3]
    ]
    declared_weight = (sum(agreements) + 4) / (agreements.count(False) + 1)

    actual = collect_by_id(
        identify_languages(documents(spark, rows, EVIDENCE_SCHEMA), model)
    )
    paths = [(*host_hierarchy[host], host, n) for n, _, host, _ in rows]
    for (n, *_, declared), path in zip(rows, paths):
        prior = np.where(codes == path[0], 10.0, 1.0)
        for level in range(3):
            sibling_mask = [
                other[level] == path[level] and other[level + 1] != path[level + 1]
                for other in paths
            ]
            prior = likelihoods[sibling_mask].sum(axis=0) + 10 * prior / prior.sum()
        joint = prior * np.where(codes == declared, declared_weight, 1) * likelihoods[n]
        assert actual[n].confidence == pytest.approx(
            joint.max() / joint.sum(), abs=1e-5
        )
        assert actual[n].language == codes[joint.argmax()]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, ["abc"]), empty_model).collect() == [
        (0, "und", 0.0, "und", False)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
