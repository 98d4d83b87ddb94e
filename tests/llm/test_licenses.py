"""Tests for license detection."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from receiptlens.llm import queries
from receiptlens.llm.license_texts import TEMPLATES, Template
from receiptlens.llm.licenses import _TemplateIndex, align, scan_licenses, winnow
from receiptlens.llm.words import Words
from tests.llm.corpus import collect_by_id, documents, generate_text

LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}


def test_query_detects_all_notices_without_false_positives(
    spark, sample_dir, sample_documents
):
    actual = collect_by_id(queries.document_licenses(spark, sample_dir))
    assert sum(row.n_matches for row in actual.values()) > 20
    for doc in sample_documents:
        row, text = actual[doc["doc_id"]], doc["text"]
        for notice, license_id in LICENSE_NOTICES.items():
            if (start := text.find(notice)) >= 0:
                assert f"{license_id}:{start}:{start + len(notice)}" in row.spans
        assert (
            not row.n_matches or "licens" in text.lower() or "reserved" in text.lower()
        )


def test_distinguishes_similar_templates(spark):
    texts = [
        f"{generate_text(n, 20)} {t.text.upper()} {generate_text(-n, 20)}"
        for n, t in enumerate(TEMPLATES)
    ]
    actual = collect_by_id(scan_licenses(documents(spark, texts)))
    for doc_id, template in enumerate(TEMPLATES):
        assert [match[:2] for match in actual[doc_id].matches] == [
            (template.license, 1.0)
        ]


def test_detects_full_licenses_and_spdx_tags_but_ignores_mentions(spark):
    full_texts = {t.license: t.text for t in TEMPLATES if len(t.text) > 5000}
    assert {"LGPL-3.0", "CC0-1.0", "GPL-3.0", "MPL-2.0"} <= full_texts.keys()
    snippets = [
        "// SPDX-License-Identifier: MIT",
        "We compared the MIT License with others.",
    ]
    result_df = scan_licenses(documents(spark, [*full_texts.values(), *snippets]))
    *full_text_rows, tag_row, mention_row = sorted(result_df.collect())
    for (license_id, text), (_, [match]) in zip(full_texts.items(), full_text_rows):
        assert match.license == license_id and match.end - match.start > 0.99 * len(
            text
        )
    assert (tag_row.matches, mention_row.matches) == ([("MIT", 1.0, 3, 31)], [])


def test_index_recall_against_exhaustive_alignment(monkeypatch):
    rng = random.Random(0)
    templates = [t for t in TEMPLATES if len(t.text) < 5000]
    index = _TemplateIndex(templates, 0.6, 4, 16)
    hits = []
    for template in templates * 2:
        noisy_words = (
            word if rng.random() < 0.85 else "other" for word in template.text.split()
        )
        words = Words.of(pa.array([f"{generate_text(1, 9)} {' '.join(noisy_words)}"]))
        retrieved = {match.template for match in index.matches(words)}
        starts = range(-40, len(words.hashes), 2)
        all_seeds = [(i, 0, start) for i in range(len(templates)) for start in starts]
        with monkeypatch.context() as patch:
            patch.setattr(index, "_candidates", lambda _, seeds=all_seeds: seeds)
            hits += [
                t in retrieved
                for t in {match.template for match in index.matches(words)}
            ]
    assert len(hits) > 40 and np.mean(hits) >= 0.9


def test_breaks_ties_by_template_order(spark):
    templates = [Template(name, "free for all") for name in ("second", "first")]
    [row] = scan_licenses(documents(spark, ["Free for all"]), templates).collect()
    assert [match.license for match in row.matches] == ["second"]


def test_handles_edge_case_rows(spark):
    mit_words = TEMPLATES[0].text.split()
    edited_text = " ".join(
        [*mit_words[:20], "and", "so", "on", *mit_words[20:45], "new", *mit_words[50:]]
    )
    long_text = generate_text(0, 100_000)
    notice = "Released under the MIT License"
    texts = [
        None,
        "",
        f"İé😀 “{notice}”",
        f"{long_text} {notice}",
        f"{notice}. {notice}.",
    ]
    texts += [
        "Released under the Other License",
        "All rights",
        "reserved",
        f"# {edited_text}",
    ]
    result_df = scan_licenses(
        documents(spark, [*enumerate(texts), (2, texts[2]), (None, notice)])
    )
    actual = {
        n: list(map(tuple, row.matches)) for n, row in collect_by_id(result_df).items()
    }
    assert result_df.count() == len(texts) + 1
    assert actual == dict.fromkeys(range(len(texts)), []) | {
        2: [("MIT", 1.0, 5, 35)],
        3: [("MIT", 1.0, len(long_text) + 1, len(long_text) + 31)],
        4: [("MIT", 1.0, 0, 30), ("MIT", 1.0, 32, 62)],
        8: [("MIT", pytest.approx(1 - 5 / 89, abs=0.015), 2, len(edited_text) + 1)],
    }


words = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@given(words, words)
def test_wide_band_alignment_matches_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        match_score = 2 if template[i] == text[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    score, pairs = align(np.array(template), np.array(text), 0, 12)
    assert score == scores.max()
    assert all(
        template[template_pos] == text[text_pos] for template_pos, text_pos in pairs
    )


@given(st.lists(st.integers(0, 50), min_size=4, max_size=60))
def test_winnowing_selects_fingerprint_in_every_window(hashes):
    assert np.diff([-1, *winnow(np.array(hashes), 4), len(hashes)]).max() <= 4


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
