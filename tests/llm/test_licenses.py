"""Tests that MinHash retrieval detects every license notice found by brute-force template matching."""

import pytest
import regex

from comptoir.llm.licenses import scan_licenses, standard_templates
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return list(zip(words, words[1:]))


def best_containment(text, template):
    text_shingles = shingles(text)
    template_shingles = shingles(template)
    window_size = int((len(template_shingles) + 1) * 1.5)
    return max(
        len(set(text_shingles[start : start + window_size]) & set(template_shingles))
        for start in range(len(text_shingles))
    ) / len(set(template_shingles))


def test_detects_standard_notices_with_correct_license_and_span(spark):
    notices = [
        (name, text) for name, texts in standard_templates().items() for text in texts
    ]
    cases = [
        (name, text, words_before, words_after)
        for name, text in notices
        for words_before, words_after in ((0, 0), (7, 9), (8, 0))
    ]
    rows, expected = [], []
    for n, (name, text, words_before, words_after) in enumerate(cases):
        rows.append(
            (
                n,
                f"{generate_text(n, words_before)}\n{text.upper()}\n{generate_text(n, words_after)}",
            )
        )
        expected.append(
            (n, name, 1, words_before, words_before + len(shingles(text)) + 1)
        )
    matches_df = scan_licenses(make_documents_df(spark, rows))
    assert sorted(map(tuple, matches_df.collect())) == expected
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert not regex.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)


def test_corrupted_notice_detection_matches_brute_force(spark):
    templates = {
        f"license {size}": [generate_text(size, size)] for size in (6, 12, 30, 150)
    }
    corrupted_notices = [
        replace_random_words(text, seed, seed * len(text) // 700)
        for (text,) in templates.values()
        for seed in range(20)
    ]
    rows = [
        (n, f"{generate_text(500 + n, n)} {text} {generate_text(700 + n, 20)}")
        for n, text in enumerate(corrupted_notices)
    ]
    brute_force_scores = {
        (n, name): best_containment(text, template)
        for n, text in rows
        for name, (template,) in templates.items()
    }
    actual_scores = {
        row[:2]: row.containment
        for row in scan_licenses(make_documents_df(spark, rows), templates).collect()
    }
    assert actual_scores == pytest.approx(
        {pair: score for pair, score in brute_force_scores.items() if score >= 0.8}
    )
    assert 0.8 <= min(actual_scores.values()) < 0.85


def test_handles_edge_case_rows_and_ignores_scattered_shingles(spark):
    scattered_text = f" {generate_text(1, 30)} ".join(
        ["released under", "under the", "the MIT", "MIT license"]
    )
    repeated_notice_text = f"All rights reserved. {generate_text(2, 30_000)} Licensed under CC BY 4.0. All rights reserved."
    rows = [
        *edge_case_rows(),
        (1, scattered_text),
        (2, repeated_notice_text),
        (2, repeated_notice_text),
        (None, "Tous droits réservés"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "license", "words", "name", "key"
    )
    matches = [
        (row.doc_id, row.license)
        for row in scan_licenses(docs).orderBy("doc_id", "license").collect()
    ]
    assert matches == [
        (None, "All-Rights-Reserved"),
        (2, "All-Rights-Reserved"),
        (2, "CC-BY-4.0"),
    ]


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than three words"):
        scan_licenses(make_documents_df(spark, []), {"MIT": ["MIT License"]})
