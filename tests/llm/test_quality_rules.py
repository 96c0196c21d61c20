"""Tests that text measures match reference counts and that the rule cascade short-circuits without changing results."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from comptoir.llm.measures import MEASURES, TextMeasures
from comptoir.llm.quality_rules import RULES, Rule, apply_rules, order_rules
from comptoir.llm.queries import BASE_MEASURES
from comptoir.llm.words import Words
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

FRAGMENTS = ["a ", "a a a a ", "\n", "é", "\0", "#", "\r", "longer-word"]
# One low-quality example per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 10)} {generate_text(3, 40)} {generate_text(2, 10)}",
    "repeated_lines": generate_text(4, 200) + "\nmenu" * 5 + "\nhome" * 5 + "\nmenu",
    "stutter": " ".join(f"{word} {word}" for word in generate_text(5, 40).split()),
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 5 for word in generate_text(6, 40).split()),
    "symbols": generate_text(7, 40).replace(" ", "### "),
    "few_letters": " ".join(map(str, range(100, 140))),
    "shouting": generate_text(8, 40).upper(),
    "bullet_list": "\n".join(f"- {generate_text(n, 8)}" for n in range(6)),
    "teasers": "\n".join(f"{generate_text(n, 8)}…" for n in range(6)),
}


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_measures_match_reference_counts(texts):
    measures = TextMeasures(Words(pa.array(texts)))
    assert list(zip(*(measures[name] for name in BASE_MEASURES))) == list(
        map(plain_counts, texts)
    )
    for name in MEASURES:
        assert measures[name].tolist() == [
            TextMeasures(Words(pa.array([text])))[name][0] for text in texts
        ]


def test_each_rule_rejects_its_low_quality_example_and_accepts_prose(spark):
    rows = [
        *enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                *(generate_text(n, 20 + 30 * n) for n in range(10)),
            ]
        )
    ]
    actual = [
        (row.kept, row.rejected_by)
        for row in apply_rules(make_documents_df(spark, rows)).collect()
    ]
    assert actual == [
        *((False, name) for name in LOW_QUALITY_TEXTS),
        *[(True, None)] * 10,
    ]
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]


def test_cascade_matches_full_rule_evaluation_on_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows()), "kept", "n_words"
    )
    rows = apply_rules(docs, report=BASE_MEASURES).collect()
    assert [(row.doc_id, row.text) for row in rows] == edge_case_rows()
    for row in rows:
        assert tuple(row[name] for name in BASE_MEASURES) == plain_counts(row.text)
        assert row.kept != any(
            rule.rejects(TextMeasures(Words(pa.array([row.text or ""]))))[0]
            for rule in RULES
        )
        assert row.fields == "mine"


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, None) for name in ("dear", "redundant", "cheap", "rare")]
    rejection_matrix = np.array(
        [[1, 1, 1, 0]] * 50 + [[1, 0, 0, 0]] * 30 + [[0, 0, 0, 1]] * 5, bool
    )
    ordered_rules = order_rules(rules, rejection_matrix, np.array([20, 1.1, 1, 1]))
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "rare",
        "dear",
        "redundant",
    ]


def test_later_rules_skip_already_rejected_rows(spark):
    reject_all_if_any_short = Rule(
        "second", lambda m: np.full(len(m["n_words"]), (m["n_words"] < 20).any())
    )
    docs = make_documents_df(
        spark, [(1, "short"), (2, generate_text(1, 30))], partitions=1
    )
    result = apply_rules(docs, [RULES[0], reject_all_if_any_short], sample_rows=0)
    assert [row.rejected_by for row in result.collect()] == ["too_short", None]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(make_documents_df(spark, [])).collect() == []
