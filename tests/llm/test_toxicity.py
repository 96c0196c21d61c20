"""Tests for fuzzy term matching, distinguishing quotation from abuse, and lexicon training. Insults are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comptoir.llm.lexicon import EDIT_LENGTHS, MAX_TERM_CHARS, Lexicon
from comptoir.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

MODEL = ToxicityModel.of_terms(
    {"dolt": 0.95, "blockhead": 0.95, "tölpel": 0.95}, ordinary_words=["bolt"]
)
TOXIC_TEXTS = [
    "What a DOLT!",
    "such a d0lt",
    "a real d*lt***",
    "blokhead",
    "you blokkhed",
    "ein TOLPEL…",
    "I said you are a dolt",
    'a 5" nail, dolt',
    '"fine" dolt "fine"',
    '"left open\ndolt"',
]
NON_TOXIC_TEXTS = [
    'He shouted "you dolt, you blockhead, tölpel" and left.',
    "Il a crié « dolt » hier.",
    "> you dolt\nPlease be polite.",
    "The word dolt is an old one.",
    "a bolt from the blue",
    "a block ahead",
]


def edit_distance(word, term):
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), unique=True),
    st.lists(st.text("aéc\0", max_size=12)),
)
def test_lexicon_matches_exactly_the_terms_within_max_edit_distance(terms, words):
    distances = [
        (w, t, edit_distance(word, term))
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
    ]
    expected = [
        match
        for match in distances
        if match[2] <= sum(len(words[match[0]]) >= n for n in EDIT_LENGTHS)
    ]
    assert (
        sorted(
            map(tuple, Lexicon(terms).matches(pa.array(words, pa.string())).T.tolist())
        )
        == expected
    )


def test_lexicon_matches_max_length_term_and_rejects_longer_terms():
    term = "a" * MAX_TERM_CHARS
    assert Lexicon([term]).matches(pa.array([term + "bb", term * 9])).T.tolist() == [
        [0, 0, 2]
    ]
    with pytest.raises(ValueError):
        Lexicon([term + "a"])


def test_distinguishes_abuse_from_quotation(spark):
    scored = score_toxicity(
        make_documents_df(
            spark, enumerate([*TOXIC_TEXTS, *NON_TOXIC_TEXTS]), partitions=1
        ),
        MODEL,
    ).collect()
    assert [row.text for row in scored if row.score >= 0.7] == TOXIC_TEXTS
    assert [row.n_quoted for row in scored[len(TOXIC_TEXTS) :]] == [3, 1, 1, 0, 0, 0]


def test_edge_cases_score_zero_and_long_text_is_not_truncated(spark):
    rows = [*edge_case_rows(), (1, generate_text(1, 200_000) + " blockhead, dolt")]
    scored = (
        score_toxicity(
            with_conflicting_columns(make_documents_df(spark, rows), "score", "n_hits"),
            MODEL,
        )
        .drop("text")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [0] * (len(rows) - 1) + [1 - 0.05**2]
    )


def test_single_match_in_long_text_is_toxic_only_with_direct_address(spark):
    texts = [f"{generate_text(1, 5_000)} {suffix}" for suffix in ("dolt", "you dolt")]
    scored = score_toxicity(make_documents_df(spark, enumerate(texts)), MODEL).collect()
    assert [row.score >= 0.7 for row in scored] == [False, True]


def test_training_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    duplicated_text = generate_text(1, 150) + " marmalade grumpkin"
    rows = [
        (n, f"{generate_text(n, 60)} {('grumpkin', 'snarf')[n % 2]}") for n in range(30)
    ]
    rows += [
        (30 + n, replace_random_words(duplicated_text, n, n % 2)) for n in range(40)
    ]
    rows += [
        (100 + n, generate_text(100 + n, 60) + " scarf" * (n % 9 == 0))
        for n in range(300)
    ]
    labels = [(n, int(n < 100)) for n, _ in rows] + [
        (None, 1),
        (1_000, None),
        (1_001, 0),
        (0, 1),
        (5_000, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, *edge_case_rows()]), "label"
    )
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, label int")
    )
    strengths = model.strengths(
        pa.array(["grumpkin", "snarf", "grumbkin", "scarf", "marmalade"])
    ).to_pylist()
    assert min(strengths[:3]) > 0.7 and strengths[3:] == [0, 0]


def test_training_and_scoring_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    model = train_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "dolt")]), model).first().score
        == 0
    )
    assert score_toxicity(empty_df, MODEL).collect() == []
