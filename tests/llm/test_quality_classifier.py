"""Tests that the classifier learns to reject low-quality text without negative labels and estimates the class prior."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from comptoir.llm.quality_classifier import (
    estimate_prior,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split() for _ in range(3)),
)


def make_mixed_quality_rows(doc_ids, junk_every):
    return [
        (
            n,
            (
                TEXT_CORRUPTIONS[n % 3](generate_text(n, 60))
                if n % junk_every == 0
                else generate_text(n, 30 + n % 150)
            ),
        )
        for n in doc_ids
    ]


@pytest.mark.parametrize("junk_every", [2, 10])
def test_rejects_unseen_low_quality_documents_without_negative_labels(
    spark, junk_every
):
    docs = make_documents_df(spark, make_mixed_quality_rows(range(1_500), junk_every))
    model = train_quality_model(
        docs, docs.filter((F.col("doc_id") % junk_every > 0) & (F.col("doc_id") < 700))
    )
    assert model.prior == pytest.approx(1 - 1 / junk_every, abs=0.05)
    scored_rows = score_quality(
        make_documents_df(
            spark, make_mixed_quality_rows(range(2_000, 2_300), junk_every)
        ),
        model,
    ).collect()
    assert (
        np.mean(
            [(row.score >= 0.5) == (row.doc_id % junk_every > 0) for row in scored_rows]
        )
        >= 0.98
    )


def test_accepts_clean_corpus(spark):
    docs = make_documents_df(
        spark, make_mixed_quality_rows(range(1, 800), junk_every=1_000)
    )
    model = train_quality_model(docs, docs.filter("doc_id < 300"), max_examples=250)
    assert (
        np.mean([row.score >= 0.5 for row in score_quality(docs, model).collect()])
        >= 0.99
    )


def test_edge_case_scores_depend_only_on_text(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*make_mixed_quality_rows(range(200), 5), *edge_case_rows()]
        ),
        "score",
        "label",
        "features",
    )
    positives_df = make_documents_df(
        spark,
        [(None, None), (5_000, None), *[(n, None) for n in range(200) if n % 5] * 2],
    )
    scores_by_text = {}
    for row in score_quality(docs, train_quality_model(docs, positives_df)).collect():
        assert 0 <= row.score <= 1
        assert scores_by_text.setdefault(row.text or "", row.score) == pytest.approx(
            row.score
        )


def test_scores_are_neutral_without_positive_examples(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, None)])
    empty_df = make_documents_df(spark, [])
    assert [
        row.score
        for row in score_quality(docs, train_quality_model(docs, empty_df)).collect()
    ] == [0.5, 0.5]
    assert score_quality(empty_df, train_quality_model(empty_df, docs)).collect() == []


def test_estimates_prior_from_positive_only_score_bins():
    positive_counts = np.array([0, 0, 400, 600])
    negative_counts = np.array([700, 300, 0, 0])
    assert estimate_prior(
        positive_counts, 7 * positive_counts + 3 * negative_counts
    ) == pytest.approx(0.7)
