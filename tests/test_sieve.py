"""Tests that the key prefilter has no false negatives, regardless of filter size."""

import pytest

from comptoir.operators.sieve import MAX_WORDS, prefilter_by_keys
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr("string(nullif(id, 0)) AS name", "id")


@pytest.mark.parametrize("max_words, most_passed", [(MAX_WORDS, 2_000), (1, 20_000)])
def test_keeps_each_matching_row_once_with_bounded_false_positives(
    rows, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr("comptoir.operators.sieve.MAX_WORDS", max_words)
    matching_df = rows.filter("id % 20 = 0")
    [filtered_df] = prefilter_by_keys(matching_df.select("name"), rows)
    assert_same_rows(filtered_df.filter("id % 20 = 0"), matching_df)
    assert filtered_df.count() <= most_passed


def test_empty_key_set_returns_no_rows(rows):
    assert prefilter_by_keys(rows.select("name").limit(0), rows)[0].isEmpty()
