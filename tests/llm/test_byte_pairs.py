"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from comptoir.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
    apply_merges,
)
from comptoir.llm.words import CachedWordFunction
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return Vocabulary.read(rank_file)


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows()), "token_ids", "decoded"
    )
    rows = decode(encode(docs, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.text) for row in rows] == edge_case_rows()
    assert encode_and_decode(docs, vocabulary).collect() == rows
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert row["a.b c"] == "mine"


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text("ab", min_size=1),
            st.text("=-.!", min_size=1),
            st.text("ethéan日", min_size=1),
        )
    )
)
def test_overlapping_pairs_merge_left_to_right(vocabulary, library, words):
    token_ids = apply_merges(pa.array(words, pa.string()), vocabulary).to_pylist()
    assert token_ids == [library.encode_ordinary(word) for word in words]


def test_every_token_encodes_to_its_own_rank(vocabulary):
    token_ids = apply_merges(vocabulary.tokens, vocabulary).to_pylist()
    assert token_ids == [[rank] for rank in range(len(vocabulary.tokens))]


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    rows = [([64, 65],), ([],), (None,), ([64, None],), ([-2],), ([10**6],)]
    token_ids_df = spark.createDataFrame(rows, "token_ids array<int>")
    assert [row.decoded for row in decode(token_ids_df, vocabulary).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_cache_recomputes_word_only_after_eviction():
    computed = []
    cache = CachedWordFunction(
        lambda words: computed.extend(words.to_pylist()) or words, capacity=2
    )
    for words in (["a", "b", "a"], ["b", "c"], [], ["a", "c"]):
        assert cache(pa.array(words, pa.string())).to_pylist() == words
    assert computed == ["a", "b", "c", "a"]
