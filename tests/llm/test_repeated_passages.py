"""Test that partitioned suffix arrays remove exactly the same bytes as a brute-force sliding-window count."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comptoir.llm.anchors import find_segments, find_repeated_ranges
from comptoir.llm.arrays import flatten_texts
from comptoir.llm.repeated_passages import remove_repeated_bytes, drop_repeated_passages
from comptoir.llm.suffix_sorting import SHALLOW_BYTES, sort_suffixes
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def repeated_byte_masks(encoded_texts, window):
    counts = Counter(
        data[start : start + window]
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    for data in encoded_texts:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                mask[start : start + window] = b"\1" * window
        yield mask


def brute_force_repeated_passages(rows, window):
    encoded_texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), data, mask in zip(
        rows, encoded_texts, repeated_byte_masks(encoded_texts, window)
    ):
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def corpus():
    passage = generate_text(1, 70)
    phrase = generate_text(2, 22)
    letters = "".join(random.Random(3).choices("abcdefgh", k=399))
    texts = [
        *(
            f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 30)}"
            for n in range(30)
        ),
        *(
            f"{generate_text(100 + n % 7, 9)} {phrase} {generate_text(200 + n % 11, 9)}"
            for n in range(40)
        ),
        *(replace_random_words(generate_text(4, 300), n, n % 5) for n in range(12)),
        *(
            f"{delimiter}{part}{delimiter}"
            for part in (letters[:199], letters[199:])
            for delimiter in "XY"
        ),
        generate_text(5, 50) + "|" + generate_text(5, 50),
        "ab" * 100 + "a",
        "cd" * 101,
        generate_text(6, 60)[:150],
        generate_text(6, 60)[150:],
        generate_text(6, 60)[:300],
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (None, passage),
        (7, generate_text(7, 40) + passage),
    ]


@pytest.mark.parametrize("window, bucket", [(200, 50_000), (200, 2), (13, 3)])
def test_removed_bytes_match_brute_force(spark, window, bucket):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, corpus(), 5),
        "entries",
        "checksum",
        "start",
        "kept_bytes",
    )
    rows = remove_repeated_bytes(docs_df, window, max_bucket_segments=bucket).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )
    assert actual == Counter(brute_force_repeated_passages(corpus(), window))
    assert {row.entries for row in rows} == {"mine"}


def test_deduplication_preserves_valid_utf8_and_drops_only_emptied_rows(spark):
    passage = generate_text(1, 70)
    rows = [
        (1, f"a©{passage}é1"),
        (2, f"bé{passage}è2"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "short"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept_bytes", "entries"
    )
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        1: "a1",
        2: "b2",
        4: None,
        5: "",
        None: "short",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("\0a", max_size=60).map(str.encode), min_size=1, max_size=6),
    st.integers(1, 14),
)
def test_anchored_suffix_ranges_match_brute_force(encoded_texts, window):
    data, offsets = flatten_texts(pa.array(encoded_texts))
    segments = find_segments(data, offsets, window)
    mask = np.zeros(len(data), np.uint8)
    if len(segments.start):
        segment_bytes = pa.array(
            [
                data[start:end].tobytes()
                for start, end in zip(segments.start, segments.end)
            ]
        )
        for index, start, end in zip(
            *find_repeated_ranges(
                *flatten_texts(segment_bytes), segments.anchor - segments.start, window
            )
        ):
            mask[segments.start[index] + start : segments.start[index] + end] = 1
    assert mask.tobytes() == b"".join(repeated_byte_masks(encoded_texts, window))


@pytest.mark.parametrize("depth", [1, SHALLOW_BYTES, 3 * SHALLOW_BYTES])
def test_sorts_suffixes_within_and_beyond_shallow_depth(depth):
    text = np.random.default_rng(0).choice(
        np.array([0, 7, 255], np.uint8), 1_500, p=[0.01, 0.98, 0.01]
    )
    suffixes = np.lib.stride_tricks.sliding_window_view(text, depth).copy()
    order, lcp_lengths = sort_suffixes(suffixes)
    sorted_suffixes = [row.tobytes() for row in suffixes[order]]
    assert sorted_suffixes == sorted(row.tobytes() for row in suffixes)
    assert lcp_lengths.tolist() == [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
