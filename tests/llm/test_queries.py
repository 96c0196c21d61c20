"""Validate the jobs on the sample corpus against reference SQL, pure Python implementations and held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from comptoir.llm import queries
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_quality_rules import plain_counts
from tests.llm.test_repeated_passages import brute_force_repeated_passages


def column_by_id(data_dir, table, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(small):
    return column_by_id(small, "documents", "text")


@pytest.mark.parametrize(
    "job", [queries.exact_duplicate_groups, queries.archive_round_trip]
)
def test_job_matches_reference_sql(spark, small, job):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.get_reference_sql(job.__name__))
    result_df = job(spark, small)
    assert result_df.columns == expected.columns
    assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())


def test_near_duplicates_match_brute_force(spark, small, texts):
    actual = queries.near_duplicate_components(spark, small).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(texts.items(), 2)


def test_repeated_byte_counts_match_brute_force(spark, small, texts):
    expected = {
        (
            doc_id,
            (size := len(texts[doc_id].encode())),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_repeated_passages(
            texts.items(), 200
        )
    }
    assert (
        set(map(tuple, queries.repeated_byte_counts(spark, small).collect()))
        == expected
    )


def test_tokens_decode_to_original_text(spark, small, texts):
    digests = {
        row.doc_id: row.decoded_sha256
        for row in queries.token_round_trip(spark, small).collect()
    }
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_quality_rules_match_reference_counts_and_labels(spark, small, texts):
    rows = queries.rule_verdicts(spark, small).collect()
    labels = column_by_id(small, "labels", "quality")
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: plain_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_packing_uses_minimum_number_of_sequences(spark, small, texts):
    chunks = queries.packed_sequences(spark, small).collect()
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    assert len({chunk.sequence_id for chunk in chunks}) == -(
        -sum(chunk.length for chunk in chunks) // 4096
    )


def test_license_notices_match_substring_search(spark, small, texts):
    notices = {
        "MIT": "Released under the MIT License",
        "All-Rights-Reserved": "All rights reserved",
    }
    actual = {
        row[:2]
        for row in queries.license_notices(spark, small).collect()
        if row.license in notices
    }
    assert actual == {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, notice in notices.items()
        if notice in text
    }


@pytest.mark.parametrize(
    "job, label, rare, least",
    [
        (queries.toxicity_scores, "toxic", 1, 0.9),
        (queries.quality_scores, "quality", 0, 0.97),
    ],
)
def test_held_out_recall_and_precision_meet_threshold(
    spark, large, job, label, rare, least
):
    rows = job(spark, large).collect()
    labels = column_by_id(large, "labels", label)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    tp = confusion_matrix[rare, rare]
    fn = confusion_matrix[rare, 1 - rare]
    fp = confusion_matrix[1 - rare, rare]
    assert tp / (tp + fn) >= least and tp / (tp + fp) >= least
