"""Tests that exact deduplication by progressive refinement matches grouping by full text."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from comptoir.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(1, 300)
ROWS = [
    *edge_case_rows(),
    *[(doc_id, LONG_TEXT + "a") for doc_id in range(200)],
    (200, LONG_TEXT + "b"),
    (201, "b" + LONG_TEXT),
    (202, LONG_TEXT.upper() + "a"),
    (None, LONG_TEXT + "a"),
    (203, "same id"),
    (203, "other text"),
    *[(None, "only without ids")] * 2,
]


def test_duplicate_groups_match_full_text_comparison(spark):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    marked_rows = mark_exact_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, ROWS), "kept", "digest", "size", "rank"
        )
    ).collect()

    assert Counter((row.doc_id, row.text) for row in marked_rows) == Counter(ROWS)
    assert Counter(row.text or "" for row in marked_rows if row.kept) == Counter(
        set(ids_by_text)
    )
    for row in marked_rows:
        group = ids_by_text[row.text or ""]
        assert (row.group_size, row.keep_id) == (
            len(group),
            max((i for i in group if i is not None), default=None),
        )
        assert row.doc_id == row.keep_id or not row.kept
        assert row.digest == row["a.b c"] == "mine"


def test_deduplication_preserves_input_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS), "kept", "keep_id")
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [row.kept for row in deduped_df.collect()] == ["mine"] * len(
        {text or "" for _, text in ROWS}
    )


def test_distinct_prefixes_need_no_sha2_or_python_udfs(spark):
    docs = spark.range(50).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    marked_df = mark_exact_duplicates(docs)
    plan = marked_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("sha2", "Python", "Arrow"))
    assert all(row.kept for row in marked_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []
