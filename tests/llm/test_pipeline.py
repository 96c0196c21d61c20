"""Tests that each stage removes the injected data it targets and that clean documents reach the training sequences."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from comptoir.session import spooled
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 80 + doc_id % 200) for doc_id in range(1, 300)
}
LOW_QUALITY_DOCS = {
    400 + n: generate_text(400 + n, 80).replace(" ", "%%% ") for n in range(40)
}
PASSAGE = generate_text(500, 60)
INJECTED_DOCS = {
    0: CLEAN_DOCS[1],
    500: replace_random_words(CLEAN_DOCS[150], 0, 1),
    501: f"{generate_text(501, 90)}!{PASSAGE}",
    502: f"{generate_text(502, 90)}?{PASSAGE}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(
        spark,
        [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), *edge_case_rows()],
    )
    docs = docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    with_conflicting_columns(docs, "score", "kept", "length").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = spark.createDataFrame(
        [(doc_id, 1, None) for doc_id in CLEAN_DOCS],
        "doc_id long, quality int, toxic int",
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_cleaning_stage_removes_targeted_data(spark, corpus):
    docs, stage_outputs = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = spooled(stage(spark, docs, corpus))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(
            {row.doc_id: row for row in docs.filter("doc_id < 900").collect()}
        )

    quality_filtered, exact_deduped, near_deduped, passage_deduped = stage_outputs
    assert set(quality_filtered) == {*CLEAN_DOCS, *INJECTED_DOCS}
    assert set(quality_filtered) - set(exact_deduped) == {0}
    assert set(exact_deduped) - set(near_deduped) == {500}
    trimmed_texts = {
        501: generate_text(501, 90) + "!",
        502: generate_text(502, 90) + "?",
    }
    assert {
        doc_id: row.text for doc_id, row in passage_deduped.items()
    } == CLEAN_DOCS | trimmed_texts
    assert all(
        (row.n_chars, row.score, row.kept) == (len(row.text), "mine", "mine")
        for row in passage_deduped.values()
    )


def test_full_pipeline_packs_remaining_documents(spark, corpus):
    packed_pieces = corpus_pipeline.run(spark, corpus).filter("doc_id < 900").collect()
    assert sorted(piece.doc_id for piece in packed_pieces) == [*CLEAN_DOCS, 501, 502]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus, stage):
    assert (
        stage(
            spark, spark.read.parquet(f"{corpus}/documents.parquet").limit(0), corpus
        ).collect()
        == []
    )


def test_prepare_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, corpus):
        return docs.withColumn(
            "text", F.raise_error("stopped for the test").cast("string")
        )

    stages = dict(corpus_pipeline.STAGES)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        list((stages | {"minhash_near_dedup": failing_stage}).items()),
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.prepare(spark, corpus, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("[0-9]*")) == [
        "1_quality_classifier",
        "2_exact_dedup",
    ]

    completed_stage_stubs = {
        "quality_classifier": failing_stage,
        "exact_dedup": failing_stage,
    }
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list((stages | completed_stage_stubs).items())
    )
    counts = dict(corpus_pipeline.prepare(spark, corpus, str(tmp_path)).collect())
    sequences = spark.read.parquet(f"{tmp_path}/5_sequences")
    assert len(counts) == 5 and counts["5_sequences"] == sequences.count()
    packed_pieces = (
        sequences.select(F.inline("pieces")).filter("doc_id < 900").collect()
    )
    assert sorted(piece.doc_id for piece in packed_pieces) == [*CLEAN_DOCS, 501, 502]
