"""Five-stage pipeline that filters and deduplicates raw documents, then computes their training sequence layout.

Each stage takes the SparkSession, the previous stage's documents and the corpus directory. All stages but the last
preserve arbitrary input columns. Empty input produces empty output, and null text is treated as an empty string.

``spark-submit corpus_pipeline.py CORPUS OUTPUT`` writes each stage's documents and the final token sequences.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.corpus import read_table
from comptoir.llm.exact_duplicates import drop_exact_duplicates
from comptoir.llm.near_duplicates import drop_near_duplicates
from comptoir.llm.quality_classifier import score_quality
from comptoir.llm.queries import (
    QUALITY_THRESHOLD,
    quality_model,
    sequence_layout,
    training_sequences,
)
from comptoir.llm.repeated_passages import drop_repeated_passages
from comptoir.llm.tables import make_unique_column_name
from comptoir.operators.summaries import row_counts
from comptoir.session import build_session, spooled
from comptoir.storage.paths import StoragePath


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Without positive training labels, all documents are kept."""
    score_col = make_unique_column_name(docs, "score")
    return (
        score_quality(docs, quality_model(docs, sf_dir), score_col)
        .filter(F.col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID and breaking ties arbitrarily."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles.

    Rows with a null ID or no words are never matched and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte passages, drop documents this leaves empty, and recompute ``n_chars`` if present."""
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the tokenized pieces of every row, including duplicate rows, to training sequences."""
    return sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = spooled(stage(spark, df, sf_dir))
    return df


def prepare(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Write each cleaning stage's result and the token sequences to ``output``, and return their row counts.

    Each stage writes to a staging directory that is renamed on success. Existing stage outputs are reused as is,
    so an interrupted run resumes after its last completed stage, and each corpus needs its own ``output``.
    """
    stages = [
        *STAGES[:-1],
        ("sequences", lambda _spark, docs, _corpus: training_sequences(docs)),
    ]
    output_root = StoragePath(spark, output)
    df = read_table(spark, corpus, "documents")
    results = {}
    for stage_number, (name, stage) in enumerate(stages, 1):
        target_dir = output_root / f"{stage_number}_{name}"
        if not target_dir.exists():
            staging_dir = output_root.new_folder("_draft")
            try:
                stage(spark, df, corpus).write.parquet(str(staging_dir))
                staging_dir.move_to(target_dir)
            finally:
                staging_dir.discard()
        df = results[target_dir.name] = spark.read.parquet(str(target_dir))
    return row_counts(results, "step").orderBy("step")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the result of each step; name it again to resume a stopped run",
    )
    options = parser.parse_args()
    prepare(build_session(), options.corpus, options.output).show(truncate=False)
