"""Helpers for reading corpus tables and splitting their labels into training and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.tables import Store


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from ``<corpus_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set, which must not be trained on. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(
    spark: SparkSession, corpus_dir: str, column: str
) -> DataFrame:
    """Read ``doc_id`` and ``column`` (aliased to ``label``) from the labels table, excluding held-out documents."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def sample_labels(labels: DataFrame, max_rows: int, store: Store) -> DataFrame:
    """Sample the labels of at most ``max_rows`` documents by id hash and return them with a broadcast hint.

    Rows with a missing id or label are dropped. If a document has several labels, the maximum is used.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return F.broadcast(
        store(sample_by_hash(doc_labels, F.xxhash64("doc_id"), max_rows))
    )


def sample_by_hash(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows with the lowest 64-bit hashes, which must be distinct.

    Hashes are uniformly distributed, so a filter drops nearly all other rows before each task has to rank them.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    return (
        df.filter(row_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(row_hash)
        .limit(max_rows)
    )
