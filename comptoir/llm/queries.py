"""Jobs that run each corpus operator on the full tables in a folder, returning one summary row per document or piece."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import byte_pairs, quality_rules, warc
from comptoir.llm.corpus import (
    is_held_out,
    read_table,
    text_or_empty,
    read_training_labels,
)
from comptoir.llm.exact_duplicates import mark_exact_duplicates
from comptoir.llm.licenses import scan_licenses
from comptoir.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from comptoir.llm.packing import assemble_sequences, pack
from comptoir.llm.pieces import tokenize_into_pieces
from comptoir.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from comptoir.llm.repeated_passages import remove_repeated_bytes
from comptoir.llm.toxicity import score_toxicity, train_toxicity_model
from comptoir.session import spooled, temporary_folder

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 4096
EOD_TOKEN_ID = 1
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels that are not held out."""
    docs = _read_documents(spark, folder)
    model = train_toxicity_model(docs, read_training_labels(spark, folder, "toxic"))
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "n_hits", "n_quoted"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.read(
        _resolve_tokenizer_path(tokenizer_folder, "byte_bpe_50k.tiktoken")
    )
    return byte_pairs.encode_and_decode(
        _read_documents(spark, folder), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base measures, whether it is too short or repetitive, and whether it passes all rules."""
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > quality_rules.MAX_REPEATED_PERCENT * F.col("n_words")
    base_failed = (F.col("n_words") < quality_rules.MIN_WORDS) | too_repetitive
    evaluated = quality_rules.apply_rules(
        _read_documents(spark, folder), report=BASE_MEASURES
    )
    return evaluated.select(
        "doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(shingle_words=2)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the positive labels that are not held out."""
    docs = _read_documents(spark, folder)
    return _select_predictions(
        score_quality(docs, quality_model(docs, folder)), QUALITY_THRESHOLD
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, which member is kept, and a digest of its text."""
    docs = _read_documents(spark, folder).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    marked = mark_exact_duplicates(docs, carry=["doc_id", "text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_byte_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated byte and span counts, with a digest of the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(_read_documents(spark, folder), tokenizer_folder)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return scan_licenses(_read_documents(spark, folder))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata, payload size and digest."""
    with temporary_folder(spark, "archives") as archive_folder:
        warc.write_archives(read_table(spark, folder, "pages"), archive_folder)
        records = spooled(
            warc.read_archives(spark, archive_folder).select(
                "record_id",
                "record_type",
                "refers_to_id",
                F.col("warc_fields")[warc.PAGE_ID_FIELD.lower()]
                .cast("long")
                .alias("page_id"),
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
                "problem",
            )
        )
    payload_cols = ["payload_bytes", "payload_digest"]
    resolved = F.when(F.col("record_type") == "revisit", F.col("original")).otherwise(
        F.struct("page_id", *payload_cols)
    )
    return warc.resolve_revisits(records, ["page_id", *payload_cols]).select(
        "page_id",
        *(resolved[name].alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "problem",
    )


def quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality classifier for ``docs`` on the positive labels in ``folder``, excluding held-out ones."""
    return train_quality_model(
        docs,
        read_training_labels(docs.sparkSession, folder, "quality").filter(
            F.col("label") == 1
        ),
    )


def sequence_layout(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each piece's token ids with a checksum to avoid shuffling them."""
    pieces = _tokenize_documents(docs, tokenizer_folder)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def training_sequences(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenise and pack ``docs`` as :func:`sequence_layout` does, and return each sequence with its token ids."""
    return assemble_sequences(
        pack(_tokenize_documents(docs, tokenizer_folder), SEQUENCE_TOKENS)
    )


def get_reference_sql(job_name: str) -> str:
    """Return the DuckDB reference query for a job. Only jobs that can be expressed in SQL have one."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _tokenize_documents(docs: DataFrame, tokenizer_folder: str | None) -> DataFrame:
    tokenizer_file = _resolve_tokenizer_path(tokenizer_folder, "word_bpe_49k.json")
    return tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, EOD_TOKEN_ID, ignores_spacing=True
    )


def _resolve_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
