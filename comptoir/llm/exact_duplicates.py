"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length and then by a hash of their prefix. Only candidates that match on both are compared
by a SHA-256 of their full content. All other rows are never hashed, materialised or shuffled in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.quoting import quoted
from comptoir.llm.corpus import text_or_empty
from comptoir.llm.tables import BitmapFilter, intermediate_tables, join_groups
from comptoir.session import spooled

PREFIX_BYTES = 256
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] | None = None,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` columns, marking the row with the largest id per text as kept.

    Null ids rank lowest. Duplicate rows count towards the group size, and exactly one row per group is kept
    even if several share the largest id. ``carry`` lists the input columns to return (all by default);
    omitting the text column keeps it out of the join between candidates and their groups.
    """
    columns = [
        quoted(name)
        for name in (docs.columns if carry is None else carry)
        if name.lower() not in _DEDUP_COLUMNS
    ]
    content = text_or_empty(text_column).cast("binary")
    length = F.length(content)
    prefix_hash = F.xxhash64(F.substring(content, 1, prefix_bytes))

    with intermediate_tables(docs.sparkSession) as store:
        keys = store(docs.select(length.alias("length"), prefix_hash.alias("prefix")))
        length_matches = BitmapFilter(
            store(_find_duplicate_keys(keys.select("length")))
        ).passing(keys, F.col("length"))
        candidate_filter = BitmapFilter(spooled(_find_duplicate_keys(length_matches)))

    # Materialise the rows so that the generated ids used to break ties between duplicate rows stay stable.
    rank = F.struct(
        F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("serial")
    )
    candidates = spooled(
        candidate_filter.passing(docs, length, prefix_hash).select(
            F.unhex(F.sha2(content, 256)).alias("digest"),
            rank.alias("rank"),
            F.struct(*columns).alias("row"),
        )
    )
    groups = spooled(
        candidates.groupBy("digest").agg(
            F.max("rank").alias("keeper"), F.count("*").alias("size")
        )
    )
    marked_candidates = join_groups(candidates, groups, "digest", "size").select(
        "row.*", "keeper.id", "size", F.col("rank.serial") == F.col("keeper.serial")
    )
    unique_docs = candidate_filter.failing(docs, length, prefix_hash).select(
        *columns,
        F.col(id_column).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    return unique_docs.union(marked_candidates)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with exactly the input columns."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return mark_exact_duplicates(packed, carry=["row"]).filter("kept").select("row.*")


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    return keys.groupBy(*keys.columns).count().filter(F.col("count") > 1).drop("count")
