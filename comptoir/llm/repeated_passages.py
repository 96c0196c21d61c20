"""Exact substring deduplication: remove every repeated passage from a corpus using partitioned suffix arrays.

Texts are split into segments around anchors (see :mod:`comptoir.llm.anchors`). Equal windows have equal
anchors, so the suffix array can be partitioned into independent buckets, one per anchor, and a segment whose
anchor is unique never needs to be extracted. The other segments are shuffled to their buckets and sorted there.
Hashes are only used for partitioning; windows are compared on their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.anchors import (
    Segments,
    find_segments,
    merge_spans,
    find_repeated_ranges,
)
from comptoir.llm.arrays import (
    binary_array,
    iter_block_ranges,
    counts_to_offsets,
    is_duplicated,
    limit_arrow_batch_size,
    list_array,
    struct_array,
    flatten_texts,
    rebatch_by_key,
)
from comptoir.llm.corpus import text_or_empty
from comptoir.llm.tables import (
    Store,
    intermediate_tables,
    join_groups,
    make_unique_column_name,
    with_struct_fields,
)
from comptoir.session import num_shuffle_partitions, spooled

MIN_BYTES = 200
MAX_BUCKET_SEGMENTS = 50_000
# Buckets larger than the average partition are also split, unless they are too small to justify the overhead.
_MIN_SPLIT_SEGMENTS = 256
# Windows per run in each pass over oversized buckets. The second pass runs only if the first is not enough.
_SPLIT_RUN_LENGTHS = (12, 1)
_BLOCK_BYTES = 4 << 20

# Ids may be null or duplicated, so the document key includes a checksum of the text.
_DOCUMENT_KEY = ["doc_id", "checksum"]
_SPAN_SCHEMA = "doc_id long, checksum int, start int, end int"
_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Add ``removed_spans`` (maximal runs of repeated UTF-8 bytes) and ``kept_bytes`` (the remainder) to every row.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs at another position,
    including in the same text or overlapping itself. All occurrences are removed. Rows count separately regardless
    of id, so a duplicate row of at least ``min_bytes`` loses all its bytes. Spans are half-open: ``[start, end)``.
    """
    joined, spans_col = _join_entry_lists(
        docs, _find_repeated_spans(docs, min_bytes, max_bucket_segments)
    )
    return with_struct_fields(
        joined, _remove_spans(spans_col, whole_characters=False)
    ).drop(spans_col)


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the bytes found by :func:`remove_repeated_bytes` from ``text``, without adding columns.

    A partially repeated character is removed entirely. Rows whose whole text is removed are dropped, while
    rows without repeats are returned unchanged, even if their text is empty or null.
    """
    joined, spans_col = _join_entry_lists(
        docs, _find_repeated_spans(docs, min_bytes, MAX_BUCKET_SEGMENTS)
    )
    is_unchanged = F.col(spans_col).isNull()
    deduped_text = _remove_spans(spans_col, whole_characters=True)["kept_bytes"].cast(
        "string"
    )
    # The explode blocks pushdown of the filter below, which would make Spark evaluate the UDF twice per text.
    deduped = joined.withColumn(
        "text",
        F.explode(F.array(F.when(is_unchanged, F.col("text")).otherwise(deduped_text))),
    )
    return deduped.filter(is_unchanged | (F.col("text") != "")).drop(spans_col)


def _find_repeated_spans(
    docs: DataFrame, window: int, max_bucket_segments: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the repeated bytes."""
    if not 0 < window <= 1 << 20:
        raise ValueError(
            f"Passages must be between one byte and a megabyte long, not {window}"
        )
    docs = docs.select("doc_id", "text")
    limit_arrow_batch_size(docs.sparkSession)
    with intermediate_tables(docs.sparkSession) as store:
        locations = docs.select(*_key_and_content_columns()).mapInArrow(
            partial(_locate_segments, window=window),
            "doc_id long, checksum int, start int, length int, lead int, key long",
        )
        locations = store(locations)
        anchored = locations.filter(F.col("key").isNotNull())
        buckets = store(
            anchored.groupBy("key")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        total_size, max_size = (
            buckets.agg(F.sum("size"), F.max("size")).fillna(0).first()
        )
        limit = min(
            max(
                total_size // num_shuffle_partitions(docs.sparkSession),
                _MIN_SPLIT_SEGMENTS,
            ),
            max_bucket_segments,
        )

        candidates = join_groups(anchored, buckets, "key", "size").withColumn(
            "is_crowded", F.col("size") > limit
        )
        joined, locations_col = _join_entry_lists(
            docs, store(candidates.drop("size")), "inner"
        )
        segments = joined.select(
            *_key_and_content_columns(), F.col(locations_col).alias("places")
        ).mapInArrow(
            _extract_segments,
            "doc_id long, checksum int, start int, lead int, key long, is_crowded boolean, data binary",
        )
        span_dfs = [
            _segments_to_spans(locations.filter(F.col("key").isNull()), F.col("length"))
        ]
        if max_size > limit:
            segments, duplicate_span_dfs = _split_oversized_buckets(
                store(segments), window, limit, store
            )
            span_dfs += duplicate_span_dfs
        sorted_segments = (
            segments.drop("is_crowded").repartition("key").sortWithinPartitions("key")
        )
        span_dfs.append(
            sorted_segments.mapInArrow(
                partial(_search_buckets, window=window), _SPAN_SCHEMA
            )
        )
        return spooled(reduce(DataFrame.union, span_dfs))


def _key_and_content_columns() -> list[Column]:
    content = text_or_empty().cast("binary")
    return [
        F.col("doc_id").cast("long"),
        F.hash(content).alias("checksum"),
        content.alias("content"),
    ]


def _segments_to_spans(segments: DataFrame, length: Column) -> DataFrame:
    return segments.select(
        *_DOCUMENT_KEY, "start", (F.col("start") + length).alias("end")
    )


def _join_entry_lists(
    docs: DataFrame, entries: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join each document to an array of its distinct ``entries``; return the result and the array column's name."""
    fields = [name for name in entries.columns if name not in _DOCUMENT_KEY]
    id_col, checksum_col, entries_col = (
        make_unique_column_name(docs, name)
        for name in ("listed_id", "listed_checksum", "entries")
    )
    entry_lists = (
        entries.groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct(*fields)))
        .toDF(id_col, checksum_col, entries_col)
    )
    doc_id, doc_checksum, _ = _key_and_content_columns()
    join_condition = doc_id.eqNullSafe(F.col(id_col)) & (
        doc_checksum == F.col(checksum_col)
    )
    # Use a shuffle hash join to stream the texts instead of sorting them.
    return (
        docs.join(entry_lists.hint("shuffle_hash"), join_condition, how).drop(
            id_col, checksum_col
        ),
        entries_col,
    )


def _rows(
    source: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch of the document keys at ``rows`` of ``source`` plus ``columns``; NumPy ones become int32 offsets."""
    arrays = {
        name: pa.array(c, pa.int32()) if isinstance(c, np.ndarray) else c
        for name, c in columns.items()
    }
    return pa.record_batch(
        {name: source[name].take(rows) for name in _DOCUMENT_KEY} | arrays
    )


def _locate_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the location and key of each distinct segment per block, plus null-key spans covering all duplicates."""
    for batch in batches:
        for block_start, block_end in iter_block_ranges(
            pc.binary_length(batch["content"]).to_numpy(), _BLOCK_BYTES
        ):
            block = batch[block_start:block_end]
            data, offsets = flatten_texts(block["content"])
            segments = find_segments(data, offsets, window)
            has_duplicate, is_first = _mark_duplicate_segments(data.tobytes(), segments)

            start, end, anchor, key = (values[is_first] for values in segments)
            doc_idx = np.searchsorted(offsets, start, "right") - 1
            key = pa.array(key)
            yield _rows(
                block,
                doc_idx,
                start=start - offsets[doc_idx],
                length=end - start,
                lead=anchor - start,
                key=key,
            )

            start, end = merge_spans(
                segments.start[has_duplicate], segments.end[has_duplicate], offsets
            )
            doc_idx = np.searchsorted(offsets, start, "right") - 1
            null_keys = pa.nulls(len(start), pa.int64())
            yield _rows(
                block,
                doc_idx,
                start=start - offsets[doc_idx],
                length=end - start,
                lead=0 * start,
                key=null_keys,
            )


def _mark_duplicate_segments(
    data: bytes, segments: Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the segments that have a byte-identical duplicate and of those that are first occurrences."""
    indices = np.arange(len(segments.key))
    candidates = indices[is_duplicated(segments.key)]
    first_indices = indices.copy()
    seen = {}
    locations = zip(candidates, segments.start[candidates], segments.end[candidates])
    first_matches = (
        seen.setdefault(data[start:end], idx) for idx, start, end in locations
    )
    first_indices[candidates] = np.fromiter(first_matches, np.int64, len(candidates))
    return np.bincount(first_indices)[first_indices] > 1, first_indices == indices


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the listed segments from their texts."""
    for batch in batches:
        for block_start, block_end in iter_block_ranges(
            pc.binary_length(batch["content"]).to_numpy(), _BLOCK_BYTES
        ):
            block = batch[block_start:block_end]
            data, offsets = flatten_texts(block["content"])
            locations, doc_idx = (
                block["places"].flatten(),
                pc.list_parent_indices(block["places"]).to_numpy(),
            )
            starts, content = (
                offsets[doc_idx] + locations.field("start").to_numpy(),
                data.tobytes(),
            )
            ends = starts + locations.field("length").to_numpy()
            slices = pa.array(
                [
                    content[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
                pa.binary(),
            )
            passthrough = {
                name: locations.field(name)
                for name in ("start", "lead", "key", "is_crowded")
            }
            yield _rows(block, doc_idx, **passthrough, data=slices)


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "key"):
        segment_idx, start, end = find_repeated_ranges(
            *flatten_texts(batch["data"]), batch["lead"].to_numpy(), window
        )
        offset = batch["start"].to_numpy()[segment_idx]
        yield _rows(batch, segment_idx, start=offset + start, end=offset + end)


def _split_oversized_buckets(
    segments: DataFrame, window: int, limit: int, store: Store
) -> tuple[DataFrame, list[DataFrame]]:
    """Split buckets larger than ``limit``; return the rebucketed segments and the spans of any duplicates found.

    Buckets become skewed when a common phrase occurs in many different contexts. Shorter runs of windows share
    more bytes, giving keys that separate those contexts. Runs that lie entirely within the phrase are duplicates,
    so only one of them is passed on.
    """
    columns = segments.columns
    within_limit_dfs = []
    span_dfs = []
    for run_length in _SPLIT_RUN_LENGTHS:
        within_limit_dfs.append(segments.filter(~F.col("is_crowded")))
        subsegments = _split_segments(
            segments.filter("is_crowded"), window, min(run_length, window)
        )
        id_cols = {
            "digest": F.unhex(F.sha2("data", 256)),
            "serial": F.monotonically_increasing_id(),
        }
        subsegments = store(subsegments.withColumns(id_cols))
        variants = store(
            subsegments.groupBy("key", "digest").agg(
                F.count("*").alias("copies"), F.min("serial").alias("first")
            )
        )
        buckets = store(
            variants.groupBy("key")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        variants = join_groups(variants, buckets, "key", "size", "left").drop("key")
        candidates = store(
            variants.filter((F.col("copies") > 1) | F.col("size").isNotNull())
        )
        subsegments = store(
            join_groups(subsegments, candidates, "digest", "copies").drop("digest")
        )

        span_dfs.append(
            _segments_to_spans(
                subsegments.filter(F.col("copies") > 1), F.length("data")
            )
        )
        representatives = subsegments.filter(
            (F.col("serial") == F.col("first")) & F.col("size").isNotNull()
        )
        segments = representatives.withColumn(
            "is_crowded", F.col("size") > limit
        ).select(columns)
        if not buckets.filter(F.col("size") > limit).count():
            break
    return reduce(DataFrame.union, within_limit_dfs, segments), span_dfs


def _split_segments(segments: DataFrame, window: int, run_length: int) -> DataFrame:
    """Split segments by grouping their windows into bins of ``run_length`` by distance from window start to anchor.

    The new key is a hash of the bin and the bytes that all of its windows have in common.
    """
    lead, bin_start = F.col("lead"), F.col("cell")
    last_window_lead = lead - (F.length("data") - window)
    binned = segments.withColumn(
        "cell",
        F.explode(
            F.sequence(
                last_window_lead - last_window_lead % run_length,
                lead,
                F.lit(run_length),
            )
        ),
    )
    max_lead = F.least(lead, bin_start + run_length - 1)
    min_lead = F.greatest(last_window_lead, bin_start)
    return binned.select(
        *_DOCUMENT_KEY,
        (F.col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        F.xxhash64(
            bin_start,
            F.substring("data", lead - bin_start + 1, F.lit(window - run_length + 1)),
        ).alias("key"),
        F.substring("data", lead - max_lead + 1, max_lead - min_lead + window).alias(
            "data"
        ),
    )


def _remove_spans(spans_col: str, *, whole_characters: bool) -> Column:
    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for start, end in iter_block_ranges(
                pc.binary_length(texts).to_numpy(), _BLOCK_BYTES
            ):
                yield _remove_spans_from_block(
                    texts[start:end], span_lists[start:end], whole_characters
                )

    udf = F.arrow_udf(
        remove_from_batches, f"removed_spans {_SPAN_ARRAY_TYPE}, kept_bytes binary"
    )
    return udf(text_or_empty().cast("binary"), spans_col)


def _remove_spans_from_block(
    texts: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    data, offsets = flatten_texts(texts)
    spans = span_lists.flatten()
    doc_idx = pc.list_parent_indices(span_lists).to_numpy()
    starts, ends = (
        offsets[doc_idx] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    if whole_characters:
        is_continuation_byte = np.append((data & 0xC0) == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    starts, ends = merge_spans(starts, ends, offsets)

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    merged_spans = struct_array(
        start=(starts - doc_starts).astype(np.int32),
        end=(ends - doc_starts).astype(np.int32),
    )
    kept_bytes = binary_array(
        data[keep_mask], offsets - counts_to_offsets(ends - starts)[span_offsets]
    )
    return struct_array(
        removed_spans=list_array(merged_spans, span_offsets), kept_bytes=kept_bytes
    )
