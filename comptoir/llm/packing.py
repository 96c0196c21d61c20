"""Bin-pack document pieces into training sequences, aiming to minimize the sequence count without splitting pieces.

Pieces of equal length are interchangeable, so the packing plan is computed from the length histogram. It gives
the number of slots of each length per sequence, and Spark assigns the n-th piece of a length to its n-th slot.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.quoting import quoted
from comptoir.llm.configurations import Configuration, plan_packing
from comptoir.session import num_shuffle_partitions, spooled

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SALT_BUCKETS_PER_TASK = 4


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps between pieces.

    ``length`` must be between 1 and ``capacity``. Packing uses only that column, so ties and duplicate rows are
    treated as separate pieces. The histogram and plan sizes are bounded by ``capacity``, regardless of row count.
    """
    spark = pieces.sparkSession
    row = F.struct(
        *(
            quoted(name)
            for name in pieces.columns
            if name.lower() not in _PLACEMENT_COLUMNS
        )
    )
    # Materialize the generated row ids so that ranking is deterministic across task retries.
    materialized = spooled(
        pieces.select(
            "length", F.monotonically_increasing_id().alias("serial"), row.alias("row")
        )
    )
    histogram = _compute_length_histogram(materialized, capacity)
    slots = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_packing(histogram)))
    )

    slot_index = F.col("rank") - F.col("first_rank")
    packed = (
        _rank_within_length(materialized, histogram)
        .join(slots, "length")
        .filter(slot_index.between(0, F.col("slots") - 1))
    )
    return packed.select(
        "row.*",
        (F.col("first_sequence") + F.call_function("div", slot_index, "copies")).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot_index % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``token_ids`` of packed, tokenized pieces into one row per ``sequence_id``.

    ``pieces`` holds their remaining columns in the same order, giving the trainer the attention mask boundaries.
    No padding is added, and empty input produces no sequences. A group's token count never exceeds the capacity.
    """
    piece_cols = (
        quoted(name) for name in packed.columns if name.lower() != "sequence_id"
    )
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct(*piece_cols)),
        lambda a, b: (a["offset"] - b["offset"]).cast("int"),
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Frequent lengths are salted so they can be ranked in parallel."""
    spark = pieces.sparkSession
    rows_per_salt = max(
        histogram.sum() // (_SALT_BUCKETS_PER_TASK * num_shuffle_partitions(spark)), 1
    )
    salt_counts = spark.createDataFrame(
        pa.table(
            {
                "length": np.arange(len(histogram)),
                "lanes": -(-histogram // rows_per_salt),
            }
        )
    )
    salted = pieces.join(F.broadcast(salt_counts), "length").withColumn(
        "lane", F.pmod(F.xxhash64("serial"), F.col("lanes"))
    )

    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_rows.alias("lane_start"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("serial")) - 1
    )
    return salted.join(F.broadcast(salt_offsets), ["length", "lane"]).withColumn(
        "rank", F.col("lane_start") + local_rank
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table mapping rank ranges to sequences and offsets, with one row per configuration and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    num_sequences * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_sequences * copies
            offset += length * copies
        sequence_id += num_sequences
    columns = [
        "length",
        "first_rank",
        "slots",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(columns)).T), names=columns
    )
