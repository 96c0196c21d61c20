"""Skew-resistant detection of runs of consecutive equal values per key (gaps and islands).

A window partitioned by key would sort all of a hot key's events in one task. Instead, events are split
into small range buckets (slices) and runs are detected within each slice. For the few keys that span a
slice boundary, runs are merged using one summary row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.ordering import SLICE, with_slices
from comptoir.session import checkpoint


def value_runs(
    events: DataFrame, key: str, time: str, tiebreak: str, value: str
) -> DataFrame:
    """Return one row per run with ``key``, a 1-based ``run`` number, ``value``, ``starts`` and ``ends``.

    A run ends when the next one starts, so ``ends`` is null for a key's last run. The four input
    columns must be non-null, and (``time``, ``tiebreak``) must be unique within each key.
    """
    events = checkpoint(
        events.select(key, time, tiebreak, value).toDF(
            "key", "time", "tiebreak", "value"
        )
    )
    sliced = with_slices(events, ["key", "time", "tiebreak"])
    # A key that spans a boundary is the first key of a slice, so both broadcasts have at most two rows per slice.
    first_keys = sliced.groupBy(SLICE).agg(F.min("key").alias("key"))
    boundaries = _slice_boundaries(
        _runs_within_slices(sliced.join(F.broadcast(first_keys), "key", "left_semi"))
    )
    return (
        _runs_within_slices(sliced)
        .join(F.broadcast(boundaries), ["key", SLICE], "left")
        .fillna({"continues": False, "offset": 0})
        .filter(~F.col("continues") | (F.col("run") > 1))
        .select(
            F.col("key").alias(key),
            (F.col("run") + F.col("offset")).alias("run"),
            F.col("value").alias(value),
            "starts",
            F.coalesce("ends", "next_start").alias("ends"),
        )
    )


def _runs_within_slices(sliced: DataFrame) -> DataFrame:
    window = Window.partitionBy("key", SLICE).orderBy("time", "tiebreak")
    return (
        sliced.withColumn(
            "repeats", F.lag("value").over(window).eqNullSafe(F.col("value"))
        )
        .filter(~F.col("repeats"))
        .select(
            "key",
            SLICE,
            "value",
            F.row_number().over(window).alias("run"),
            F.col("time").alias("starts"),
            F.lead("time").over(window).alias("ends"),
        )
    )


def _slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the metadata needed to merge runs across slices, with one row per key and slice.

    ``continues`` is true if the first run began in an earlier slice, ``offset`` converts slice-local run
    numbers to per-key run numbers, and ``next_start`` is the end time of the last run.
    """
    slice_window = Window.partitionBy("key").orderBy(SLICE)
    lookahead_window = (
        Window.partitionBy("key")
        .orderBy(F.desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_runs = F.col("runs") - F.col("continues").cast("int")
    first_change = F.when(F.col("continues"), F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return (
        runs.groupBy("key", SLICE)
        .agg(
            F.count("*").alias("runs"),
            F.min_by("value", "run").alias("first_value"),
            F.max_by("value", "run").alias("last_value"),
            F.min("starts").alias("first_start"),
            F.min("ends").alias("second_start"),
        )
        .withColumn(
            "continues",
            F.lag("last_value").over(slice_window).eqNullSafe(F.col("first_value")),
        )
        .select(
            "key",
            SLICE,
            "continues",
            (F.sum(new_runs).over(slice_window) - F.col("runs")).alias("offset"),
            F.min(first_change).over(lookahead_window).alias("next_start"),
        )
    )
