"""Data quality checks on streaming data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.summaries import add_increments, empty_table
from comptoir.quality.checks import Check
from comptoir.quality.quarantine import split_by_checks
from comptoir.quality.report import quality_report
from comptoir.quality.suite import DEFAULT_SUITE
from comptoir.session import run_concurrently
from comptoir.storage.incremental import AppendTable, SummaryTable
from comptoir.storage.warehouse import Warehouse, schema_to_ddl
from comptoir.streaming.runner import MicroBatch, run_stream


def stream_checks(
    model: str,
    df: DataFrame,
    warehouse: Warehouse,
    checks: Iterable[Check] = DEFAULT_SUITE,
    every: str | None = None,
) -> DataFrame:
    """Validate a stream of a model's rows and route them to ``live_<model>_clean`` or ``live_<model>_quarantine``.

    Returns ``live_<model>_report``, the running failure count of each of the model's checks. Only
    row counts are additive across batches, so checks that count distinct values raise ``ValueError``.
    """
    checks = [check for check in dict.fromkeys(checks) if check.model == model]
    unsupported = [check.label for check in checks if check.counts_values]
    if unsupported:
        raise ValueError(
            f"{', '.join(unsupported)} on {model} count distinct values and cannot run on a stream"
        )

    def count_failures(invalid_df: DataFrame, row_count: int) -> DataFrame:
        rows_seen = F.lit(row_count).cast("bigint").alias("rows_seen")
        return quality_report({model: invalid_df}, checks).select(
            "check_name", "target", rows_seen, "failures"
        )

    name = f"live_{model}"
    columns = schema_to_ddl(df.schema)
    clean = AppendTable(warehouse, f"{name}_clean", columns)
    quarantine = AppendTable(
        warehouse, f"{name}_quarantine", f"{columns}, reasons string"
    )
    report = SummaryTable(
        warehouse,
        f"{name}_report",
        _with_error_flag(count_failures(empty_table(warehouse.spark, columns), 0)),
    )

    def validate_batch(batch: MicroBatch) -> None:
        valid_df, invalid_df = split_by_checks(batch.rows, checks)
        clean_df, quarantined_df = run_concurrently(
            warehouse.spark,
            lambda: clean.append(valid_df, batch.number),
            lambda: quarantine.append(invalid_df, batch.number),
        )
        increments = count_failures(
            quarantined_df, clean_df.unionByName(quarantined_df.drop("reasons")).count()
        )
        report.update(
            lambda totals: _with_error_flag(
                add_increments(totals, increments, "check_name", "target")
            ),
            batch.number,
        )

    run_stream(name, df, warehouse, validate_batch, every)
    return report.read()


def _with_error_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("should_error", F.col("failures") > 0)
