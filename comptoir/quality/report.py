"""Runs a suite of checks while minimizing the number of scans over the models."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.quoting import collection_literal
from comptoir.operators.summaries import union_all
from comptoir.quality.checks import Check, count_rows
from comptoir.quality.suite import DEFAULT_SUITE

logger = logging.getLogger(__name__)


def quality_report(
    models: Mapping[str, DataFrame],
    checks: Iterable[Check] = DEFAULT_SUITE,
    resolve_source: Callable[[Check], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its ``failures`` count, including checks that pass.

    ``resolve_source`` optionally maps a check to the DataFrame to run it on, which must yield the same
    failure count as its model. Checks that run on the same DataFrame share scans.

    A check that is invalid for its model does not block the others: it is logged and reported as an
    error with null ``failures``.
    """
    invalid, checks_by_source = [], defaultdict(list)
    for check in dict.fromkeys(checks):
        error = _validate_check(check, models)
        if error:
            logger.warning(
                "Check %s on %s cannot run: %s", check.label, check.model, error
            )
            invalid.append(check)
        else:
            checks_by_source[
                resolve_source(check) if resolve_source else models[check.model]
            ].append(check)

    single_row_df = next(iter(models.values())).sparkSession.sql("SELECT 1")
    results = [
        _explode_check_results(
            single_row_df,
            invalid,
            F.array_repeat(F.lit(None).cast("bigint"), len(invalid)),
        )
    ]
    for df, source_checks in checks_by_source.items():
        results.extend(_build_check_queries(df, source_checks))
    failed = F.coalesce(F.col("failures") > 0, F.lit(True))
    return union_all(results).withColumns(
        {"should_warn": failed, "should_error": failed}
    )


def _validate_check(check: Check, models: Mapping[str, DataFrame]) -> str | None:
    if check.model not in models:
        return "there is no such model"
    if check.target not in models[check.model].columns:
        return "there is no such column"
    if check.rule is not None:
        try:
            models[check.model].filter(check.fails())
        except AnalysisException as error:
            return error.getMessage()
    return None


def _build_check_queries(df: DataFrame, checks: Sequence[Check]) -> list[DataFrame]:
    """Build one grouped query per value-level check. Row-level checks share the first query's scan."""
    row_checks = [check for check in checks if not check.counts_values]
    value_checks = [check for check in checks if check.counts_values]
    if not value_checks:
        return [
            _explode_check_results(
                df,
                row_checks,
                F.array(*(count_rows(df, c.fails()) for c in row_checks)),
            )
        ]
    return [
        _build_grouped_check_query(df, c, row_checks if c is value_checks[0] else [])
        for c in value_checks
    ]


def _build_grouped_check_query(
    df: DataFrame, check: Check, row_checks: Sequence[Check]
) -> DataFrame:
    counts = {
        f"_failures_{index}": count_rows(df, row_check.fails())
        for index, row_check in enumerate(row_checks)
    }
    value_counts = df.groupBy(check.target).agg(
        count_rows(df).alias("_occurrences"),
        *(count.alias(name) for name, count in counts.items()),
    )
    failures = F.array(
        F.count_if(check.fails("_occurrences")),
        *(F.zeroifnull(F.sum(name)) for name in counts),
    )
    return _explode_check_results(value_counts, [check, *row_checks], failures)


def _explode_check_results(
    df: DataFrame, checks: Sequence[Check], failures: Column
) -> DataFrame:
    """Explode an array of failure counts into one labelled row per check."""
    labels = [
        {"model": check.model, "check_name": check.kind, "target": check.target}
        for check in checks
    ]
    label_array = collection_literal(
        labels, "array<struct<model:string,check_name:string,target:string>>"
    )
    zipped_df = df.select(
        F.arrays_zip(label_array.alias("label"), failures.alias("failures")).alias(
            "verdicts"
        )
    )
    return (
        zipped_df.select(F.inline("verdicts"))
        .toDF("label", "failures")
        .select("label.*", "failures")
    )
