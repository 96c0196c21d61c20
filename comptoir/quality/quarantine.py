"""Splits each model into valid and quarantined rows based on its data quality checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.joins import lookup_join
from comptoir.operators.summaries import union_all
from comptoir.quality.checks import UNIQUE, Check, check_unique
from comptoir.quality.suite import DEFAULT_SUITE
from comptoir.session import map_concurrently, materialize_with_stats
from comptoir.storage.warehouse import Warehouse


def split_by_checks(
    df: DataFrame, checks: Iterable[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, listing each invalid row's failed checks in ``reasons``.

    Every occurrence of a duplicate value fails ``unique``, including the first.
    """
    checked_df, failed_labels = df, []
    for check in sorted(checks, key=lambda check: check.label):
        count_column = f"_occurrences_of_{check.target}"
        if check.kind == UNIQUE:
            duplicates = materialize_with_stats(
                check_unique(df, check.target).toDF(check.target, count_column)
            )
            checked_df = lookup_join(checked_df, check.target, duplicates, like=df)
        failed_labels.append(F.when(check.fails(count_column), check.label))
    checked_df = checked_df.select(
        *df.columns, F.concat_ws(",", *failed_labels).alias("reasons")
    )
    is_valid = F.col("reasons") == ""
    return checked_df.filter(is_valid).drop("reasons"), checked_df.filter(~is_valid)


def quarantine(
    models: Mapping[str, DataFrame],
    warehouse: Warehouse,
    checks: Iterable[Check] = DEFAULT_SUITE,
) -> DataFrame:
    """Replace ``<model>_clean`` and ``<model>_quarantine`` for each model.

    Returns the stored row counts by model and ``reasons``, which is empty for valid rows.
    """
    checks = set(checks)

    def split_model(model: str) -> tuple[DataFrame, DataFrame]:
        return split_by_checks(
            models[model], (check for check in checks if check.model == model)
        )

    outputs = {}
    for model, (valid_df, invalid_df) in map_concurrently(
        warehouse.spark, split_model, models
    ).items():
        outputs[model, "clean"], outputs[model, "quarantine"] = valid_df, invalid_df

    def write_output(key: tuple[str, str]) -> DataFrame:
        model, suffix = key
        df = warehouse.replace(f"{model}_{suffix}", outputs[key])
        return df.select(
            F.lit(model).alias("model"),
            F.lit("").alias("reasons") if suffix == "clean" else "reasons",
        )

    stored_df = union_all(
        map_concurrently(warehouse.spark, write_output, outputs).values()
    )
    return stored_df.groupBy("model", "reasons").agg(F.count("*").alias("n_rows"))
