"""Validate, export and compare marts that are already stored in a database."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.maintenance.refresh import MARTS, Tables, control_totals, export_tables
from comptoir.operators.sieve import prefilter_by_keys
from comptoir.operators.summaries import row_counts, union_all
from comptoir.quality.checks import Check
from comptoir.quality.report import quality_report
from comptoir.quality.suite import DEFAULT_SUITE
from comptoir.session import (
    map_concurrently,
    spooled,
    temporary_folder,
    run_concurrently,
)
from comptoir.shop import JOINED_MODELS, STAGING_MODELS
from comptoir.sources.raw import SourceError
from comptoir.storage.warehouse import Warehouse

_FINGERPRINT_COLUMNS = ("_first_print", "_second_print")
# Fingerprints are truncated to 52 bits to leave headroom for summing them per order.
_SPARE_BITS = 12


def load_stored_marts(spark: SparkSession, database: str) -> Tables:
    """Load a database's eight marts, regardless of writer. Raise one ``SourceError`` listing any missing marts."""
    warehouse = Warehouse(spark, database)

    def load_mart(name: str) -> DataFrame | None:
        if spark.catalog.tableExists(warehouse.full_name(name)):
            spark.catalog.refreshTable(warehouse.full_name(name))
            return spark.table(warehouse.full_name(name))
        return warehouse.table(name) if warehouse.current(name) else None

    marts = map_concurrently(spark, load_mart, MARTS)
    if missing := [name for name, df in marts.items() if df is None]:
        raise SourceError(f"database {database} lacks {', '.join(missing)}")
    return marts


def check_marts(marts: Tables, checks: Iterable[Check] = DEFAULT_SUITE) -> DataFrame:
    """Return the quality report for the given marts, skipping checks that target views."""
    return quality_report(
        marts,
        (
            check
            for check in checks
            if check.model not in STAGING_MODELS + JOINED_MODELS
        ),
    )


def release_marts(
    marts: Tables,
    warehouse: Warehouse,
    export_folder: str,
    checks: Iterable[Check] = DEFAULT_SUITE,
) -> DataFrame:
    """Write the check results to ``mart_quality_report``, export the marts and return a summary per mart.

    Failed checks do not block the export. Export metrics are computed from the exported files.
    """
    report, exports = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("mart_quality_report", check_marts(marts, checks)),
        lambda: export_tables(marts, export_folder, warehouse.kept_builds),
    )
    check_results = report.filter(F.col("model").isin(*marts)).withColumnRenamed(
        "model", "mart"
    )
    return (
        union_all([control_totals(exports), check_results])
        .groupBy("mart")
        .agg(
            F.count("should_error").alias("checks"),
            F.count_if("should_error").alias("failed_checks"),
            F.zeroifnull(F.sum("failures")).alias("failures"),
            F.max("row_count").alias("exported_rows"),
            F.max("control_total").alias("control_total"),
        )
    )


def compare_builds(old: Tables, new: Tables, warehouse: Warehouse) -> DataFrame:
    """Count the kept, removed and added rows of each mart, comparing all columns and counting duplicates.

    Rows whose counts differ are written to ``<mart>_differences``, with ``rows_in_old`` and ``rows_in_new``.
    Orders with the same 104-bit checksum in both builds count as kept; all other rows are compared by value.
    """
    schema_mismatches = [
        f"only the {side} {name} has a column {column} of type {dtype}"
        for name in old
        for side, tables, other_tables in (("old", old, new), ("new", new, old))
        for column, dtype in sorted(
            set(tables[name].dtypes) - set(other_tables[name].dtypes)
        )
    ]
    if schema_mismatches:
        raise SourceError("; ".join(schema_mismatches))

    def write_differences(name: str) -> DataFrame:
        with temporary_folder(warehouse.spark, "changed") as folder:
            builds = old[name], new[name]
            if "order_id" in old[name].columns:
                builds = _drop_unchanged_orders(*builds, folder)
            differences = warehouse.replace(
                f"{name}_differences", _diff_row_counts(*builds)
            )
        count_delta = F.col("rows_in_new") - F.col("rows_in_old")
        return differences.select(F.lit(name).alias("mart"), count_delta.alias("gain"))

    changes = map_concurrently(warehouse.spark, write_differences, old).values()
    removed, added = (
        F.sum(F.greatest(sign * F.col("gain"), F.lit(0))) for sign in (-1, 1)
    )
    unchanged = F.max("row_count") - removed
    by_mart = union_all([row_counts(old, "mart"), *changes]).groupBy("mart")
    return by_mart.agg(
        unchanged.alias("rows_kept"),
        removed.alias("rows_removed"),
        added.alias("rows_added"),
    )


def _drop_unchanged_orders(
    old: DataFrame, new: DataFrame, folder: str
) -> list[DataFrame]:
    """Filter out most unchanged orders. All rows of an order are kept or dropped together in both builds.

    Only checksums are shuffled: the sum of an order's new row fingerprints minus the sum of its old ones.
    An order whose sum overflows is treated as changed, and orders whose id hashes collide are compared as a group.
    """
    fingerprints = _fingerprint_columns(old.columns)
    builds = [df.withColumn("_order", F.hash("order_id")) for df in (old, new)]
    signed_fingerprints = union_all(
        df.select(
            "_order",
            *(
                (sign * fingerprint).alias(name)
                for name, fingerprint in fingerprints.items()
            ),
        )
        for sign, df in zip((-1, 1), builds)
    )
    checksum_deltas = signed_fingerprints.groupBy("_order").agg(
        *(F.try_sum(name).alias(name) for name in fingerprints)
    )
    changed_keys = checksum_deltas.filter(
        " OR ".join(f"{name} IS DISTINCT FROM 0" for name in fingerprints)
    ).select("_order")
    return [
        df.drop("_order")
        for df in prefilter_by_keys(spooled(changed_keys, folder), *builds)
    ]


def _fingerprint_columns(columns: list[str]) -> dict[str, Column]:
    """Return differently seeded row hashes. Spark's hash skips nulls, so null indicators are hashed too."""
    hash_inputs = [*map(F.isnull, columns), *columns]
    return {
        name: F.shiftright(F.xxhash64(F.lit(name), *hash_inputs), _SPARE_BITS)
        for name in _FINGERPRINT_COLUMNS
    }


def _diff_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose counts differ between builds, using one aggregation that combines duplicates map-side."""
    combined = union_all(
        [old.withColumn("_in_old", F.lit(True)), new.withColumn("_in_new", F.lit(True))]
    )
    counts = F.count("_in_old").alias("rows_in_old"), F.count("_in_new").alias(
        "rows_in_new"
    )
    return (
        combined.groupBy(*old.columns)
        .agg(*counts)
        .filter(F.col("rows_in_old") != F.col("rows_in_new"))
    )
