"""Warehouse-level build, validation and export jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.quoting import collection_literal
from comptoir.maintenance import refresh, reports, stored
from comptoir.maintenance.live_marts import LiveMarts
from comptoir.maintenance.views import publish_views
from comptoir.operators.summaries import profile_columns, row_counts, small_table
from comptoir.plans.periods import YEAR_END
from comptoir.quality.checks import Check
from comptoir.quality.suite import DEFAULT_SUITE
from comptoir.shop import Shop
from comptoir.sources.raw import Source, SourceLike
from comptoir.storage.warehouse import RETAINED_BUILDS, Warehouse


def refresh_warehouse(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    export_folder: str | None = None,
    as_of: date | None = YEAR_END,
    extra_checks: tuple[Check, ...] = (),
    run_id: str | None = None,
    kept_builds: int = RETAINED_BUILDS,
) -> DataFrame:
    """Rebuild all sixteen models, run every check and export the eight marts."""
    warehouse = Warehouse.named_or_sandbox(spark, database, kept_builds)
    folder = export_folder or _default_export_folder(warehouse)
    return refresh.refresh_warehouse(
        spark, source, warehouse, folder, as_of, DEFAULT_SUITE + extra_checks, run_id
    )


def refresh_reports(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    as_of: date | None = YEAR_END,
) -> DataFrame:
    """Materialize the order facts once and rebuild the sixteen standard KPI tables from them."""
    warehouse = Warehouse.named_or_sandbox(spark, database)
    tables = reports.refresh_reports(
        Shop(spark, source), warehouse, reports.standard_reports(as_of)
    )
    return row_counts(tables, "report")


def load_sources(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Validate the five raw tables and return row and null counts for every column."""
    return profile_columns(Source.of(spark, source).read_all(), "table_name")


def register_views(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Register the staging and intermediate models as temporary views, and list them with their row counts."""
    shop = Shop(spark, source)
    views = refresh.register_views(shop.views)
    columns = collection_literal(
        {name: ",".join(view.columns) for name, view in views.items()},
        "map<string,string>",
    )
    counts = refresh.view_row_counts(shop, "view_name", views)
    return counts.select(
        "view_name", columns[F.col("view_name")].alias("column_names"), "row_count"
    )


def publish_database_views(
    spark: SparkSession, source: SourceLike, *, database: str
) -> DataFrame:
    """Publish the staging and intermediate models as persistent catalog views, and list them."""
    views = publish_views(Source.of(spark, source), Warehouse(spark, database))
    records = [
        {"view_name": name, "column_names": ",".join(view.columns)}
        for name, view in views.items()
    ]
    return small_table(spark, records, "view_name string, column_names string")


def materialize_marts(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    as_of: date | None = YEAR_END,
) -> DataFrame:
    """Replace the eight mart tables and report their row counts and control totals."""
    warehouse = Warehouse.named_or_sandbox(spark, database)
    return refresh.control_totals(
        refresh.materialize_marts(Shop(spark, source), warehouse, as_of)
    )


def resume_refresh(
    spark: SparkSession,
    source: SourceLike,
    *,
    run_id: str,
    database: str,
    as_of: date | None = YEAR_END,
) -> DataFrame:
    """Start or resume the mart build for ``run_id``, and report which attempt published each table."""
    warehouse = Warehouse(spark, database)
    totals = refresh.control_totals(
        refresh.materialize_marts(Shop(spark, source), warehouse, as_of, run_id)
    )
    attempts = {
        mart: metadata["attempt"]
        for mart, metadata in refresh.get_published_marts(warehouse, run_id).items()
    }
    attempt = collection_literal(attempts, "map<string,int>")[F.col("mart")]
    return totals.select("mart", attempt.alias("attempt"), "row_count", "control_total")


def export_marts(
    spark: SparkSession,
    source: SourceLike,
    export_folder: str | None = None,
    as_of: date | None = YEAR_END,
    from_database: str | None = None,
) -> DataFrame:
    """Export the eight marts, rebuilt or loaded from a database, and profile the columns of the exported files."""
    folder = export_folder or _default_export_folder(
        Warehouse.named_or_sandbox(spark, from_database)
    )
    if from_database:
        return profile_columns(
            refresh.export_tables(
                stored.load_stored_marts(spark, from_database), folder
            ),
            "mart",
        )
    return profile_columns(
        refresh.export_marts(Shop(spark, source), folder, as_of), "mart"
    )


def release_stored_marts(
    spark: SparkSession,
    source: SourceLike,
    export_folder: str | None = None,
    extra_checks: tuple[Check, ...] = (),
) -> DataFrame:
    """Validate and export the existing marts in the source database without rebuilding them."""
    warehouse = Warehouse(spark, Source.of(spark, source).location)
    marts = stored.load_stored_marts(spark, warehouse.database)
    folder = export_folder or _default_export_folder(warehouse)
    return stored.release_marts(marts, warehouse, folder, DEFAULT_SUITE + extra_checks)


def compare_builds(
    spark: SparkSession,
    source: SourceLike,
    *,
    new_database: str,
    database: str | None = None,
) -> DataFrame:
    """Compare the marts in the source database with those in ``new_database``, and store the rows that differ."""
    old, new = (
        stored.load_stored_marts(spark, name)
        for name in (Source.of(spark, source).location, new_database)
    )
    return stored.compare_builds(old, new, Warehouse.named_or_sandbox(spark, database))


def incremental_warehouse(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    as_of: date | None = YEAR_END,
) -> DataFrame:
    """Apply the order change log to all eight marts, and report their row counts and control totals."""
    shop = Shop(spark, source)
    live_marts = LiveMarts(shop, Warehouse.named_or_new(spark, database), as_of)
    return refresh.control_totals(
        live_marts.apply(shop.source.read("raw_order_updates"))
    )


def _default_export_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/exports"
