"""Full refresh: publish the views, then rebuild, validate and export the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.money import or_zero
from comptoir.functions.states import state_name
from comptoir.maintenance.views import publish_views
from comptoir.models import marts
from comptoir.models.intermediate import (
    ORDER_COLUMNS,
    int_delivery,
    int_sales,
    materialize_order_locations,
)
from comptoir.operators.summaries import row_counts, union_all
from comptoir.quality.checks import NOT_NULL, Check
from comptoir.quality.report import quality_report
from comptoir.quality.suite import DEFAULT_SUITE
from comptoir.session import (
    checkpoint,
    map_concurrently,
    temporary_folder,
    run_concurrently,
    unique_name,
)
from comptoir.shop import SALES_MODELS, Shop
from comptoir.sources.raw import SourceLike
from comptoir.storage.exports import export_table
from comptoir.storage.warehouse import RETAINED_BUILDS, Build, Warehouse

logger = logging.getLogger(__name__)

# Maps each of the eight marts to the column summed for its control total.
MARTS = {
    "mart_general": "payment",
    "mart_ca": "payment",
    "mart_10category_winners": "total_item_amount",
    "mart_customer_metrics": "payment",
    "mart_topcity": "payment",
    "mart_avgbasket": "payment",
    "mart_delivery_delay": "delai_livraison",
    "mart_customer_rfm": "monetary",
}

Tables = dict[str, DataFrame]
PartitionColumns = Mapping[str, Sequence[str]]


def refresh_warehouse(
    spark: SparkSession,
    source: SourceLike,
    database: Warehouse | str,
    export_folder: str,
    as_of: date | None = None,
    checks: Iterable[Check] = DEFAULT_SUITE,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all sixteen models, write the check results to ``quality_report`` and export the marts.

    Returns one row per model with its row count, check counts and exported row count. Failed checks
    do not abort the refresh. An interrupted refresh is safe to rerun; passing the same ``run_id``
    reuses the marts it already completed.
    """
    shop, run_id = Shop(spark, source), run_id or unique_name("run")
    views = register_views(shop.views)
    warehouse = (
        database if isinstance(database, Warehouse) else Warehouse(spark, database)
    )
    reused_marts = set(get_published_marts(warehouse, run_id))
    if _unpublished_sales_build(warehouse, run_id):
        reused_marts.add("mart_general")
    _, tables = run_concurrently(
        spark,
        lambda: publish_views(shop.source, warehouse),
        lambda: materialize_marts(shop, warehouse, as_of, run_id),
    )
    # Only marts built in this attempt are guaranteed to match their source views.
    materialized_views = _marts_by_view(
        {name: df for name, df in tables.items() if name not in reused_marts}
    )

    def get_check_input(check: Check) -> DataFrame:
        stored_df = (tables | materialized_views).get(check.model)
        return (
            _select_check_input(shop, check, views) if stored_df is None else stored_df
        )

    report, exports = run_concurrently(
        spark,
        lambda: warehouse.replace(
            "quality_report", quality_report(views | tables, checks, get_check_input)
        ),
        lambda: export_tables(tables, export_folder, warehouse.kept_builds),
    )
    metrics = union_all(
        [
            row_counts(tables | materialized_views, "model"),
            view_row_counts(shop, "model", views.keys() - materialized_views.keys()),
            row_counts(exports, "model", "exported_rows"),
            report.filter(F.col("model").isin(*views, *tables)).select(
                "model", "should_error"
            ),
        ]
    )
    return metrics.groupBy("model").agg(
        F.when(F.col("model").isin(*views), "view").otherwise("table").alias("kind"),
        F.max("row_count").alias("row_count"),
        F.count("should_error").alias("checks"),
        F.count_if("should_error").alias("failed_checks"),
        F.max("exported_rows").alias("exported_rows"),
    )


def register_views(models: Mapping[str, DataFrame]) -> Tables:
    """Create or replace a session-scoped temporary view for each model. No data is materialized."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return {name: df.sparkSession.table(name) for name, df in models.items()}


def materialize_marts(
    shop: Shop,
    warehouse: Warehouse,
    as_of: date | None = None,
    run_id: str | None = None,
    names: Iterable[str] = MARTS,
    partition_by: PartitionColumns | None = None,
) -> Tables:
    """Replace each mart table as soon as it is built, and return the tables.

    Every table records the ``run_id`` and the attempt that published it. A retry of the same run
    builds only the missing marts, using the same ``as_of`` date. ``partition_by`` optionally maps
    each mart to its partition columns.

    If a run with an explicit ``run_id`` requests several projections of the sales fact before ``mart_general``,
    the fact is still joined only once: it is staged, then published by the attempt that requests ``mart_general``.
    """
    can_resume, run_id = bool(run_id), run_id or unique_name("run")
    published = get_published_marts(warehouse, run_id)
    attempt = 1 + max(
        (metadata["attempt"] for metadata in published.values()), default=0
    )
    as_of = next(
        (date.fromisoformat(metadata["as_of"]) for metadata in published.values()),
        as_of or date.today(),
    )
    partition_columns = partition_by or {}
    run_metadata = {"run_id": run_id, "attempt": attempt, "as_of": as_of.isoformat()}

    def write_mart(name: str, data: DataFrame | Build) -> DataFrame:
        if isinstance(data, Build):
            stored_df = warehouse.publish_held(
                data, partition_columns.get(name, ()), **run_metadata
            )
        else:
            stored_df = warehouse.replace(
                name, data, partition_columns.get(name, ()), **run_metadata
            )
        logger.info("Published %s in attempt %d of %s", name, attempt, run_id)
        return stored_df

    names = list(names)
    built = {name: warehouse.table(name) for name in published}
    sales_build = _unpublished_sales_build(warehouse, run_id)
    pending_projections = marts.SALES_MART_BUILDERS.keys() & set(names).difference(
        published
    )
    if (
        can_resume
        and not sales_build
        and len(pending_projections) > 1
        and "mart_general" not in (*names, *published)
    ):
        sales_build = warehouse.hold(
            "mart_general", shop.model("mart_general"), run_id=run_id
        )
    if sales_build:
        built["mart_general"] = (
            write_mart("mart_general", sales_build)
            if "mart_general" in names
            else warehouse.held_rows(sales_build)
        )
    return _build_marts(shop, as_of, write_mart, names, built)


def _unpublished_sales_build(warehouse: Warehouse, run_id: str) -> Build | None:
    """Return the sales fact build that an earlier attempt of this run staged but did not publish, if any."""
    build = warehouse.held("mart_general")
    return build if build and build.notes.get("run_id") == run_id else None


def get_published_marts(warehouse: Warehouse, run_id: str) -> dict[str, dict]:
    """Return the metadata, including ``attempt`` and ``as_of``, of each mart whose current build is from this run."""
    builds = filter(None, map(warehouse.current, MARTS))
    return {
        build.table: build.notes
        for build in builds
        if build.notes.get("run_id") == run_id
    }


def export_marts(
    shop: Shop,
    folder: str,
    as_of: date | None = None,
    partition_by: PartitionColumns | None = None,
) -> Tables:
    """Build the marts directly into ``<folder>/<mart>.parquet`` and return DataFrames over the exported files."""

    def write_mart(name: str, df: DataFrame) -> DataFrame:
        return export_table(name, df, folder, (partition_by or {}).get(name, ()))

    return _build_marts(shop, as_of, write_mart, list(MARTS), {})


def export_tables(
    tables: Tables, folder: str, retained_builds: int = RETAINED_BUILDS
) -> Tables:
    """Export stored tables to ``<folder>/<table>.parquet`` concurrently and return DataFrames over the exported files."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark,
        lambda name: export_table(
            name, tables[name], folder, kept_builds=retained_builds
        ),
        tables,
    )


def check_models(
    shop: Shop,
    checks: Iterable[Check] = DEFAULT_SUITE,
    stored_marts: Tables | None = None,
) -> DataFrame:
    """Return the quality report for the shop's views and marts, computing any checked mart not in ``stored_marts``."""
    views, stored_marts, checks = shop.views, stored_marts or {}, list(checks)

    def run_checks(selected_checks: list[Check]) -> DataFrame:
        missing_marts = (
            MARTS.keys()
            & {check.model for check in selected_checks} - stored_marts.keys()
        )
        models = (
            views | stored_marts | {name: shop.model(name) for name in missing_marts}
        )

        def get_check_input(check: Check) -> DataFrame:
            return (
                stored_marts[check.model]
                if check.model in stored_marts
                else _select_check_input(shop, check, models)
            )

        return checkpoint(quality_report(models, selected_checks, get_check_input))

    # RFM scoring takes several small sequential steps, so run the other checks concurrently.
    rfm_checks = [check for check in checks if check.model == "mart_customer_rfm"]
    other_checks = [check for check in checks if check not in rfm_checks]
    return union_all(
        run_concurrently(
            shop.spark, lambda: run_checks(other_checks), lambda: run_checks(rfm_checks)
        )
    )


def _select_check_input(shop: Shop, check: Check, models: Tables) -> DataFrame:
    """Return the check's model or, where sufficient, a weighted summary that avoids join fan-out."""
    uses_only_order_columns = check.counts_values and check.target in ORDER_COLUMNS
    if check.model in SALES_MODELS and (
        check.kind == NOT_NULL or uses_only_order_columns
    ):
        return shop.sales_outline
    return models[check.model]


def view_row_counts(shop: Shop, label_column: str, names: Iterable[str]) -> DataFrame:
    """Return the ``row_count`` of each named view. Sales fact views share one count, computed without join fan-out."""
    names = set(names)
    counts = [
        row_counts(
            {name: shop.views[name] for name in sorted(names - set(SALES_MODELS))},
            label_column,
        )
    ]
    if sales_views := sorted(names & set(SALES_MODELS)):
        total = shop.sales_by_order_row.agg(
            F.zeroifnull(F.sum("sales_rows")).alias("row_count")
        )
        counts.append(
            total.select(F.explode(F.lit(sales_views)).alias(label_column), "row_count")
        )
    return union_all(counts)


def control_totals(tables: Tables) -> DataFrame:
    """Return each mart's row count and the sum of its main measure, for reconciling two builds."""
    return union_all(
        df.agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            or_zero(F.sum(MARTS[name])).alias("control_total"),
        )
        for name, df in tables.items()
    )


def _build_marts(
    shop: Shop,
    as_of: date | None,
    write_mart: Callable[[str, DataFrame], DataFrame],
    names: list[str],
    built: Tables,
) -> Tables:
    """Join the raw tables once into ``mart_general``, then derive the other sales marts from the stored result."""

    def build_mart(name: str) -> DataFrame:
        sales = built.get("mart_general")
        if sales is None or name == "mart_delivery_delay":
            return shop.model(name, as_of)
        if name == "mart_customer_rfm":
            return marts.mart_customer_rfm(sales, as_of)
        return (
            marts.mart_avgbasket(sales)
            if name == "mart_avgbasket"
            else marts.SALES_MART_BUILDERS[name](sales)
        )

    shop.source.read_all()
    joined_marts = ["mart_general", "mart_delivery_delay"]
    if all(name in names and name not in built for name in joined_marts):
        built |= _build_joined_marts(shop, write_mart)
    for batch in (joined_marts, names):
        pending = [name for name in batch if name in names and name not in built]
        built |= map_concurrently(
            shop.spark, lambda name: write_mart(name, build_mart(name)), pending
        )
    return {name: built[name] for name in names}


def _build_joined_marts(
    shop: Shop, write_mart: Callable[[str, DataFrame], DataFrame]
) -> Tables:
    """Write the two marts built from the raw tables, sharing one shuffle of the orders by customer."""
    with temporary_folder(shop.spark, "located") as folder:
        order_locations = materialize_order_locations(
            shop.orders, shop.customers, folder
        )
        builders = {
            "mart_general": lambda: marts.mart_general(
                int_sales(*shop.staging_models.values(), order_locations)
            ),
            "mart_delivery_delay": lambda: marts.mart_delivery_delay(
                int_delivery(shop.orders, shop.customers, order_locations)
            ),
        }

        def materialize_mart(name: str) -> DataFrame:
            return write_mart(
                name, shop.model(name) if order_locations is None else builders[name]()
            )

        return map_concurrently(shop.spark, materialize_mart, builders)


def _marts_by_view(tables: Tables) -> Tables:
    """Map joined view names to the marts in ``tables`` that materialize their rows."""
    materialized_views = (
        {"int_delivery": tables["mart_delivery_delay"]}
        if "mart_delivery_delay" in tables
        else {}
    )
    if "mart_general" in tables:
        sales = tables["mart_general"].withColumn("etat_1", state_name("etat"))
        materialized_views |= {"int_sales": sales, "int_customers_orders": sales}
    return materialized_views
