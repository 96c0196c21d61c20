"""Tests that the full refresh is idempotent and can resume after an interruption."""

from datetime import date
from unittest.mock import patch

import pytest

from comptoir import Shop, Warehouse, refresh_warehouse
from comptoir.maintenance.refresh import MARTS, materialize_marts, get_published_marts
from comptoir.maintenance.reports import refresh_reports, standard_reports
from comptoir.models import intermediate
from comptoir.models.marts import SALES_MART_BUILDERS
from comptoir.plans.periods import YEAR_END
from comptoir.plans.warehouse import resume_refresh
from comptoir.shop import JOINED_MODELS, STAGING_MODELS
from tests.comparing import assert_matches_sql_spec
from tests.sessions import stopping_at


def table_names(warehouse):
    return {
        table.name
        for table in warehouse.spark.catalog.listTables(warehouse.database)
        if not table.isTemporary
    }


def current_build_folders(warehouse):
    return {
        build.table: build.folder for build in map(warehouse.current, MARTS) if build
    }


def test_refresh_after_interruption_creates_expected_views_tables_and_exports(
    spark, untidy, warehouse, tmp_path
):
    with stopping_at("quality_report"):
        refresh_warehouse(spark, untidy, warehouse.database, str(tmp_path), YEAR_END)
    summary = refresh_warehouse(
        spark, untidy, warehouse.database, str(tmp_path), YEAR_END
    )

    assert_matches_sql_spec(summary, "refresh_warehouse", untidy)
    assert table_names(warehouse) == {
        *STAGING_MODELS,
        *JOINED_MODELS,
        *MARTS,
        "quality_report",
    }
    for table in table_names(warehouse):
        assert_matches_sql_spec(spark.table(warehouse.full_name(table)), table, untidy)
    for mart in MARTS:
        assert_matches_sql_spec(
            spark.read.parquet(f"{tmp_path}/{mart}.parquet"), mart, untidy
        )
    assert_matches_sql_spec(
        spark.sql("SELECT * FROM int_customers_orders"), "int_customers_orders", untidy
    )


def test_resumed_run_builds_only_missing_marts(spark, example, warehouse):
    def run_refresh(run_id, as_of=YEAR_END):
        return resume_refresh(
            spark, example, run_id=run_id, database=warehouse.database, as_of=as_of
        )

    with stopping_at("mart_customer_rfm"):
        run_refresh("monday")
    published_builds = current_build_folders(warehouse)
    assert (
        table_names(warehouse)
        == set(published_builds)
        == set(MARTS) - {"mart_customer_rfm"}
    )

    summary = run_refresh("monday", as_of=date(2030, 1, 1))
    assert_matches_sql_spec(summary.drop("attempt"), "materialize_marts", example)
    assert_matches_sql_spec(
        warehouse.table("mart_customer_rfm"), "mart_customer_rfm", example
    )
    assert dict(summary.select("mart", "attempt").collect()) == dict.fromkeys(
        published_builds, 1
    ) | {"mart_customer_rfm": 2}
    assert published_builds.items() < current_build_folders(warehouse).items()

    completed_builds = current_build_folders(warehouse)
    run_refresh("monday")
    assert current_build_folders(warehouse) == completed_builds

    run_refresh("tuesday")
    assert not completed_builds.items() & current_build_folders(warehouse).items()
    assert get_published_marts(warehouse, "monday") == {}


@pytest.mark.parametrize("layout", [[], ["annee_de_commande"]])
def test_sales_join_runs_once_across_attempts(spark, example, warehouse, layout):
    first_attempt_marts = ["mart_ca", "mart_topcity"]
    with patch.object(
        intermediate, "int_sales", wraps=intermediate.int_sales
    ) as join_spy:
        materialize_marts(
            Shop(spark, example),
            warehouse,
            YEAR_END,
            "monday",
            names=first_attempt_marts,
        )
        assert (
            table_names(warehouse)
            == set(current_build_folders(warehouse))
            == set(first_attempt_marts)
        )
        reopened = Warehouse(spark, warehouse.database)
        layouts = {"mart_general": layout}
        tables = materialize_marts(
            Shop(spark, example),
            reopened,
            YEAR_END,
            "monday",
            SALES_MART_BUILDERS,
            layouts,
        )
    assert join_spy.call_count == 1
    assert warehouse.current("mart_general").partition_by == layout
    for name, df in tables.items():
        assert warehouse.current(name).notes["attempt"] == (
            1 if name in first_attempt_marts else 2
        )
        assert_matches_sql_spec(df, name, example)


def test_staged_sales_are_not_reused_by_other_or_superseded_runs(
    spark, example, empty, warehouse
):
    materialize_marts(
        Shop(spark, example),
        warehouse,
        YEAR_END,
        "monday",
        names=["mart_ca", "mart_topcity"],
    )
    for run_id in ("tuesday", "monday"):
        tables = materialize_marts(
            Shop(spark, empty), warehouse, YEAR_END, run_id, names=["mart_general"]
        )
        assert tables["mart_general"].isEmpty()


def test_joined_marts_share_one_customer_join_for_large_tables(
    spark, untidy, warehouse, without_broadcasts
):
    with patch.object(
        intermediate, "balanced_left_join", wraps=intermediate.balanced_left_join
    ) as join_spy:
        tables = materialize_marts(
            Shop(spark, untidy),
            warehouse,
            names=["mart_general", "mart_delivery_delay"],
        )
    assert [call.args[2] for call in join_spy.call_args_list] == [
        "customer_id",
        "product_id",
    ]
    for name, df in tables.items():
        assert_matches_sql_spec(df, name, untidy)


def test_builds_and_partitions_only_selected_marts(spark, example, warehouse):
    partition_by = {"mart_ca": ["annee_de_commande", "mois_de_commande"]}
    tables = materialize_marts(
        Shop(spark, example), warehouse, names=["mart_ca"], partition_by=partition_by
    )
    assert table_names(warehouse) == {"mart_ca"}
    assert (
        spark.sql(
            f"SHOW PARTITIONS {warehouse.build_name(warehouse.current('mart_ca'))}"
        ).count()
        == 3
    )
    assert_matches_sql_spec(tables["mart_ca"], "mart_ca", example)


def test_reports_from_materialized_facts_match_standalone_jobs(
    spark, untidy, warehouse
):
    tables = refresh_reports(Shop(spark, untidy), warehouse, standard_reports(YEAR_END))
    assert table_names(warehouse) == {*tables, "order_facts"}
    for name, df in tables.items():
        assert_matches_sql_spec(df, name, untidy)
