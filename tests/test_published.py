"""Test cross-session reads, quality checks, exports, comparisons and refreshes of published views and marts."""

import pytest
from pyspark.sql import functions as F

from comptoir import Shop, Source, SourceError, Warehouse, refresh_warehouse
from comptoir.cli import EXIT_CHECKS_FAILED, main
from comptoir.maintenance.live_marts import LiveMarts
from comptoir.maintenance.refresh import MARTS
from comptoir.maintenance.stored import compare_builds, load_stored_marts
from comptoir.models.changes import latest_updates, apply_order_updates
from comptoir.plans import quality
from comptoir.plans import warehouse as jobs
from comptoir.plans.periods import YEAR_END
from comptoir.session import unique_name
from comptoir.shop import JOINED_MODELS, STAGING_MODELS
from tests.comparing import assert_matches_sql_spec, assert_same_rows
from tests.sessions import shuffled_bytes, stopping_at
from tests.shops import WORKED_EXAMPLE, make_df, write_shop


@pytest.fixture(scope="module")
def damaged(spark, example):
    """Build a warehouse under run ID ``monday``, then deliberately null out ``order_id`` in ``mart_ca``."""
    warehouse = Warehouse(spark, unique_name("test"))
    jobs.resume_refresh(spark, example, run_id="monday", database=warehouse.database)
    corrupted_df = warehouse.table("mart_ca").withColumn(
        "order_id", F.lit(None).cast("string")
    )
    warehouse.replace("mart_ca", corrupted_df, **warehouse.current("mart_ca").notes)
    return warehouse


def null_order_id_counts(report):
    return dict(
        report.filter("check_name = 'not_null' AND target = 'order_id'")
        .select("model", "failures")
        .collect()
    )


@pytest.mark.parametrize("shop", ["untidy", "empty"])
def test_published_views_are_readable_from_another_session(
    spark, request, warehouse, shop
):
    source_dir = request.getfixturevalue(shop)
    for _ in range(2):
        assert (
            jobs.publish_database_views(
                spark, source_dir, database=warehouse.database
            ).count()
            == 8
        )
    other_session = spark.newSession()
    for view in STAGING_MODELS + JOINED_MODELS:
        assert_matches_sql_spec(
            other_session.table(warehouse.full_name(view)), view, source_dir
        )


def test_published_views_include_new_source_files(spark, warehouse, tmp_path):
    jobs.publish_database_views(
        spark, write_shop(tmp_path, WORKED_EXAMPLE), database=warehouse.database
    )
    assert spark.table(warehouse.full_name("int_sales")).count() == 12
    write_shop(tmp_path, {"raw_orders": [("o9", "c1")]}, part=1)
    assert spark.table(warehouse.full_name("int_sales")).count() == 13


def test_views_can_be_published_over_csv_files(spark, example, warehouse, tmp_path):
    for table, df in Source(spark, example).read_all().items():
        df.write.csv(str(tmp_path / table), header=True)
    for _ in range(2):
        jobs.publish_database_views(
            spark, Source(spark, str(tmp_path), "csv"), database=warehouse.database
        )
    assert_matches_sql_spec(
        spark.newSession().table(warehouse.full_name("int_sales")), "int_sales", example
    )


def test_temp_view_keeps_hot_order_after_its_payments_are_deleted(
    spark, example, warehouse, without_broadcasts
):
    tables = Source(spark, example).read_all()
    other_payments = tables["raw_payments"].filter("order_id <> 'o2'")
    hot_payments = (
        tables["raw_payments"]
        .filter("order_id = 'o2'")
        .withColumn("n", F.explode(F.lit([0] * 51)))
        .drop("n")
    )
    for name, df in (
        tables | {"raw_payments": other_payments.union(hot_payments)}
    ).items():
        df.write.saveAsTable(warehouse.full_name(name))
    jobs.register_views(spark, warehouse.database)
    assert spark.table("int_sales").filter("order_id = 'o2'").count() == 51
    other_payments.write.insertInto(warehouse.full_name("raw_payments"), overwrite=True)
    assert [
        row.payment
        for row in spark.table("int_sales").filter("order_id = 'o2'").collect()
    ] == [None]


def test_release_checks_and_exports_corrupted_mart(spark, damaged, tmp_path):
    summary = {
        row.mart: row[1:]
        for row in jobs.release_stored_marts(
            spark, damaged.database, str(tmp_path)
        ).collect()
    }
    assert (summary["mart_ca"], summary["mart_general"]) == (
        (3, 3, 14, 12, 496),
        (0, 0, 0, 12, 496),
    )
    assert (
        damaged.table("mart_quality_report").count()
        == sum(num_checks for num_checks, *_ in summary.values())
        == 25
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/mart_ca.parquet"), damaged.table("mart_ca")
    )


def test_stored_mart_checks_and_exports_run_standalone(
    spark, example, damaged, tmp_path
):
    failures = null_order_id_counts(
        quality.quality_report(spark, example, from_database=damaged.database)
    )
    assert (failures["mart_ca"], failures["mart_topcity"], failures["int_sales"]) == (
        12,
        0,
        0,
    )
    exported = jobs.export_marts(
        spark, "no source is read", str(tmp_path), from_database=damaged.database
    )
    assert (
        exported.filter("mart = 'mart_ca' AND column_name = 'order_id'")
        .first()
        .null_count
        == 12
    )


def test_failed_checks_set_exit_code_in_strict_mode(spark, example, empty):
    assert main(["quality_report", example, "--strict"]) == EXIT_CHECKS_FAILED
    assert main(["quality_report", empty, "--strict"]) == 0


def test_resumed_refresh_reports_on_stored_marts_and_current_views(
    spark, damaged, tmp_path
):
    updated_dir = write_shop(
        tmp_path,
        {**WORKED_EXAMPLE, "raw_orders": [*WORKED_EXAMPLE["raw_orders"], (None, "c1")]},
    )
    summary = refresh_warehouse(
        spark, updated_dir, damaged, f"{tmp_path}/exports", run_id="monday"
    )
    counts = dict(summary.select("model", "row_count").collect())
    failures = null_order_id_counts(damaged.table("quality_report"))
    assert (counts["int_sales"], counts["int_delivery"], counts["mart_general"]) == (
        13,
        9,
        12,
    )
    assert (failures["mart_ca"], failures["mart_topcity"], failures["int_sales"]) == (
        12,
        0,
        1,
    )


def test_error_lists_missing_marts(spark, warehouse):
    for name in set(MARTS) - {"mart_ca", "mart_topcity"}:
        spark.sql(
            f"CREATE TABLE {warehouse.full_name(name)} (payment int) USING parquet"
        )
    with pytest.raises(SourceError, match="lacks mart_ca, mart_topcity$"):
        load_stored_marts(spark, warehouse.database)


def test_compare_builds_diffs_rows_including_duplicates(spark, warehouse):
    old = make_df(
        spark,
        [("a", 1)] * 3 + [(None, 2), (None, 3), ("b", 4)],
        "name string, amount int",
    )
    new = make_df(
        spark,
        [("a", 1), (None, 2), ("", 3), *[("B", 4)] * 2],
        "name string, amount int",
    )
    assert_same_rows(
        compare_builds({"things": old}, {"things": new}, warehouse),
        [("things", 2, 4, 3)],
    )
    expected_diff = [
        ("a", 1, 3, 1),
        (None, 3, 1, 0),
        ("b", 4, 1, 0),
        ("", 3, 0, 1),
        ("B", 4, 0, 2),
    ]
    assert_same_rows(warehouse.table("things_differences"), expected_diff)
    with pytest.raises(
        SourceError, match="only the new things has a column amount of type bigint"
    ):
        compare_builds(
            {"things": old},
            {"things": new.withColumn("amount", new.amount.cast("long"))},
            warehouse,
        )


def test_order_checksums_do_not_mask_changes(spark, warehouse):
    schema = "order_id string, city string, etat string"
    unchanged = [
        ("same", "a", "b"),
        (None, "a", "b"),
        *[("many copies", "a", "b")] * 50_000,
    ]
    removed = [
        ("moved", "a", None),
        ("cut", "ab", "c"),
        ("crossed", "a", "b"),
        ("crossed", "c", "d"),
        (None, None, ""),
    ]
    added = [
        ("moved", None, "a"),
        ("cut", "a", "bc"),
        ("crossed", "a", "d"),
        ("crossed", "c", "b"),
        (None, "", ""),
    ]
    old = make_df(spark, [*unchanged, *removed, ("tripled", "a", "b")], schema)
    new = make_df(
        spark, [*unchanged, *added, *[("tripled", "a", "b")] * 3], schema
    ).select("etat", "order_id", "city")
    assert_same_rows(
        compare_builds({"sales": old}, {"sales": new}, warehouse),
        [("sales", 50_003, 5, 7)],
    )
    expected_diff = [
        *((*row, 1, 0) for row in removed),
        *((*row, 0, 1) for row in added),
        ("tripled", "a", "b", 1, 3),
    ]
    assert_same_rows(warehouse.table("sales_differences"), expected_diff)


def test_compare_builds_does_not_shuffle_rows_of_unchanged_orders(spark, warehouse):
    old = spark.range(40_000).selectExpr(
        "md5(string(id DIV 4)) AS order_id", "sha2(string(id), 512) AS note", "id"
    )
    new = old.withColumn("note", F.when(F.col("id") % 400 > 0, F.col("note")))
    bytes_before = shuffled_bytes(spark)
    assert_same_rows(
        compare_builds({"sales": old}, {"sales": new}, warehouse),
        [("sales", 39_900, 100, 100)],
    )
    total_note_bytes = 2 * 40_000 * 128
    assert shuffled_bytes(spark) - bytes_before < total_note_bytes / 4


def test_incremental_marts_match_rebuild_after_interrupted_out_of_order_updates(
    spark, untidy, warehouse, tmp_path
):
    shop = Shop(spark, untidy)
    change_log = shop.source.read("raw_order_updates")
    with stopping_at("mart_ca_changes"):
        LiveMarts(shop, warehouse, YEAR_END).apply(
            change_log.filter("updated_at >= '2025-01-05'")
        )
    totals = jobs.incremental_warehouse(spark, untidy, warehouse.database)

    merged = apply_order_updates(
        shop.source.read("raw_orders"), latest_updates(change_log)
    )
    for name, df in (shop.source.read_all() | {"raw_orders": merged}).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_matches_sql_spec(totals, "materialize_marts", str(tmp_path))
    for mart in MARTS:
        assert_matches_sql_spec(
            spark.table(warehouse.full_name(mart)), mart, str(tmp_path)
        )
