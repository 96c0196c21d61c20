"""Test physical plan properties that matter at scale, such as column pruning, predicate pushdown and shuffle counts."""

import re
from unittest.mock import patch

import pytest

from comptoir import Shop, Source
from comptoir.plans.catalogue import JOBS
from comptoir.session import spooled
from tests.shops import EMPTY_SHOP, write_shop

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def plan_of(spark, untidy, capsys):
    def explain(job, source=untidy):
        JOBS[job](spark, source).explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan):
    schemas = re.findall(r"ReadSchema: struct<(.+)>", plan)
    return {
        field.split(":")[0]
        for schema in schemas
        for field in schema.split(",")
        if "_metadata" not in field
    }


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_salting_preserves_column_pruning(spark, untidy, plan_of, capsys):
    Shop(spark, untidy).sales.select("customer_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "_left_lane" in plan and "_right_lane" in plan
    assert columns_read(plan) == {"order_id", "customer_id", "product_id"}
    assert columns_read(plan_of("check_unique")) == {
        "order_id",
        "customer_id",
        "product_id",
        "copies",
    }


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_salting_preserves_predicate_pushdown(
    spark, untidy, plan_of, capsys, tmp_path, file_format
):
    for table, df in Source(spark, untidy).read_all().items():
        df.write.save(str(tmp_path / table), file_format)
    source = Source(spark, str(tmp_path), file_format)
    Shop(spark, source).sales.filter(
        "ordered_at > TIMESTAMP_NTZ '2024-12-01 00:00:00'"
    ).explain("formatted")
    sales_plan = capsys.readouterr().out
    check_plan = plan_of("check_not_null", source)
    assert "_left_lane" in sales_plan and re.search(
        r"PushedFilters:.*GreaterThan\(order_purchase_timestamp", sales_plan
    )
    assert "_left_lane" in check_plan and re.search(
        r"PushedFilters:.*IsNull\(order_delivered_timestamp", check_plan
    )


@pytest.mark.parametrize(
    "payments_of_first_order, is_salted", [(1, False), (150, True)]
)
def test_small_sample_fraction_alone_does_not_trigger_salting(
    plan_of, tmp_path, monkeypatch, payments_of_first_order, is_salted
):
    monkeypatch.setattr("comptoir.operators.skew._SAMPLE_BYTES", 1)
    monkeypatch.setattr("comptoir.operators.skew._MIN_SAMPLE_FRACTION", 0.1)
    tables = {
        "raw_orders": [(f"o{i}", f"c{i}") for i in range(5_000)],
        "raw_order_items": [(f"o{i // 3}", f"p{i}") for i in range(15_000)]
        + [("o0", "p0")] * 50,
        "raw_payments": [(f"o{i}",) for i in range(1, 5_000)]
        + [("o0",)] * payments_of_first_order,
    }
    assert (
        "_lane" in plan_of("int_sales", write_shop(tmp_path, {**EMPTY_SHOP, **tables}))
    ) == is_salted


def test_monthly_kpis_prune_unused_columns(plan_of):
    assert not columns_read(plan_of("monthly_kpis")) & {
        "customer_id",
        "order_status",
        "payment_type",
    }


def test_state_reports_prune_city_column(plan_of):
    assert "customer_city" not in columns_read(plan_of("delivery_performance"))


def test_orders_items_and_payments_are_shuffled_once_each(plan_of):
    plan = plan_of("payment_reconciliation")
    assert count_shuffles(plan) == 3
    assert plan.count("IsNotNull(order_id)") == 3


def test_tables_bucketed_by_order_id_join_without_shuffle(
    spark, untidy, warehouse, plan_of
):
    for table, df in (
        Source(spark, untidy)
        .read_all(["raw_orders", "raw_order_items", "raw_payments"])
        .items()
    ):
        df.write.bucketBy(2, "order_id").saveAsTable(warehouse.full_name(table))
    assert count_shuffles(plan_of("payment_reconciliation", warehouse.database)) == 0


@pytest.mark.parametrize(
    "job", ["stg_orders", "stg_order_items", "rfm_conventional", "approx_rfm_scores"]
)
def test_staging_and_applying_scores_do_not_shuffle(plan_of, job):
    assert count_shuffles(plan_of(job)) == 0


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("top_products"))


@pytest.mark.parametrize(
    "job",
    ["int_sales", "order_facts", "product_abc", "order_status_history", "revenue_cube"],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, job):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan_of(job)
    )


@pytest.mark.parametrize(
    "job, operator",
    [("frequent_category_sets", "itemsets"), ("products_bought_together", "pairs")],
)
def test_basket_mining_has_no_cross_join_in_any_step(plan_of, job, operator):
    def explain_and_spool(df):
        df.explain()
        return spooled(df)

    with patch(f"comptoir.operators.{operator}.spooled", explain_and_spool):
        plans = plan_of(job)
    assert plans.count("Physical Plan") > 3 and not re.search(
        "CartesianProduct|NestedLoop", plans
    )
