"""Test data quality checks on arbitrary tables and with custom suites."""

import pytest

from comptoir.plans import quality as jobs
from comptoir.quality.checks import (
    Check,
    check_accepted_values,
    check_expression,
    check_not_null,
    check_unique,
)
from comptoir.quality.quarantine import quarantine
from comptoir.quality.report import quality_report
from comptoir.quality.suite import build_checks, parse_suite
from tests.comparing import assert_same_rows
from tests.shops import EMPTY_SHOP, make_df, write_shop

SUITE = """
[pets]
not_null = ["name", "legs"]
unique = ["name"]
accepted_values.legs = [2, 4]
expression.legs = "legs % 2 = 0"
"""


@pytest.fixture
def pets(spark):
    rows = [("rex", 4), ("rex", 3), ("Rex", 3), ("", 2), (None, None), (None, 8)]
    return make_df(spark, rows, "name string, legs int")


def test_nulls_fail_only_not_null_check(pets):
    assert_same_rows(check_not_null(pets, "name"), [(None, None), (None, 8)])
    assert_same_rows(check_unique(pets, "name"), [("rex", 2)])
    assert_same_rows(check_accepted_values(pets, "legs", [2, 4]), [(3, 2), (8, 1)])
    assert_same_rows(
        check_accepted_values(pets, "legs", []), [(2, 1), (3, 2), (4, 1), (8, 1)]
    )
    assert_same_rows(check_expression(pets, "legs % 2 = 0"), [("rex", 3), ("Rex", 3)])


def test_report_failure_counts_match_individual_checks(pets):
    assert_same_rows(
        quality_report({"pets": pets}, parse_suite(SUITE)).select(
            "check_name", "target", "failures"
        ),
        [
            ("not_null", "name", 2),
            ("not_null", "legs", 1),
            ("unique", "name", 1),
            ("accepted_values", "legs", 2),
            ("expression", "legs", 2),
        ],
    )


def test_check_error_does_not_abort_other_checks(pets):
    checks = build_checks(
        {
            "pets": {
                "not_null": ["tail"],
                "expression": {"name": "name <<", "legs": "legs > 0"},
            },
            "plants": {"unique": ["name"]},
        }
    )
    assert_same_rows(
        quality_report({"pets": pets}, checks).select(
            "model", "target", "failures", "should_error"
        ),
        [
            ("pets", "legs", 0, False),
            ("pets", "tail", None, True),
            ("pets", "name", None, True),
            ("plants", "name", None, True),
        ],
    )


@pytest.mark.parametrize("kind", ["not_nul", "expression"])
def test_invalid_check_definition_is_rejected(kind):
    with pytest.raises(ValueError, match=kind):
        Check("pets", kind, "name")


def test_quarantine_stores_each_row_once_with_all_failure_reasons(pets, warehouse):
    for _ in range(2):
        quarantine({"pets": pets}, warehouse, parse_suite(SUITE))
    assert_same_rows(warehouse.table("pets_clean"), [("", 2)])
    assert_same_rows(
        warehouse.table("pets_quarantine"),
        [
            ("rex", 4, "unique:name"),
            ("rex", 3, "accepted_values:legs,expression:legs,unique:name"),
            ("Rex", 3, "accepted_values:legs,expression:legs"),
            (None, None, "not_null:legs,not_null:name"),
            (None, 8, "accepted_values:legs,not_null:name"),
        ],
    )


def test_checks_do_not_materialize_ten_billion_row_join_fanout(spark, tmp_path):
    fanout_tables = {
        "raw_order_items": [("o1",)] * 100_000,
        "raw_payments": [("o1",)] * 100_000,
    }
    source_dir = write_shop(
        tmp_path, {**EMPTY_SHOP, "raw_orders": [("o1", "c1")], **fanout_tables}
    )
    failures = {
        row[:3]: row.failures
        for row in jobs.quality_report(spark, source_dir).collect()
    }
    assert (
        failures["int_sales", "not_null", "product_id"],
        failures["mart_ca", "not_null", "payment"],
    ) == (10**10, 0)
    assert_same_rows(jobs.check_unique(spark, source_dir), [("c1", 10**10)])
