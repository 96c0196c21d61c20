"""Tests for money, date and SQL quoting expressions."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as trials

from comptoir.functions.dates import days_between, truncate_to_hour, truncate_to_month
from comptoir.functions.money import amount_sql, ratio
from comptoir.functions.quoting import collection_literal, quoted, to_sql_literal
from tests.sessions import settings
from tests.shops import ts, make_df


def spark_amounts(spark, values):
    doubles_df = make_df(spark, [(value,) for value in values], "x double")
    return [row[0] for row in doubles_df.selectExpr(amount_sql("x")).collect()]


def expected_amounts(values):
    return [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]


def test_half_cents_and_adjacent_floats_match_decimal_rounding(spark):
    thousandths = [
        *range(-3_000, 3_000),
        *range(123_456_000, 123_458_000),
        *range(99_999_998_000, 99_999_999_995),
    ]
    values = [
        value
        for n in thousandths
        for value in (
            math.nextafter(n / 1000, target) for target in (-1e9, n / 1000, 1e9)
        )
    ]
    assert spark_amounts(spark, values) == expected_amounts(values)


@trials(max_examples=10, deadline=None, database=None)
@given(strategies.lists(strategies.floats(-99_999_999.99, 99_999_999.99), min_size=50))
def test_arbitrary_amounts_match_decimal_rounding(spark, values):
    assert spark_amounts(spark, values) == expected_amounts(values)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_non_finite_amounts_become_null_and_overflow_raises(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert spark_amounts(spark, [math.nan, math.inf, -math.inf, None]) == [None] * 4
        for overflow_value in (99_999_999.995, -1e300):
            with pytest.raises(Exception, match="Amount does not fit"):
                spark_amounts(spark, [overflow_value])


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    pairs_df = make_df(spark, [(1, 4), (1, 0), (1, None)], "a int, b int")
    assert [row[0] for row in pairs_df.select(ratio("a", "b")).collect()] == [
        0.25,
        None,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_date_arithmetic_ignores_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = make_df(
            spark,
            [(ts("2024-03-09 23:50"), ts("2024-03-10 02:30"))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        result = timestamps_df.select(
            days_between("a", "b"), truncate_to_hour("b"), truncate_to_month("b")
        ).first()
    assert result == (1, ts("2024-03-10 02:00"), date(2024, 3, 1))


def test_quoting_preserves_special_characters(spark):
    text = 'it\'s a \\ `name` "é"'
    row = (
        spark.sql(f"SELECT {to_sql_literal(text)} AS {quoted(text)}")
        .select("*", collection_literal([text], "array<string>"))
        .first()
    )
    assert (row[text], row[1]) == (text, [text])
