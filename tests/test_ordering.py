"""Test distributed ranks, quantiles and value runs against non-distributed reference implementations."""

import random
from decimal import Decimal
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comptoir.operators.ordering import (
    SLICE,
    quantile_groups,
    top,
    with_running_total,
    with_slices,
)
from comptoir.operators.quantiles import distribution_stats
from comptoir.operators.runs import value_runs
from tests.comparing import assert_same_rows
from tests.shops import make_df


@pytest.fixture(autouse=True)
def tiny_slices(monkeypatch):
    monkeypatch.setattr("comptoir.operators.ordering.MIN_SLICE_ROWS", 4)


def tied_rows(num_rows):
    rng = random.Random(num_rows)
    names = [None, *(f"c{i}" for i in range(num_rows))][:num_rows]
    return [(name, rng.choice([1] * 7 + [2, 3, None, None, None])) for name in names]


@pytest.mark.parametrize("size", [0, 1, 3, 5, 6, 14, 503])
def test_quantile_groups_match_ntile(spark, size):
    df = make_df(spark, tied_rows(size), "name string, value int")
    sort_cols = [F.col("value"), -F.col("value") * F.lit(Decimal("0.25"))]
    ntiles = [
        F.ntile(5).over(Window.orderBy(col.asc_nulls_last(), F.asc_nulls_last("name")))
        for col in sort_cols
    ]
    groups = quantile_groups(df, sort_cols, F.col("name"), 5)
    assert_same_rows(df.select("name", *groups), df.select("name", *ntiles))


def test_tied_values_are_spread_across_slices(spark):
    sliced = with_slices(
        make_df(spark, tied_rows(4000), "name string, value int"), ["value", "name"]
    )
    assert sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 200


def test_running_total_is_exact_across_slices(spark):
    amounts = [
        Decimal(random.Random(seed).randrange(-(10**20), 10**21)) / 100
        for seed in range(200)
    ]
    amounts = [amount.quantize(Decimal("0.01")) for amount in amounts]
    df = make_df(spark, list(enumerate(amounts)), "name int, amount decimal(38,2)")
    running_totals = enumerate(accumulate(amounts))
    expected = [
        (i, amounts[i], i + 1, running_total, sum(amounts))
        for i, running_total in running_totals
    ]
    assert_same_rows(with_running_total(df, ["name"], "amount"), expected)


def test_top_ranks_without_gaps(spark):
    df = make_df(
        spark, [("b", 5), ("a", 5), ("c", 9), ("d", 1)], "name string, value int"
    )
    assert_same_rows(
        top(df, [F.desc("value"), "name"], 3), [(1, "c", 9), (2, "a", 5), (3, "b", 5)]
    )


def test_distribution_stats_match_numpy_interpolation(spark):
    values = [random.Random(seed).randrange(-3, 30) for seed in range(58)]
    rows = [("many", value) for value in values] + [
        ("many", None),
        ("one", 4),
        (None, None),
    ]
    assert_same_rows(
        distribution_stats(
            make_df(spark, rows, "name string, days bigint"),
            ["name"],
            "days",
            median=0.5,
            high=0.9,
        ),
        [
            (
                "many",
                59,
                58,
                float(np.mean(values)),
                *np.quantile(values, [0.5, 0.9]).tolist(),
            ),
            ("one", 1, 1, 4.0, 4.0, 4.0),
            (None, 1, 0, None, None, None),
        ],
    )


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.3, 1])
def test_value_runs_are_merged_across_slices(spark, change_rate):
    rng, events, value = random.Random(1), [], 0
    for i in range(900):
        value = (value + (rng.random() < change_rate)) % 3
        key = rng.choice(["busy", "busy", f"{rng.choice('az')}{i % 20}"])
        events.append((key, i // 7, i, value))

    expected = []
    for key, key_events in groupby(sorted(events), lambda event: event[0]):
        starts = [next(run) for _, run in groupby(key_events, lambda event: event[3])]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, run, start[3], start[1], end)
            for run, (start, end) in enumerate(zip(starts, ends), 1)
        ]

    df = make_df(
        spark,
        rng.sample(events, len(events)),
        "id string, at int, number int, state int",
    )
    assert_same_rows(value_runs(df, "id", "at", "number", "state"), expected)
