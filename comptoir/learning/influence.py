"""Feature importance for order value: the share of variance that each factor explains.

Log order value is modelled with one effect per level of each factor. Spark aggregates the orders for
every pair of factors, which gives sufficient statistics for least squares on the full model and on
every subset of factors. The highest-cardinality factor, normally the category, is also partialled
out in Spark (Frisch-Waugh-Lovell theorem), so its levels are never collected to the driver.

Factors are correlated, so importance is the Shapley value: a factor's gain in explained variance, averaged
over all orderings of the factors (Lindeman, Merenda and Gold, 1980). The results show association, not causation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.quoting import collection_literal
from comptoir.models.facts import payment_totals, with_category
from comptoir.operators.summaries import small_table
from comptoir.session import checkpoint

FACTORS = ("category", "price", "location", "payment_method", "installments", "season")
MISSING_LEVEL = "(missing)"

# Exclusive upper bounds of the buckets for an order's mean unit price.
_PRICE_BANDS = (20, 35, 50, 75, 100, 150, 250, 500)
_RANKING_SCHEMA = (
    "rank int, factor string, levels int, importance double, explained_alone double, explained_uniquely double, "
    "best_level string, best_lift double, worst_level string, worst_lift double, orders bigint"
)


def order_profiles(
    facts: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order with line items and a positive ``payment``, with a column for each of ``FACTORS``.

    Category and payment method come from the order's largest line item and payment. ``facts`` must include
    ``etat``, and ``payments`` must include the raw ``payment_installments``.
    """
    item_summary = items.groupBy("order_id").agg(
        F.avg("price").alias("mean_price"),
        F.max(F.struct("total_item_amount", "product_id"))["product_id"].alias(
            "product_id"
        ),
    )
    payment_summary = payment_totals(
        payments,
        payment_method=F.max(F.struct("payment", "typepaiement"))["typepaiement"],
        installments=F.max("payment_installments"),
    )
    price_band = F.when(
        F.col("mean_price") >= _PRICE_BANDS[-1], f"{_PRICE_BANDS[-1]} and over"
    )
    for low, high in zip((0, *_PRICE_BANDS), _PRICE_BANDS):
        price_band = price_band.when(F.col("mean_price") < high, f"{low} to {high}")
    orders = facts.join(item_summary, "order_id").join(
        payment_summary.filter(F.col("payment") > 0), "order_id"
    )
    return with_category(orders, products, like=items).select(
        "payment",
        "category",
        price_band.alias("price"),
        F.col("etat").alias("location"),
        "payment_method",
        "installments",
        F.monthname("ordered_at").alias("season"),
    )


def rank_factors(profiles: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Return one row per factor, ranked by ``importance``. The importances sum to the full model's R².

    ``explained_alone`` is the R² of the factor by itself, and ``explained_uniquely`` is the decrease when
    it is dropped from the full model. Lift is a level's order value as a multiple of the typical order
    value, holding other factors constant. It is shrunk towards 1 according to its uncertainty, so that
    a rare level is not ranked best or worst by chance. Nulls map to the level ``(missing)``.
    """
    log_value = F.log(F.col("payment").cast("double"))
    factor_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit(MISSING_LEVEL)).alias(name)
        for name in factors
    )
    marginals = checkpoint(
        profiles.groupBy(*factor_cols)
        .agg(
            F.count("*").alias("weight"),
            F.sum(log_value).alias("total"),
            F.sum(log_value * log_value).alias("squares"),
        )
        .groupingSets(
            [list(subset) for size in (1, 2) for subset in combinations(factors, size)],
            *factors,
        )
        .agg(*(F.sum(name).alias(name) for name in ("weight", "total", "squares")))
    )
    rows = []
    if not marginals.isEmpty():
        model = _AdditiveModel(marginals, factors)
        extremes = model.extremes()
        rows = sorted(
            (model.describe(name) | extremes[name] for name in factors),
            key=lambda row: -row["importance"],
        )
    return small_table(
        profiles.sparkSession,
        [{"rank": rank, **row} for rank, row in enumerate(rows, 1)],
        _RANKING_SCHEMA,
    )


class _AdditiveModel:
    """Least-squares regression on one-hot encoded factors, fitted from one-way and two-way marginal counts and sums.

    The matrices have an index for each level of every factor except the highest-cardinality one (``_widest``),
    plus a final index for the target. They hold cross-products centred on the overall means (``_overall``)
    and on the means within each level of the highest-cardinality factor (``_within``).
    """

    def __init__(self, marginals: DataFrame, factors: Sequence[str]) -> None:
        one_way = marginals.filter(F.size(F.array_compact(F.array(*factors))) == 1)
        self._level_counts = dict(
            zip(factors, one_way.agg(*map(F.count, factors)).first())
        )
        self._factors, self._widest = tuple(factors), max(
            factors, key=self._level_counts.get
        )
        totals = (
            one_way.dropna(subset=self._widest)
            .agg(*map(F.sum, ("weight", "total", "squares")))
            .first()
        )
        self._orders, self._total, sum_of_squares = totals

        low_cardinality_rows = marginals.filter(F.col(self._widest).isNull()).collect()
        keyed_rows = [
            ([(name, row[name]) for name in factors if row[name] is not None], row)
            for row in low_cardinality_rows
        ]
        self._levels = sorted(levels[0] for levels, _ in keyed_rows if len(levels) == 1)
        index_by_level = {level: index for index, level in enumerate(self._levels)}
        gram = np.zeros((len(index_by_level) + 1, len(index_by_level) + 1))
        gram[-1, -1] = sum_of_squares
        for levels, row in keyed_rows:
            i = index_by_level[levels[0]]
            j = index_by_level[levels[-1]]
            gram[i, j] = gram[j, i] = row.weight
            if i == j:
                gram[i, -1] = gram[-1, i] = row.total

        self._weights = np.diag(gram)[:-1]
        column_sums = np.append(self._weights, self._total)
        self._wide_levels = checkpoint(self._sums_by_widest(marginals))
        self._overall = gram - np.outer(column_sums, column_sums) / self._orders
        self._within = gram - self._between_wide_levels(len(column_sums))
        self._explained = cache(self._share_of_variance)

    def describe(self, factor: str) -> dict[str, object]:
        """Return the importance and explained variance statistics for one factor."""
        others = [name for name in self._factors if name != factor]
        gains = [
            [
                self._explained(frozenset({*subset, factor}))
                - self._explained(frozenset(subset))
                for subset in subsets
            ]
            for subsets in (
                combinations(others, size) for size in range(len(others) + 1)
            )
        ]
        return {
            "factor": factor,
            "levels": self._level_counts[factor],
            "importance": float(
                np.mean([np.mean(gains_for_size) for gains_for_size in gains])
            ),
            "explained_alone": gains[0][0],
            "explained_uniquely": gains[-1][0],
            "orders": self._orders,
        }

    def extremes(self) -> dict[str, dict[str, object]]:
        """Return each factor's best and worst level and their lifts, after empirical Bayes shrinkage."""
        effect, weight = F.col("effect"), F.col("weight")
        noise_var = (
            max(1 - self._explained(frozenset(self._factors)), 0)
            * float(self._overall[-1, -1])
            / self._orders
        )
        effects = self._level_effects()
        signal_var = (
            F.sum(weight * effect * effect) - noise_var * F.count("*")
        ) / self._orders
        prior_weights = {
            name: noise_var / max(var, 1e-9)
            for name, var in effects.groupBy("factor").agg(signal_var).collect()
        }
        lift = F.exp(
            effect
            * weight
            / (
                weight
                + collection_literal(prior_weights, "map<string,double>")[
                    F.col("factor")
                ]
            )
        )
        sort_key = F.struct(lift, "level")
        return {
            name: dict(
                zip(
                    ("best_lift", "best_level", "worst_lift", "worst_level"),
                    (*best, *worst),
                )
            )
            for name, best, worst in effects.groupBy("factor")
            .agg(F.max(sort_key), F.min(sort_key))
            .collect()
        }

    def _sums_by_widest(self, marginals: DataFrame) -> DataFrame:
        """Return the ``weight`` and sparse vector of ``sums`` for each ``level`` of the highest-cardinality factor."""

        def lookup_level_index(factor: str) -> Column:
            index_by_level = {
                level: i
                for i, (name, level) in enumerate(self._levels)
                if name == factor
            }
            return F.try_element_at(
                collection_literal(index_by_level, "map<string,int>"), F.col(factor)
            )

        index = F.coalesce(*map(lookup_level_index, self._factors))
        entry = F.struct(
            F.coalesce(index, F.lit(len(self._levels))).alias("place"),
            F.when(index.isNull(), F.col("total"))
            .otherwise(F.col("weight"))
            .alias("sum"),
        )
        by_level = marginals.dropna(subset=self._widest).groupBy(
            F.col(self._widest).alias("level")
        )
        return by_level.agg(
            F.max("weight").alias("weight"), F.collect_list(entry).alias("sums")
        )

    def _between_wide_levels(self, size: int) -> np.ndarray:
        pairs = self._wide_levels.withColumn("a", F.explode("sums")).withColumn(
            "b", F.explode("sums")
        )
        cross_product = F.sum(F.col("a.sum") * F.col("b.sum") / F.col("weight"))
        between = np.zeros((size, size))
        for i, j, value in (
            pairs.groupBy("a.place", "b.place").agg(cross_product).collect()
        ):
            between[i, j] = value
        return between

    def _level_effects(self) -> DataFrame:
        """Return the full-model ``effect`` of every ``level``, centred on the weighted mean of its ``factor``."""
        _, effects, _ = self._solve(frozenset(self._factors))
        coefficients = collection_literal([*(-effects).tolist(), 1.0], "array<double>")
        residual = F.aggregate(
            "sums",
            F.lit(0.0),
            lambda acc, entry: acc + entry["sum"] * coefficients[entry["place"]],
        )
        effect = (
            residual / F.col("weight")
            - float(self._total - effects @ self._weights) / self._orders
        )
        high_cardinality_df = self._wide_levels.select(
            F.lit(self._widest).alias("factor"),
            "level",
            "weight",
            effect.alias("effect"),
        )

        means = dict.fromkeys(self._factors, 0.0)
        for (name, _), level_effect, weight in zip(
            self._levels, effects, self._weights
        ):
            means[name] += level_effect * weight / self._orders
        low_cardinality_rows = [
            {
                "factor": name,
                "level": level,
                "weight": weight,
                "effect": level_effect - means[name],
            }
            for (name, level), level_effect, weight in zip(
                self._levels, effects, self._weights
            )
        ]
        schema = "factor string, level string, weight double, effect double"
        return high_cardinality_df.union(
            small_table(high_cardinality_df.sparkSession, low_cardinality_rows, schema)
        )

    def _share_of_variance(self, factors: frozenset[str]) -> float:
        total_sum_of_squares = self._overall[-1, -1]
        if math.isclose(total_sum_of_squares / self._orders, 0, abs_tol=1e-12):
            return 0.0
        gram, effects, indices = self._solve(factors)
        return float(
            1 - (gram[-1, -1] - effects @ gram[indices, -1]) / total_sum_of_squares
        )

    def _solve(
        self, factors: frozenset[str]
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Solve the normal equations for ``factors``, returning the Gram matrix, level effects and their indices."""
        gram = self._within if self._widest in factors else self._overall
        indices = [
            index for index, (factor, _) in enumerate(self._levels) if factor in factors
        ]
        # A factor's indicators sum to one and are collinear, so a tiny ridge penalty is needed for a unique solution.
        ridge = 1e-10 * self._orders * np.eye(len(indices))
        return (
            gram,
            np.linalg.solve(gram[np.ix_(indices, indices)] + ridge, gram[indices, -1]),
            indices,
        )
