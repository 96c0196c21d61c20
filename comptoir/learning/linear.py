"""Generalised linear models, fitted by MLlib and applied as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.quoting import collection_literal
from comptoir.session import checkpoint

MONTHS = range(1, 13)

_INVERSE_LINKS = {
    "gaussian": lambda score: score,
    "poisson": lambda score: F.exp(F.least(score, F.lit(50.0))),
    "binomial": lambda score: 1 / (1 + F.exp(-score)),
}


@dataclass(frozen=True)
class LinearModel:
    """A fitted GLM with an intercept, a slope per numeric feature and an effect per level of each factor."""

    family: str
    intercept: float
    slopes: Mapping[str, float]
    effects: Mapping[str, Mapping[int, float]]

    def prediction(self) -> Column:
        """Build the prediction expression from the model's feature columns. Null and unseen levels have no effect."""
        score = F.lit(self.intercept)
        for name, slope in self.slopes.items():
            score += F.col(name) * slope
        for name, level_effects in self.effects.items():
            effect_map = collection_literal(level_effects, "map<string,double>")
            score += F.zeroifnull(
                F.try_element_at(effect_map, F.col(name).cast("string"))
            )
        return _INVERSE_LINKS[self.family](score)


def fit_linear_model(
    cells: DataFrame,
    family: str,
    numeric_cols: Sequence[str],
    factors: Mapping[str, range] | None = None,
    prior_weight: float = 1.0,
) -> LinearModel | None:
    """Fit a GLM to aggregated cells with a mean ``label`` and a ``weight``. Return None if there are no cells.

    ``family`` is ``gaussian``, ``poisson`` or ``binomial``. ``factors`` are categorical columns with a fixed range
    of levels, such as months. An L2 penalty equivalent to ``prior_weight`` rows shrinks the coefficients
    towards zero, which prevents overfitting on rare levels and small datasets.
    """
    cells, factors = checkpoint(cells), factors or {}
    total_weight, min_label, max_label = cells.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if not total_weight:
        return None
    if min_label == max_label:
        return LinearModel("gaussian", float(min_label), {}, {})

    indicators = [_one_hot_encode(name, levels) for name, levels in factors.items()]
    features = array_to_vector(
        F.concat(
            F.array(*(F.col(name).cast("double") for name in numeric_cols)), *indicators
        )
    )
    penalty = prior_weight / total_weight
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty, tol=1e-3
    )
    model = regression.fit(cells.select(features.alias("features"), "label", "weight"))

    coefficients = iter(model.coefficients.toArray().tolist())
    slopes = {name: next(coefficients) for name in numeric_cols}
    effects = {
        name: {level: next(coefficients) for level in levels}
        for name, levels in factors.items()
    }
    return LinearModel(family, model.intercept, slopes, effects)


def _one_hot_encode(factor: str, levels: range) -> Column:
    known_levels = collection_literal(list(levels), "array<int>")
    return F.transform(
        known_levels, lambda level: level.eqNullSafe(F.col(factor)).cast("double")
    )
