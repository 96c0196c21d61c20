"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and the corpus without negative labels.

The corpus is a mixture of good (positive) and bad (negative) texts. Given the fraction of positives, the class
*prior*, the loss on the negatives can be estimated as the loss on the corpus minus the prior times the loss on
the trusted texts. Training minimises this unbiased risk and applies a correction whenever the estimate turns
negative, which indicates overfitting (Kiryo et al., 2017). The prior is estimated from the whole corpus
(Garg et al., 2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.arrays import list_array, apply_text_udf
from comptoir.llm.corpus import sample_by_hash, sample_labels
from comptoir.llm.measures import TextMeasures
from comptoir.llm.tables import intermediate_tables
from comptoir.llm.words import Words

MAX_EXAMPLES = 30_000

# Each feature is a (numerator, denominator) ratio of measures, describing a text's form, not its topic or length.
FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_punctuation", "n_words"),
    ("n_digits", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_stuttered_words", "n_words"),
    ("n_unlettered_words", "n_words"),
)
# Added to each denominator to dampen the noisy ratios of very short texts.
_DENOMINATOR_SMOOTHING = {"n_words": 8, "word_chars": 40, "n_lines": 4}
_KNOT_QUANTILES = (0.5, 0.9, 0.99)
_MIN_FEATURE_SCALE = 0.02
_STEPS, _STEP_SIZE = 400, 0.1
# L2 regularisation: a constant term plus one inversely proportional to the sample size, to protect small samples.
_WEIGHT_DECAY, _DECAY_EXAMPLES = 1e-3, 5
_SCORE_BINS = 1_000


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over piecewise basis functions of each feature, with the estimated class prior."""

    knots: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float = 1.0

    @classmethod
    def undecided(cls, good: np.ndarray) -> QualityModel:
        """Create an untrained model that scores every text 0.5, with knots at quantiles of the positive examples."""
        good = good if len(good) else np.zeros((1, len(FEATURES)))
        knots = np.quantile(good, _KNOT_QUANTILES, axis=0)
        return cls(
            knots,
            np.maximum(good.std(axis=0), _MIN_FEATURE_SCALE),
            np.zeros(1 + len(FEATURES) + knots.size),
        )

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept and log-scaled hinge terms for each feature."""
        below_median = np.maximum(self.knots[0] - features, 0)
        hinges = [
            below_median,
            *(np.maximum(features - knot, 0) for knot in self.knots),
        ]
        return np.column_stack(
            [
                np.ones(len(features)),
                *(np.log1p(hinge / self.spread) for hinge in hinges),
            ]
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good."""
        return _sigmoid(self.terms(features) @ self.weights)


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a classifier on ``docs``, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    The weights are fitted on at most ``max_examples`` trusted and as many unlabelled texts; the prior is
    estimated from the whole corpus. Duplicate texts count once, and null ids are never trusted. With fewer than
    two trusted texts, training is skipped and every text scores 0.5.
    """
    features = apply_text_udf(
        lambda texts: _as_lists(extract_text_features(texts)), "text", "array<double>"
    )
    with intermediate_tables(docs.sparkSession) as store:
        labels = sample_labels(
            trusted.select("doc_id", F.lit(1).alias("label")), max_examples, store
        )
        examples = docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), features.alias("features")
        )
        examples = examples.join(labels, "doc_id", "left")
        corpus = store(
            examples.groupBy("text_hash", "features").agg(F.max("label").alias("label"))
        )
        good, unlabelled = (
            _sample_features(df, max_examples)
            for df in (corpus.filter(F.col("label") == 1), corpus)
        )
        model = QualityModel.undecided(good)
        if len(good) < 2:
            return model

        # Fit a ranker on half of the positives and hold out the other half to estimate the prior.
        ranker = _fit(model, good[::2], unlabelled, _logistic_loss_gradients)
        prior = estimate_prior(
            _compute_score_histogram(ranker.score(good[1::2])),
            _compute_corpus_histogram(corpus, ranker),
        )
    return _fit(
        replace(model, prior=prior), good, unlabelled, _non_negative_risk_gradients
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each text is good as ``output_col``, replacing any existing column of that name.

    Each row is scored independently on its full text only, including duplicate rows and rows with a null id.
    Empty and null texts are scored with all features set to zero. Empty input gives an empty result.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.score(extract_text_features(texts))),
        "text",
        "double",
    )
    return docs.withColumn(output_col, score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of :data:`FEATURES` per text."""
    measures = TextMeasures(Words(texts))
    return np.column_stack(
        [
            measures[num] / (measures[denom] + _DENOMINATOR_SMOOTHING[denom])
            for num, denom in FEATURES
        ]
    )


def estimate_prior(good_counts: np.ndarray, corpus_counts: np.ndarray) -> float:
    """Estimate the fraction of good texts in the corpus from score histograms of the positives and the corpus.

    At a threshold that only positives reach, the corpus tail fraction equals the prior times the tail fraction of
    the positives; at lower thresholds it is larger. The threshold with the lowest upper confidence bound is used.
    """
    good_tail, corpus_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (good_counts, corpus_counts)
    )
    is_valid = good_tail > 0
    margin = 1 / np.sqrt(good_counts.sum()) + 1 / np.sqrt(corpus_counts.sum())
    best_idx = np.argmin((corpus_tail[is_valid] + margin) / good_tail[is_valid])
    return float(
        min(corpus_tail[is_valid][best_idx] / good_tail[is_valid][best_idx], 1)
    )


_GradientFn = Callable[[np.ndarray, np.ndarray, float], tuple[np.ndarray, np.ndarray]]


def _logistic_loss_gradients(
    good: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the positive-versus-unlabelled logistic loss with respect to the logits."""
    return -prior * _sigmoid(-good), _sigmoid(unlabelled)


def _non_negative_risk_gradients(
    good: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unbiased logistic risk gradients, or corrective ones if the negative-class risk is below zero."""
    negative_class_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, good).mean()
    )
    if negative_class_risk < 0:
        return prior * _sigmoid(good), -_sigmoid(unlabelled)
    return np.full(len(good), -prior), _sigmoid(unlabelled)


def _fit(
    model: QualityModel,
    good: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: _GradientFn,
) -> QualityModel:
    """Fit the weights with Adam, using ``gradient_fn`` and a learning rate that decays linearly to zero."""
    design_matrices = model.terms(good), model.terms(unlabelled)
    weights, first_moment, second_moment = np.zeros((3, len(model.weights)))
    for step in range(1, _STEPS + 1):
        logit_grads = gradient_fn(
            *(matrix @ weights for matrix in design_matrices), model.prior
        )
        gradient = sum(
            grad @ matrix / len(matrix)
            for grad, matrix in zip(logit_grads, design_matrices)
        )
        gradient[1:] += (_WEIGHT_DECAY + _DECAY_EXAMPLES / len(good)) * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return replace(model, weights=weights)


def _sample_features(corpus: DataFrame, max_rows: int) -> np.ndarray:
    sample = sample_by_hash(corpus, F.col("text_hash"), max_rows).select("features")
    return _as_matrix(sample.toArrow()["features"].combine_chunks())


def _compute_corpus_histogram(corpus: DataFrame, model: QualityModel) -> np.ndarray:
    @F.arrow_udf("long")
    def score_bin(features: pa.Array) -> pa.Array:
        return pa.array(_bin_scores(model.score(_as_matrix(features))))

    counts = np.zeros(_SCORE_BINS + 1, np.int64)
    for bin_idx, count in corpus.groupBy(score_bin("features")).count().collect():
        counts[bin_idx] = count
    return counts


def _compute_score_histogram(scores: np.ndarray) -> np.ndarray:
    return np.bincount(_bin_scores(scores), minlength=_SCORE_BINS + 1)


def _bin_scores(scores: np.ndarray) -> np.ndarray:
    return (scores * _SCORE_BINS).astype(np.int64)


def _as_lists(features: np.ndarray) -> pa.Array:
    return list_array(features.ravel(), np.arange(len(features) + 1) * len(FEATURES))


def _as_matrix(feature_lists: pa.Array) -> np.ndarray:
    return feature_lists.flatten().to_numpy().reshape(-1, len(FEATURES))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
