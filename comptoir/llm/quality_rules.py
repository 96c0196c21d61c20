"""Heuristic quality filtering as a short-circuit cascade.

A text is rejected if it fails any rule, so rule order affects the cost but never which texts are kept.
The rules are profiled on a sample to measure their cost and which texts they reject. They are then ordered by
rejections per second, and each is evaluated only on the texts that passed all earlier rules.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comptoir.llm.arrays import list_array, apply_text_udf, struct_array
from comptoir.llm.measures import TextMeasures
from comptoir.llm.tables import with_struct_fields
from comptoir.llm.words import Words

SAMPLE_ROWS = 2_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


class Rule(NamedTuple):
    """A named predicate; ``rejects`` maps text measures to a boolean mask of the rejected texts."""

    name: str
    rejects: Callable[[TextMeasures], np.ndarray]


# The rules are based on Rae et al. (2021), with thresholds loose enough for ordinary prose to pass.
RULES = (
    Rule("too_short", lambda m: m["n_words"] < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"],
    ),
    Rule("repeated_lines", lambda m: m.ratio("n_dup_lines", "n_lines") > 0.7),
    Rule("stutter", lambda m: m.ratio("n_stuttered_words", "n_words") > 0.3),
    Rule("short_words", lambda m: m.ratio("word_chars", "n_words") < 2),
    Rule("long_words", lambda m: m.ratio("word_chars", "n_words") > 15),
    Rule("symbols", lambda m: m.ratio("n_symbols", "n_words") > 0.2),
    Rule("few_letters", lambda m: m.ratio("n_unlettered_words", "n_words") > 0.3),
    Rule("shouting", lambda m: m.ratio("n_capitals", "word_chars") > 0.3),
    Rule("bullet_list", lambda m: m.ratio("n_bullet_lines", "n_lines") > 0.9),
    Rule(
        "teasers",
        lambda m: (m["n_ellipsis_lines"] > 2)
        & (m.ratio("n_ellipsis_lines", "n_lines") > 0.3),
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report`` to every row, including rejected ones.

    ``rejected_by`` names the first rule in the cascade that rejects the text. Rule order depends on timings, so it
    can vary between runs when a text fails several rules. Each row is evaluated independently on its full text,
    including duplicate rows and rows with a null id. Empty and null texts count as too short. Added columns
    replace existing columns of the same name. Empty input gives an empty result.
    """
    cascade = order_rules(rules, *profile_rules(docs, rules, report, sample_rows))
    rule_names = pa.array([*(rule.name for rule in cascade), None], pa.string())

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        measures = TextMeasures(Words(texts))
        reported = measures.take(report)
        passing = np.arange(len(texts))
        failed_rule = np.full(len(texts), len(cascade))
        for rule_idx, rule in enumerate(cascade):
            if len(passing) and (rejected := rule.rejects(measures)).any():
                failed_rule[passing[rejected]] = rule_idx
                passing = passing[~rejected]
                measures = measures.of_texts(~rejected)
        return struct_array(
            **reported,
            kept=failed_rule == len(cascade),
            rejected_by=rule_names.take(failed_rule),
        )

    fields = [
        *(f"{name} long" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_struct_fields(
        docs, apply_text_udf(evaluate_rules, "text", ", ".join(fields))
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-rule rejection matrix and CPU seconds per rule for at most ``sample_rows`` sampled texts.

    The measures in ``report`` are precomputed, so they are excluded from the rule timings.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        base_measures = TextMeasures(Words(texts))
        base_measures.take(["n_words", *report])
        rejected = np.zeros((len(texts), len(rules)), bool)
        seconds = np.zeros((len(texts), len(rules)))
        for rule_idx, rule in enumerate(rules):
            measures = base_measures.of_texts(np.ones(len(texts), bool))
            start_time = time.thread_time()
            rejected[:, rule_idx] = rule.rejects(measures)
            seconds[:, rule_idx] = (time.thread_time() - start_time) / len(texts)
        offsets = np.arange(len(texts) + 1) * len(rules)
        return struct_array(
            rejected=list_array(rejected.ravel(), offsets),
            seconds=list_array(seconds.ravel(), offsets),
        )

    sample = (
        docs.select("text")
        .sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
        .limit(sample_rows)
    )
    profile_col = apply_text_udf(
        profile_batch, "text", "rejected array<boolean>, seconds array<double>"
    )
    profiles = [row[0] for row in sample.repartition(1).select(profile_col).collect()]
    shape = (len(profiles), len(rules))
    rejected = np.array([row.rejected for row in profiles], bool).reshape(shape)
    return rejected, np.array([row.seconds for row in profiles]).reshape(shape).sum(
        axis=0
    )


def order_rules(
    rules: Sequence[Rule], rejected: np.ndarray, seconds: np.ndarray
) -> list[Rule]:
    """Order the rules greedily by rejections per second among the texts that are still passing.

    Rejection counts are smoothed by 0.5, so rules that reject nothing are ordered by increasing cost.
    """
    remaining, ordered = list(range(len(rules))), []
    while remaining:
        rejections_per_second = (rejected.sum(axis=0) + 0.5) / np.maximum(seconds, 1e-9)
        best_idx = max(remaining, key=rejections_per_second.__getitem__)
        remaining.remove(best_idx)
        ordered.append(rules[best_idx])
        rejected = rejected[~rejected[:, best_idx]]
    return ordered
