"""Toxicity scoring with a weighted lexicon, fuzzy matching and a context window around each hit.

The lexicon is either trained on labelled documents or supplied by the caller. Hits in quotes or reported speech are
down-weighted, and hits addressed to someone are up-weighted. The score is the probability that any top hit is abusive.
"""

from __future__ import annotations

import math
import string
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.arrays import (
    binary_array,
    iter_block_ranges,
    counts_to_offsets,
    broadcast_with_code,
    apply_text_udf,
    concat_ranges,
    find_run_offsets,
    struct_array,
)
from comptoir.llm.corpus import sample_labels, text_or_empty
from comptoir.llm.lexicon import MAX_TERM_CHARS, Lexicon
from comptoir.llm.superminhash import sketch
from comptoir.llm.tables import Store, intermediate_tables, with_struct_fields
from comptoir.llm.words import CachedWordFunction, Words, byte_class, in_class

MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000
MAX_ORDINARY_WORDS = 200_000
CONTEXT_WORDS = 5

# English, German, French and Spanish cues for direct address and for reporting or discussing speech.
SECOND_PERSON_WORDS = "you your yours yourself youre du dich dir dein deine tu toi vous tú eres usted".split()
REPORTING_WORDS = """said says wrote writes called calls quote quoted quotes word words term slur insult
    sagte schrieb nannte wort dit écrit traité mot insulte dijo escribió llamó palabra insulto""".split()

# Digits and symbols substituted for letters in obfuscated words.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_LETTERS = byte_class(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_LEETSPEAK_SYMBOLS = byte_class(b"@$!*")
# Default weight multipliers at edit distances 0, 1 and 2. Training adjusts them from labelled misspellings.
_EDIT_DISTANCE_WEIGHTS = np.array([1.0, 0.85, 0.6])
# Weight multipliers for quoted and reported hits, and the odds multiplier for hits addressed to someone.
_QUOTED = 0.3
_REPORTED = 0.6
_ADDRESSED_ODDS = 3.0
_TOP_K_HITS = 3
# Above this word count, an isolated or misspelled hit is proportionally more likely to be a false positive.
_TYPICAL_WORD_COUNT = 200
# Priors: the number of toxic terms in the vocabulary, and the ratio of toxic to clean texts containing a term.
_EXPECTED_TERMS, _EXPECTED_ODDS = 100, 30
_MIN_WEIGHT = 0.03
# Pseudo-count of toxic single-hit examples, which smooths the calibration factor towards 1.
_PRIOR_SINGLE_HITS = 5
_BLOCK_BYTES = 4 << 20
_WORD_COUNT_SCHEMA = "word string, toxic long, clean long"


class ToxicityModel:
    """Term weights at edit distances 0, 1 and 2, plus an allowlist of ordinary words that resemble a term.

    ``trust`` is a calibration factor for potential false positives: misspelled hits and isolated hits.
    """

    trust = 1.0

    def __init__(
        self,
        weights: Mapping[str, Sequence[float]],
        ordinary_words: Collection[str] = (),
    ) -> None:
        self.lexicon = Lexicon(list(weights))
        self.weights = np.array(list(weights.values())).reshape(
            -1, len(_EDIT_DISTANCE_WEIGHTS)
        )
        self.ordinary_words = pa.array(sorted(ordinary_words), pa.string())

    @classmethod
    def of_terms(
        cls, term_weights: Mapping[str, float], ordinary_words: Collection[str] = ()
    ) -> ToxicityModel:
        """Build a model from lowercase terms, each mapped to the probability that a text containing it is toxic."""
        return cls(
            {
                term: weight * _EDIT_DISTANCE_WEIGHTS
                for term, weight in term_weights.items()
            },
            ordinary_words,
        )

    def strengths(self, words: pa.Array) -> pa.Array:
        """Return the highest matching term weight for each word, or zero if it is unmatched or allowlisted."""
        word_idx, term_idx, distance = self.lexicon.matches(words)
        max_weights = np.zeros(len(words))
        np.maximum.at(max_weights, word_idx, self.weights[term_idx, distance])
        return pc.if_else(pc.is_in(words, self.ordinary_words), 0.0, max_weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, the hit count ``n_hits`` and the quoted hit count ``n_quoted``.

    Each row is scored independently on its full text, even if it is a duplicate or has no id. Texts without hits,
    including empty and null ones, score 0. Existing columns with these names are replaced. Empty input gives empty output.
    """
    broadcast_scorer = broadcast_with_code(
        docs.sparkSession, CachedWordFunction(model.strengths)
    )
    terms = pa.array(model.lexicon.terms, pa.string())
    calibration = model.trust

    def score_block(texts: pa.Array) -> pa.Array:
        words = _NormalizedWords(texts)
        probs = broadcast_scorer.value(words.spellings).to_numpy()
        hits = np.flatnonzero(probs)
        probs = probs[hits]
        text_idx = words.text_of[hits]
        is_quoted = words.are_quoted(hits)
        hit_words = words.spellings.take(hits)
        is_exact = pc.is_in(hit_words, terms).to_numpy(zero_copy_only=False)
        is_confident = is_exact & (
            np.bincount(text_idx[is_exact], minlength=len(texts))[text_idx] > 1
        )
        length_penalty = np.maximum(
            np.diff(words.bounds)[text_idx] / _TYPICAL_WORD_COUNT, 1
        )
        probs = np.select(
            [
                is_quoted,
                words.are_near(hits, SECOND_PERSON_WORDS),
                words.are_near(hits, REPORTING_WORDS),
                is_confident,
            ],
            [
                probs * _QUOTED,
                _scale_odds(probs, _ADDRESSED_ODDS),
                probs * _REPORTED,
                probs,
            ],
            _scale_odds(probs, 1 / length_penalty) * calibration,
        )
        word_ids = hit_words.dictionary_encode().indices.to_numpy()
        return struct_array(
            score=_combine_hit_probabilities(probs, word_ids, text_idx, len(texts)),
            n_hits=np.bincount(text_idx, minlength=len(texts)),
            n_quoted=np.bincount(text_idx[is_quoted], minlength=len(texts)),
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            score_block,
            "text",
            "score double, n_hits long, n_quoted long",
            _BLOCK_BYTES,
        ),
    )


def _scale_odds(probs: np.ndarray, factor: np.ndarray | float) -> np.ndarray:
    return probs * factor / (probs * factor + 1 - probs)


def _combine_hit_probabilities(
    probs: np.ndarray, word_ids: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Combine each text's top-k distinct words with a noisy-OR, so weak hits do not accumulate in long texts."""
    order = np.lexsort((-probs, text_idx))
    _, first_idx = np.unique(
        text_idx[order] * len(order) + word_ids[order], return_index=True
    )
    order = order[np.sort(first_idx)]
    top_hits = order[
        concat_ranges(0, np.diff(find_run_offsets(text_idx[order]))) < _TOP_K_HITS
    ]
    clean_probs = np.ones(num_texts)
    np.multiply.at(clean_probs, text_idx[top_hits], 1 - probs[top_hits])
    return 1 - clean_probs


class _NormalizedWords(Words):
    """Lowercase alphanumeric tokens. A single leetspeak symbol between two letters is treated as a letter."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
        super().__init__(
            pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N}\x00-\x7f]", " ")
        )

    @cached_property
    def in_word(self) -> np.ndarray:
        is_letter = in_class(self.data, _LETTERS).copy()
        is_inner_symbol = (
            in_class(self.data, _LEETSPEAK_SYMBOLS)
            & np.roll(is_letter, 1)
            & np.roll(is_letter, -1)
        )
        boundary_idx = np.concatenate([self.text_bounds - 1, self.text_bounds])
        is_inner_symbol[
            boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(is_letter))]
        ] = False
        return is_letter | is_inner_symbol

    @cached_property
    def spellings(self) -> pa.Array:
        """The words with leetspeak characters mapped back to letters."""
        data = np.frombuffer(
            self.data[self.in_word].tobytes().translate(_LEETSPEAK_TABLE), np.uint8
        )
        return binary_array(data, counts_to_offsets(self.ends - self.starts)).view(
            pa.string()
        )

    def are_near(self, hits: np.ndarray, cue_words: list[str]) -> np.ndarray:
        """Return whether each hit is within ``CONTEXT_WORDS`` words of a cue word in the same text."""
        text_idx = self.text_of[hits, None]
        window = hits[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
        window = window.clip(self.bounds[text_idx], self.bounds[text_idx + 1] - 1)
        is_cue = pc.is_in(self.spellings.take(window.ravel()), pa.array(cue_words))
        return is_cue.to_numpy(zero_copy_only=False).reshape(window.shape).any(axis=1)

    def are_quoted(self, hits: np.ndarray) -> np.ndarray:
        """Return whether each hit is between a pair of quotation marks on its line, or on a line starting with ``>``."""
        hit_offsets = self.starts[hits]
        line_offsets = np.sort(
            np.concatenate(
                [self.text_bounds, np.flatnonzero(self.data == ord("\n")) + 1]
            )
        )
        line_idx = np.searchsorted(line_offsets, hit_offsets, "right") - 1
        quote_offsets = np.flatnonzero(self.data == ord('"'))
        start_rank, hit_rank, end_rank = np.searchsorted(
            quote_offsets,
            [line_offsets[line_idx], hit_offsets, line_offsets[line_idx + 1]],
        )
        return ((hit_rank - start_rank) % 2 == 1) & (end_rank > hit_rank) | (
            self.data[line_offsets[line_idx]] == ord(">")
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_ordinary_words: int = MAX_ORDINARY_WORDS,
) -> ToxicityModel:
    """Learn a lexicon from at most ``max_examples`` documents with a ``label`` of 1 for toxic or 0 for clean.

    A word becomes a term if its association with toxic texts is unlikely to be random. The other two limits bound
    the model size. Exact and near duplicates count once, since they would make their rare words look toxic.
    Unless both classes have examples, the lexicon is empty and every text scores 0.
    """
    with intermediate_tables(docs.sparkSession) as materialize:
        texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        examples = _deduplicate_examples(
            materialize(
                texts.join(sample_labels(labels, max_examples, materialize), "doc_id")
            ),
            materialize,
        )
        word_counts = examples.select("text", F.col("label") > 0).mapInArrow(
            _count_words, _WORD_COUNT_SCHEMA
        )
        vocabulary = materialize(
            word_counts.groupBy("word").agg(
                F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
            )
        )
        term_weights = _select_terms(vocabulary, max_terms)
        fuzzy_matches = materialize(
            _find_fuzzy_matches(vocabulary, Lexicon(list(term_weights)))
        )
        model = _fit_misspelling_weights(
            term_weights, fuzzy_matches, max_ordinary_words
        )
        model.trust = _estimate_single_hit_calibration(score_toxicity(examples, model))
    return model


def _estimate_single_hit_calibration(scored: DataFrame) -> float:
    """Return the smoothed ratio of observed to expected toxic examples among those with one strong hit, capped at 1."""
    single_hit_score = F.when(
        (F.col("n_hits") == 1) & (F.col("score") >= 0.5), F.col("score")
    )
    observed, expected = scored.agg(
        F.count_if(single_hit_score.isNotNull() & (F.col("label") > 0)),
        F.sum(single_hit_score),
    ).first()
    return min(
        (observed + _PRIOR_SINGLE_HITS) / ((expected or 0) + _PRIOR_SINGLE_HITS), 1.0
    )


def _deduplicate_examples(examples: DataFrame, materialize: Store) -> DataFrame:
    """Keep examples with the smallest id in all their MinHash buckets. The id set is bounded, so it is safe to broadcast."""
    num_bands = 8
    doc_buckets = examples.select(
        "doc_id",
        F.explode(sketch("text", 2, num_bands, rows=3)["buckets"]).alias("bucket"),
    )
    bucket_min_ids = doc_buckets.groupBy("bucket").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = materialize(
        bucket_min_ids.groupBy("doc_id").count().filter(F.col("count") >= num_bands)
    )
    return examples.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in the toxic and clean texts of each block."""
    for texts, is_toxic in (batch.columns for batch in batches):
        for start, end in iter_block_ranges(
            pc.binary_length(texts).to_numpy(), _BLOCK_BYTES
        ):
            words = _NormalizedWords(texts[start:end])
            encoded = words.spellings.dictionary_encode()
            packed_pairs = np.sort(words.text_of << 32 | encoded.indices.to_numpy())
            text_idx, word_ids = np.divmod(
                packed_pairs[find_run_offsets(packed_pairs)[:-1]], 1 << 32
            )
            toxic_mask = is_toxic[start:end].to_numpy(zero_copy_only=False)[text_idx]
            toxic_counts = np.bincount(
                word_ids[toxic_mask], minlength=len(encoded.dictionary)
            )
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "toxic": toxic_counts,
                    "clean": np.bincount(word_ids) - toxic_counts,
                }
            )


def _select_terms(vocabulary: DataFrame, max_terms: int) -> dict[str, float]:
    """Select likely toxic terms, each weighted by the probability that it makes a text toxic."""
    vocab_size, toxic_total, clean_total = vocabulary.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    candidates = vocabulary.filter(
        (F.col("toxic") > F.col("clean") + 1) & (F.length("word") <= MAX_TERM_CHARS)
    )
    weights = {}
    for word, toxic_count, clean_count in (
        candidates.orderBy(F.col("clean") - F.col("toxic"), "word")
        .limit(max_terms)
        .collect()
    ):
        null_log_likelihood = toxic_count * math.log(
            base_rate
        ) + clean_count * math.log1p(-base_rate)
        term_log_likelihood = _log_beta(
            toxic_count + _EXPECTED_ODDS, clean_count + 1
        ) - _log_beta(_EXPECTED_ODDS, 1)
        log_odds = (
            term_log_likelihood
            - null_log_likelihood
            + math.log(min(_EXPECTED_TERMS / vocab_size, 0.01))
        )
        precision = (toxic_count + _EXPECTED_ODDS) / (
            toxic_count + clean_count + _EXPECTED_ODDS + 1
        )
        weights[word] = (0.5 + 0.5 * math.tanh(log_odds / 2)) * precision
    return {word: weight for word, weight in weights.items() if weight >= _MIN_WEIGHT}


def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def _find_fuzzy_matches(vocabulary: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per word and matching ``term`` with their edit ``distance``, excluding words that are terms."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = lexicon.matches(batch["word"])
            word_idx, term_idx, distance = matches[
                :, ~np.isin(matches[0], matches[0, matches[2] == 0])
            ]
            yield batch.take(word_idx).append_column(
                "term", pa.array(term_idx)
            ).append_column("distance", pa.array(distance))

    return vocabulary.mapInArrow(
        match_batches, f"{_WORD_COUNT_SCHEMA}, term long, distance long"
    )


def _fit_misspelling_weights(
    term_weights: dict[str, float], fuzzy_matches: DataFrame, max_ordinary_words: int
) -> ToxicityModel:
    """Build a model that weights each term's misspellings by the share of its fuzzy matches that were toxic."""
    weights = np.outer(list(term_weights.values()), _EDIT_DISTANCE_WEIGHTS)
    is_toxic = F.col("toxic") > F.col("clean")
    match_counts = fuzzy_matches.groupBy("term", "distance").agg(
        F.count_if(is_toxic), F.count("*")
    )
    for term_idx, distance, toxic_count, total_count in match_counts.collect():
        weights[term_idx, distance] = (
            weights[term_idx, 0]
            * (toxic_count + 2 * _EDIT_DISTANCE_WEIGHTS[distance])
            / (total_count + 2)
        )
    allowlist = (
        fuzzy_matches.filter(~is_toxic)
        .select("word", "clean")
        .distinct()
        .orderBy(F.desc("clean"), "word")
    )
    return ToxicityModel(
        dict(zip(term_weights, weights)),
        [row.word for row in allowlist.limit(max_ordinary_words).collect()],
    )
