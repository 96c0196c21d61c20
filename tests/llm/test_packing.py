"""Tests that document pieces match the tokenizer output and pack efficiently into sequences without gaps or overlaps."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from comptoir.llm.configurations import (
    best_fit_decreasing,
    plan_packing,
    solve_lp_relaxation,
)
from comptoir.llm.packing import assemble_sequences, pack
from comptoir.llm.pieces import tokenize_into_pieces
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.sessions import simulate_shuffle_loss


def histogram(capacity, counts):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def packed_length_counts(plan, capacity):
    assert all(sum(configuration) <= capacity for configuration in plan)
    return sum(
        count * np.bincount(configuration, minlength=capacity + 1)
        for configuration, count in plan.items()
    )


@pytest.mark.parametrize(
    "file, ignores_spacing", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_document_tokenization(spark, file, ignores_spacing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    rows = [*edge_case_rows(), (1, " a" * 63), (2, " a" * 64)]
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), 64):
            piece = token_ids[start : start + 64]
            expected[doc_id, start // 64, start, len(piece), piece.tobytes()] += 1
    docs = with_conflicting_columns(make_documents_df(spark, rows), "piece", "length")
    pieces = tokenize_into_pieces(docs, path, 64, 1, ignores_spacing=ignores_spacing)
    assert Counter(map(tuple, pieces.collect())) == expected


def test_packs_every_piece_without_gaps_or_overlaps(spark):
    lengths = [
        *np.random.default_rng(0).integers(1, 101, 600).tolist(),
        *[7] * 300,
        *[100] * 20,
    ]
    pieces = with_conflicting_columns(
        spark.createDataFrame([(n,) for n in lengths], "length long"),
        "offset",
        "rank",
        "lane",
    )
    sequences = defaultdict(list)
    for row in pack(pieces, 100).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.rank == "mine"
    assert Counter(
        length for spans in sequences.values() for _, length in spans
    ) == Counter(lengths)
    for spans in sequences.values():
        offsets, sizes = zip(*sorted(spans))
        assert offsets == (0, *accumulate(sizes[:-1])) and sum(sizes) <= 100
    assert (
        len(sequences) <= best_fit_decreasing(histogram(100, Counter(lengths))).total()
    )


def test_assembled_sequences_contain_every_piece_at_its_offset(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = with_conflicting_columns(
        tokenize_into_pieces(make_documents_df(spark, edge_case_rows()), path, 512, 1),
        "pieces",
    )
    packed_df, actual = pack(pieces, 512), Counter()
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(token_ids) == sum(piece.length for piece in sequence.pieces) <= 512
        actual.update(
            (p.doc_id, p.piece, token_ids[p.offset : p.offset + p.length].tobytes())
            for p in sequence.pieces
        )
    assert actual == Counter(pieces.select("doc_id", "piece", "token_ids").collect())
    assert assemble_sequences(packed_df.limit(0)).collect() == []


def test_packing_is_deterministic_after_shuffle_file_loss(spark, without_broadcasts):
    packed_df = pack(
        spark.range(900, numPartitions=6).selectExpr("id", "id % 3 + 1 AS length"), 10
    )
    expected = sorted(packed_df.collect())
    simulate_shuffle_loss(spark, shuffles=1)
    assert sorted(packed_df.collect()) == expected


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(spark.createDataFrame([], "length long"), 10).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(0,), (None,), (11,), (5,)], "length long"), 10)


def test_linear_program_outperforms_best_fit_on_known_worst_case():
    demand = histogram(100, {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000})
    assert best_fit_decreasing(demand).total() == 11_000
    assert plan_packing(demand).total() == 9_000


def test_dual_pricing_outperforms_best_fit_without_short_pieces():
    demand = np.bincount(
        np.random.default_rng(0).integers(112, 250, 20_000), minlength=513
    )
    assert plan_packing(demand).total() < 0.96 * best_fit_decreasing(demand).total()


@pytest.mark.parametrize("scale", [1, 10**7])
def test_packs_realistic_lengths_near_lower_bound_at_any_scale(scale):
    lengths = np.random.default_rng(0).lognormal(4.5, 1, 5_000).astype(int) % 512 + 1
    demand = np.bincount(lengths, minlength=513) * scale
    assert packed_length_counts(solve_lp_relaxation(demand), 512) == pytest.approx(
        demand
    )
    plan = plan_packing(demand)
    assert packed_length_counts(plan, 512).tolist() == demand.tolist()
    assert plan.total() <= 1.001 * scale * lengths.sum() / 512 + 1


@pytest.mark.parametrize("counts", [{1: 10**12}, {33: 5, 64: 1}, {40: 10**9, 30: 7}])
def test_skewed_length_histograms_are_fully_packed(counts):
    demand = histogram(64, counts)
    assert packed_length_counts(plan_packing(demand), 64).tolist() == demand.tolist()
