"""Tests that LSH banding, tiling and union-find yield the same connected components as all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from comptoir.llm import near_duplicates
from comptoir.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, mix64
from comptoir.llm.components import connected_components
from comptoir.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from comptoir.llm.superminhash import compute_num_bands, super_minhash
from comptoir.llm.tables import intermediate_tables
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def smallest_reachable(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def brute_force_clusters(rows, shingle_size):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    root = smallest_reachable(dict(doc_shingles), edges)
    return Counter(
        (doc_id, len(shingle_set), root[doc_id], root[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


def make_near_duplicate_rows():
    """Build near duplicates on both sides of the similarity threshold, a chain of small edits, and exact duplicates."""
    texts = [
        replace_random_words(generate_text(seed, 100), variant, variant % 9)
        for seed in range(4)
        for variant in range(25)
    ]
    chain = [generate_text(50, 120)]
    for step in range(20):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts += [
        *chain,
        *[generate_text(60, 30)] * 70,
        "One TWO",
        "one\ttwo ",
        "ÉCOLE",
        "école",
        "a b c d e",
        "a b c d e f",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=2, block_shingles=600)],
)
def test_clusters_match_brute_force(spark, similarity):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_near_duplicate_rows()), "kept", "buckets", "node"
    )
    actual = find_near_duplicates(docs, similarity).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(
        make_near_duplicate_rows(), similarity.shingle_words
    )


def test_prunes_boilerplate_bucket_without_losing_matches(spark, monkeypatch):
    texts = [
        f"{generate_text(1, 100)} {generate_text(100 + n, 16)}" for n in range(150)
    ]
    rows = list(enumerate([*texts, texts[70] + " more", texts[149] + " more"]))
    max_bucket_sizes = []
    original_thin_out = near_duplicates._thin_out

    def record_bucket_sizes(members, *args):
        pruned_df = original_thin_out(members, *args)
        for df in (members, pruned_df):
            max_bucket_sizes.append(
                max(Counter(row.bucket for row in df.collect()).values())
            )
        return pruned_df

    monkeypatch.setattr(near_duplicates, "_thin_out", record_bucket_sizes)
    actual = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_shingles=600)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(rows, 5)
    assert sum(not row.kept for row in actual) == 2
    assert max_bucket_sizes[0] > 100 and max_bucket_sizes[1] < 20


def test_merges_cluster_before_tiling_when_bucket_leader_is_outlier(spark, monkeypatch):
    rows = list(
        enumerate(
            [
                replace_random_words(generate_text(1, 200), 0, 6),
                *(f"{generate_text(1, 200)} {n}" for n in range(120)),
            ]
        )
    )
    max_probe_blocks = []
    original_tiles = near_duplicates._tiles

    def record_probe_blocks(members, block_counts):
        max_probe_blocks.append(max(row.probe_blocks for row in block_counts.collect()))
        return original_tiles(members, block_counts)

    monkeypatch.setattr(near_duplicates, "_tiles", record_probe_blocks)
    actual = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_shingles=3_000)
    ).collect()
    assert sorted(row.doc_id for row in actual if row.kept) == [0, 1]
    assert max_probe_blocks == [1, 1]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (3, generate_text(1, 80)),
        (2, generate_text(1, 81)),
        (None, generate_text(1, 80)),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "dropped_id", "bits"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, None, 4, 5]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_merges_components_across_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(150, 190)),
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    rng.shuffle(edges)
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    with intermediate_tables(spark) as materialize:
        components_df = connected_components(
            materialize(spark.createDataFrame(edges, "a long, b long")),
            materialize,
            nodes_per_task=25,
        )
        assert sorted(map(tuple, components_df.collect())) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )


def reference_signature(elements, size):
    signature = [2**64 - 1] * size
    for element in elements:
        slots = list(range(size))
        for rank, random_bits in enumerate(
            mix64(
                element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 44) * (size - rank) >> 20)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 44 | random_bits % 2**44
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [
        np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 30, 400)
    ]
    signatures = super_minhash(
        np.concatenate(sets), counts_to_offsets(list(map(len, sets))), 32
    )
    assert signatures.tolist() == [
        reference_signature(elements, 32) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(2_000, 50), dtype=np.uint64)
    left, right = (
        super_minhash(subsets.ravel(), np.arange(2_001) * 45, 128)
        for subsets in (unions[:, :45], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / 128


def test_band_count_is_minimal_for_target_false_negative_rate():
    num_bands = compute_num_bands(0.8, 5, 1e-6)
    assert (1 - 0.8**5) ** num_bands <= 1e-6 < (1 - 0.8**5) ** (num_bands - 1)
