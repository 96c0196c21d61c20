"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

The candidate pairs in a bucket are never materialized. Documents with identical shingle sets are deduplicated
into one node. Each node is first compared with its leader, the smallest node it shares a bucket with, which
connects most of a duplicate cluster in linear time. If many members of a bucket remain unresolved, two more
linear passes follow: members are compared within random blocks, and those that provably cannot match are pruned.
Buckets that still contain multiple components are then split into tiles of bounded size, where all remaining
pairs are compared and only links that merge two components are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.arrays import (
    BLOCK_BYTES,
    iter_block_ranges,
    list_array,
    offsets_to_parent_indices,
    apply_text_udf,
    find_run_offsets,
    rebatch_by_key,
)
from comptoir.llm.components import UnionFind, connected_components
from comptoir.llm.superminhash import compute_num_bands, build_shingle_sets, sketch
from comptoir.llm.tables import (
    BitmapFilter,
    Store,
    intermediate_tables,
    join_groups,
    make_unique_column_name,
    with_struct_fields,
)
from comptoir.session import num_shuffle_partitions, spooled

# Per-document overhead added to the shingle count, so tiles of very short texts also have a bounded row count.
_ROW_WEIGHT = 100
# Probes are replicated to every block, so make each block at least this many times their size when memory allows.
_NON_PROBES_PER_PROBE = 4
# Buckets with more probe blocks than this are pruned first, because the tile count is quadratic in probe blocks.
_LARGE_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for similarity matching and candidate generation.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no band; it drops quickly as
    similarity rises. ``band_rows`` and ``block_shingles`` (the maximum per half tile) only affect performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    band_rows: int = 5
    block_shingles: int = 100_000

    @property
    def bands(self) -> int:
        return compute_num_bands(self.threshold, self.band_rows, self.miss_rate)

    def is_reached(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic on arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row, dropping other input columns.

    Texts are linked when the Jaccard similarity of their word shingle sets, after ASCII lowercasing, meets the
    threshold. Each connected component is identified by its smallest id, and that document is kept. A text
    shorter than a shingle counts as one shingle, and a text with no words is never linked. Rows with the same
    id are treated as one document. Rows with a null id are never linked: they have a null component and are kept.
    """
    signature = sketch(
        "text", similarity.shingle_words, similarity.bands, similarity.band_rows
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with intermediate_tables(docs.sparkSession) as store:
        sketches = store(with_struct_fields(texts, signature).drop("text"))
        nodes = store(
            sketches.groupBy("set_digest", "n_shingles", "buckets").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        roots = _find_component_roots(
            nodes.dropna(subset="node"), texts, similarity, store
        )
        digest_roots = store(
            _with_roots(nodes, roots).select("set_digest", "copies", "root")
        )
        doc_roots = join_groups(
            sketches.drop("buckets"), digest_roots, "set_digest", "copies"
        )
        is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        component = F.when(is_linkable, F.col("root")).otherwise(F.col("doc_id"))
        is_kept = component.eqNullSafe(F.col("doc_id"))
        return spooled(
            doc_roots.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, preserving the input columns."""
    join_key = make_unique_column_name(docs, "dropped_id")
    doc_id = F.col("doc_id").cast("long")
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .filter(~F.col("kept"))
        .select(doc_id.alias(join_key))
    )
    bitmap_filter = BitmapFilter(duplicate_ids)
    false_positives = bitmap_filter.passing(docs, doc_id).join(
        duplicate_ids, doc_id == F.col(join_key), "left_anti"
    )
    return bitmap_filter.failing(docs, doc_id).union(false_positives)


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is linked, directly or transitively, to a smaller node."""
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    members = store(
        join_groups(
            entries, store(buckets.filter(F.col("size") > 1)), "bucket", "size"
        ).drop("size")
    )
    candidates = store(
        members.groupBy("node", "n_shingles").agg(F.min("leader").alias("leader"))
    )
    prefiltered = (
        BitmapFilter(candidates.select("node"))
        .passing(texts, F.col("doc_id"))
        .withColumnRenamed("doc_id", "node")
    )
    texts = store(prefiltered.join(candidates, "node", "left_semi").distinct())

    followers = candidates.filter(F.col("node") != F.col("leader")).withColumn(
        "is_probe", F.lit(False)
    )
    leaders = candidates.join(
        followers.select(F.col("leader").alias("node")).distinct(), "node", "left_semi"
    )
    leader_groups = followers.unionByName(
        leaders.withColumns({"leader": F.col("node"), "is_probe": F.lit(True)})
    )
    leader_groups = store(
        leader_groups.withColumnRenamed("leader", "bucket").withColumn(
            "root", F.col("node")
        )
    )
    get_block_counts = cache(lambda df: store(_compute_block_counts(df, similarity)))
    roots = connected_components(
        _verify_candidates(
            _tiles(leader_groups, get_block_counts(leader_groups)),
            texts,
            similarity,
            store,
        ),
        store,
    )

    unresolved = _get_unresolved_members(
        _with_roots(members.drop("leader"), roots), store
    )
    if (
        multi_block_buckets := get_block_counts(unresolved).filter(
            F.col("probe_blocks") > 1
        )
    ).count():
        links = _verify_candidates(
            _assign_random_tiles(unresolved, multi_block_buckets),
            texts,
            similarity,
            store,
        )
        roots = connected_components(roots.union(links), store)
        unresolved = _get_unresolved_members(
            _with_roots(unresolved.drop("root", "is_probe"), roots), store
        )
        if (
            large_buckets := get_block_counts(unresolved).filter(
                F.col("probe_blocks") > _LARGE_BUCKET_BLOCKS
            )
        ).count():
            unresolved = _get_unresolved_members(
                _thin_out(unresolved, large_buckets, texts, similarity, store), store
            )
    links = _verify_candidates(
        _tiles(unresolved, get_block_counts(unresolved)), texts, similarity, store
    )
    return connected_components(roots.union(links), store)


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _get_unresolved_members(members: DataFrame, store: Store) -> DataFrame:
    """Return the members of buckets that contain multiple components, deduplicating buckets with identical members.

    Members outside a bucket's largest component are marked as probes. The rest need no comparison with each other.
    """
    members = store(members)
    component_stats = members.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("roster")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.bit_xor("roster").alias("roster"),
        F.max(F.struct("size", "root")).alias("main"),
    )
    unresolved = bucket_stats.filter(F.col("main.size") < F.col("size"))
    unique_buckets = unresolved.groupBy(
        "roster", "size", F.col("main.root").alias("main")
    ).agg(F.min("bucket").alias("bucket"))
    joined = join_groups(members, store(unique_buckets), "bucket", "size")
    return store(
        joined.select(
            *members.columns, (F.col("root") != F.col("main")).alias("is_probe")
        )
    )


def _compute_block_counts(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the number of probe and non-probe blocks for each bucket.

    Non-probe blocks shrink toward the average workload per task, as long as replicating the probes stays cheap.
    """
    weight = F.col("n_shingles") + _ROW_WEIGHT
    is_probe = F.col("is_probe")
    weight_per_task = (
        members.agg(F.sum(weight)).first()[0] or 0
    ) / num_shuffle_partitions(members.sparkSession)
    probe_weight, other_weight = (
        F.sum(weight * condition.cast("int")) for condition in (is_probe, ~is_probe)
    )
    other_block_size = F.least(
        F.greatest(F.lit(weight_per_task), _NON_PROBES_PER_PROBE * probe_weight),
        F.lit(similarity.block_shingles),
    )
    return members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.least(
            F.count_if(is_probe), F.ceil(probe_weight / similarity.block_shingles)
        ).alias("probe_blocks"),
        F.least(F.count_if(~is_probe), F.ceil(other_weight / other_block_size)).alias(
            "other_blocks"
        ),
    )


def _thin_out(
    members: DataFrame,
    crowded: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Prune members of large buckets (``crowded``) that provably cannot match another component in the bucket.

    Large buckets come from texts that share a template. A shingle is *exclusive* if it occurs in only one of their
    components. For any cross-component pair, it can contribute to the union but never to the intersection.
    """
    with_sizes = store(
        join_groups(
            members.drop("is_probe"),
            crowded.select("bucket", "size"),
            "bucket",
            "size",
            "left",
        )
    )
    candidates = with_sizes.filter(F.col("size").isNotNull()).drop("size")

    shingles = apply_text_udf(
        lambda block: list_array(*_int64_shingle_sets(block, similarity)),
        "text",
        "array<long>",
    )
    candidate_texts = candidates.select("node", "root").distinct().join(texts, "node")
    postings = store(
        candidate_texts.select("node", "root", F.explode(shingles).alias("shingle"))
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("size"), (F.min("root") < F.max("root")).alias("is_shared")
    )
    shared_counts = (
        join_groups(
            postings, store(shingle_stats.filter("is_shared")), "shingle", "size"
        )
        .groupBy("node")
        .count()
    )
    candidates = store(candidates.join(shared_counts, "node"))

    set_size = F.col("n_shingles")
    max_overlap = F.least("count", "n_shingles")
    bucket_stats = candidates.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min(set_size).alias("smallest"),
        F.min(set_size - max_overlap).alias("fewest_private"),
    )
    min_union_size = set_size + F.greatest(
        "fewest_private", F.col("smallest") - max_overlap
    )
    can_match = similarity.is_reached(max_overlap, min_union_size)
    viable_members = join_groups(
        candidates, store(bucket_stats), "bucket", "size"
    ).filter(can_match)
    small_bucket_members = with_sizes.filter(F.col("size").isNull()).drop("size")
    return small_bucket_members.union(
        viable_members.select(small_bucket_members.columns)
    )


def _int64_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = build_shingle_sets(texts, similarity.shingle_words)
    return hashes.view(np.int64), offsets


def _assign_random_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Add ``tiles`` with one pseudorandom tile per member, salted by bucket so that groupings differ across buckets."""
    block = F.pmod(
        F.xxhash64("bucket", "node"), F.col("probe_blocks") + F.col("other_blocks")
    )
    tile = F.struct(F.xxhash64("bucket", block).alias("tile"), "is_probe")
    return join_groups(members, block_counts, "bucket", "size").withColumn(
        "tiles", F.array(tile)
    )


def _tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Add ``tiles`` pairing each probe block with every block, so each probe is compared with its entire bucket."""
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(F.col("is_probe"), F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(F.col("is_probe"), probe_blocks + other_blocks).otherwise(probe_blocks)
        - 1,
    )

    def build_tile(paired_block: Column) -> Column:
        tile = F.xxhash64(
            "bucket", F.least(block, paired_block), F.greatest(block, paired_block)
        )
        return F.struct(tile.alias("tile"), (block <= paired_block).alias("is_probe"))

    return join_groups(members, block_counts, "bucket", "size").withColumn(
        "tiles", F.transform(paired_blocks, build_tile)
    )


def _verify_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Shuffle each member's text to its ``tiles`` and materialize the cross-component links found in each tile."""
    tiles = members.join(texts, "node").select(F.inline("tiles"), "root", "text")

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_offsets = find_run_offsets(batch["tile"].to_numpy())
            tile_bytes = np.add.reduceat(
                pc.binary_length(batch["text"]).to_numpy(), tile_offsets[:-1]
            )
            for start, end in iter_block_ranges(tile_bytes, BLOCK_BYTES):
                yield _compute_block_links(
                    batch[tile_offsets[start] : tile_offsets[end]], similarity
                )

    return store(
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_links, "node long, root long")
    )


def _compute_block_links(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    hashes, offsets = build_shingle_sets(tiles["text"], similarity.shingle_words)
    roots = tiles["root"].to_numpy()
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    components = UnionFind()
    for start, end in pairwise(find_run_offsets(tiles["tile"].to_numpy()).tolist()):
        shingle_sets = (
            hashes[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        for link in _find_tile_links(
            *shingle_sets, roots[start:end], is_probe[start:end], similarity
        ):
            components.union(*link)
    return components.as_batch()


def _find_tile_links(
    hashes: np.ndarray,
    offsets: np.ndarray,
    roots: np.ndarray,
    is_probe: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield the component pairs that a probe links by exact Jaccard similarity. There are fewer pairs than sets."""
    sizes, roots = np.diff(offsets), roots.copy()
    _, shingle_ids, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(frequencies[shingle_ids] > 1)
    can_match = similarity.is_reached(
        np.diff(np.searchsorted(shared_indices, offsets)), sizes
    )
    shared_indices = shared_indices[
        can_match[offsets_to_parent_indices(offsets)[shared_indices]]
    ]
    shingle_ids = shingle_ids[shared_indices]
    offsets = np.searchsorted(shared_indices, offsets)

    for probe in np.flatnonzero(is_probe & can_match):
        is_candidate = can_match & (roots != roots[probe])
        if not is_candidate.any():
            return
        in_probe = np.zeros(len(frequencies), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        overlap = np.diff(
            np.searchsorted(np.flatnonzero(in_probe[shingle_ids]), offsets)
        )
        is_similar = (overlap > 0) & similarity.is_reached(
            overlap, sizes + sizes[probe] - overlap
        )
        for root in set(roots[is_candidate & is_similar].tolist()):
            yield int(roots[probe]), root
            roots[roots == root] = roots[probe]
