"""Detect license notices using MinHash candidate retrieval and exact verification, with built-in Spark functions only.

Words are lowercased alphanumeric runs, and shingles are word bigrams. A notice can be as short as two
shingles, so documents are split into small sliding windows of three shingles with a stride of two.
Templates are indexed with a stride of one. If a document contains a template window, one of the document's
windows therefore shares two shingles with it, giving a Jaccard similarity of at least 2/4. This bound determines
the number of LSH bands. Templates with enough window collisions are verified by exact shingle matching.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.superminhash import compute_num_bands
from comptoir.llm.tables import BitmapFilter
from comptoir.operators.columns import with_columns_no_pushdown
from comptoir.operators.summaries import small_table
from comptoir.session import spooled

MIN_CONTAINMENT = 0.8
# False negative rate for window pairs at the minimum similarity. Windows inside a verbatim notice always collide.
WINDOW_MISS_RATE = 1e-3
# Limits the size of the template index, which is broadcast.
MAX_TEMPLATE_CHARS = 1 << 18

_WINDOW, _STRIDE, _BAND_ROWS = 3, 2, 2
_SHINGLE_COLUMNS = [f"shingle_{i}" for i in range(_WINDOW)]
_MIN_SIMILARITY = 2 / 4
# A match may span this multiple of the template length, to allow for inserted words such as names and years.
_SPAN_LENGTH_FACTOR = 1.5
# Window collisions are tracked in a single-integer bitmask, so long templates are split into at most this many parts.
_MAX_PARTS = 64


def standard_templates() -> dict[str, list[str]]:
    """Load the notice and header templates for common licenses, keyed by license name."""
    return tomllib.loads(
        resources.files(__package__)
        .joinpath("license_templates.toml")
        .read_text(encoding="utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    *,
    min_containment: float = MIN_CONTAINMENT,
    window_miss_rate: float = WINDOW_MISS_RATE,
) -> DataFrame:
    """Return one row per document and detected license, with ``doc_id``, ``license``, ``containment`` and the span.

    Containment is the fraction of a template's shingles found in a single span, from ``start_word`` to
    ``end_word`` (exclusive). Overlapping matches are ranked by containment, then by template length, and only
    the best are returned, including exact ties. Documents without a notice produce no rows, duplicate input rows
    are reported once, and a null id is treated like any other id. Other input columns are dropped.
    """
    num_bands = compute_num_bands(_MIN_SIMILARITY, _BAND_ROWS, window_miss_rate)
    catalog = _build_template_catalog(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    texts = with_columns_no_pushdown(
        docs.select("doc_id", "text"), {"name": F.xxhash64("doc_id", "text")}
    )

    candidates = spooled(
        _retrieve_candidates(
            texts, _build_template_index(catalog, num_bands, min_containment), num_bands
        )
    )
    candidate_docs = (
        BitmapFilter(candidates.select("name"))
        .passing(texts, F.col("name"))
        .join(candidates, "name")
    )
    return _select_best_matches(
        _verify_candidates(candidate_docs, catalog).filter(
            F.col("containment") >= min_containment
        )
    )


def _build_template_catalog(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    if not 0 < sum(len(row["text"]) for row in rows) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_CHARS} characters in all"
        )
    indexed_rows = [
        {"template": template_id, **row} for template_id, row in enumerate(rows)
    ]
    catalog = _with_words(
        small_table(spark, indexed_rows, "template long, license string, text string")
    )
    if too_short := catalog.filter(F.size("words") < 3).first():
        raise ValueError(
            f"A template of {too_short.license} has fewer than three words"
        )
    return catalog


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return with_columns_no_pushdown(texts, {"words": words}).drop("text")


def _shingles() -> Column:
    return F.transform(
        F.slice("words", 2, F.size("words")),
        lambda word, i: F.concat_ws(" ", F.col("words")[i], word),
    )


def _compute_band_keys(
    df: DataFrame, window_starts: Column, num_bands: int
) -> DataFrame:
    """Return one row per window and LSH band, with the window ``start``, its shingle hashes and the band ``key``."""
    words = F.col("words")
    last_index = F.size("words") - 2
    windows = df.filter(last_index > 0).withColumn("start", F.explode(window_starts))
    # Windows that extend past the end of the text are padded with the last shingle, so their shingle set is unchanged.
    positions = (
        F.least(F.col("start") + offset, last_index) for offset in range(_WINDOW)
    )
    shingles = {
        name: F.xxhash64(words[pos], words[pos + 1])
        for name, pos in zip(_SHINGLE_COLUMNS, positions)
    }
    seeds = [
        F.struct(*(F.xxhash64(F.lit(f"{band}.{row}")) for row in range(_BAND_ROWS)))
        for band in range(num_bands)
    ]
    seed_cols = [f"seed_{row}" for row in range(_BAND_ROWS)]
    banded = with_columns_no_pushdown(windows, shingles).select(
        "*", F.inline(F.array(*seeds)).alias(*seed_cols)
    )
    minhashes = (
        F.least(
            *(
                F.xxhash64(F.col(shingle).bitwiseXOR(F.col(seed)))
                for shingle in shingles
            )
        )
        for seed in seed_cols
    )
    return banded.withColumn(
        "key", reduce(lambda acc, minhash: acc.bitwiseXOR(minhash), minhashes)
    )


def _build_template_index(
    catalog: DataFrame, num_bands: int, min_containment: float
) -> DataFrame:
    """Return the band keys of every template window, with its ``part`` bit and the ``parts_needed`` threshold.

    A missing shingle affects at most three windows, which gives a lower bound on the number of intact windows
    in a document that meets ``min_containment``. Half of those windows must collide.
    """
    num_shingles = F.size("words") - 1
    num_windows = F.greatest(num_shingles - _WINDOW + 1, F.lit(1))
    windows_per_part = F.ceil(num_windows / _MAX_PARTS)
    min_intact_windows = num_windows - _WINDOW * F.ceil(
        num_shingles * (1 - min_containment)
    )
    part_index = (F.col("start") / windows_per_part).cast("int")
    return _compute_band_keys(
        catalog, F.sequence(F.lit(0), num_windows - 1), num_bands
    ).select(
        "key",
        "template",
        F.array(*_SHINGLE_COLUMNS).alias("window"),
        F.call_function("shiftleft", F.lit(1).cast("long"), part_index).alias("part"),
        F.floor(min_intact_windows / windows_per_part / 2).alias("parts_needed"),
    )


def _retrieve_candidates(
    texts: DataFrame, index: DataFrame, num_bands: int
) -> DataFrame:
    """Return the candidate ``templates`` for each document hash (``name``), ignoring single-shingle collisions."""
    window_starts = F.sequence(F.lit(0), F.size("words") - 3, F.lit(_STRIDE))
    collisions = _compute_band_keys(
        _with_words(texts.select("name", "text")), window_starts, num_bands
    ).join(F.broadcast(index), "key")
    similar = collisions.filter(
        sum(
            F.array_contains("window", F.col(name)).cast("int")
            for name in _SHINGLE_COLUMNS
        )
        > 1
    )
    part_counts = similar.groupBy("name", "template", "parts_needed").agg(
        F.bit_count(F.bit_or("part")).alias("parts")
    )
    candidates = part_counts.filter(F.col("parts") >= F.col("parts_needed"))
    return candidates.groupBy("name").agg(F.collect_list("template").alias("templates"))


def _verify_candidates(candidate_docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each document and candidate template, find the span that contains the most distinct template shingles."""
    templates = catalog.withColumns(
        {"wanted": F.array_distinct(_shingles()), "length": F.size("words")}
    ).drop("words")
    shingled = with_columns_no_pushdown(
        _with_words(candidate_docs), {"shingles": _shingles()}
    )
    pairs = shingled.select(
        "doc_id", "name", "shingles", F.explode("templates").alias("template")
    )
    indexed_shingles = F.transform(
        "shingles",
        lambda shingle, pos: F.struct(pos.alias("place"), shingle.alias("shingle")),
    )
    hits = F.filter(
        indexed_shingles, lambda hit: F.array_contains("wanted", hit["shingle"])
    )
    pairs = with_columns_no_pushdown(
        pairs.join(F.broadcast(templates), "template"), {"hits": hits}
    )
    max_span = (F.col("length") * _SPAN_LENGTH_FACTOR).cast("int")

    def get_span_hits(first_hit: Column, hit_index: Column) -> Column:
        return F.filter(
            F.slice("hits", hit_index + 1, max_span),
            lambda hit: hit["place"] < first_hit["place"] + max_span,
        )

    def score_span(first_hit: Column, hit_index: Column) -> Column:
        num_matched = F.size(
            F.array_distinct(get_span_hits(first_hit, hit_index)["shingle"])
        )
        is_run_start = ~F.get("hits", hit_index - 1)["place"].eqNullSafe(
            first_hit["place"] - 1
        )
        return F.struct(
            num_matched.alias("found"), is_run_start, hit_index.alias("number")
        )

    # Exclude incidental hits around a notice: trim the span to the runs of hits needed to cover its matched shingles.
    pairs = with_columns_no_pushdown(
        pairs.drop("shingles"), {"best": F.array_max(F.transform("hits", score_span))}
    )
    pairs = with_columns_no_pushdown(
        pairs,
        {"stretch": get_span_hits(F.get("hits", "best.number"), F.col("best.number"))},
    )
    shingles = F.col("stretch.shingle")
    positions = F.col("stretch.place")
    last_new_index = F.array_position(
        shingles, F.try_element_at(F.array_distinct(shingles), F.lit(-1))
    ).cast("int")
    pairs = with_columns_no_pushdown(
        pairs,
        {"last_run": F.try_element_at(positions, last_new_index) - last_new_index + 1},
    )
    return pairs.select(
        "doc_id",
        "name",
        "license",
        (F.col("best.found") / F.size("wanted")).alias("containment"),
        "length",
        F.array_min(positions).alias("start_word"),
        (
            F.array_max(
                F.filter(positions, lambda pos, i: pos - i == F.col("last_run"))
            )
            + 2
        ).alias("end_word"),
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    match_struct = F.struct(
        "containment", "length", "start_word", "end_word", "license"
    )
    matches_by_doc = matches.groupBy("doc_id", "name").agg(
        F.collect_set(match_struct).alias("finds")
    )

    def is_suppressed_by(match: Column, other: Column) -> Column:
        overlaps = (other["start_word"] < match["end_word"]) & (
            match["start_word"] < other["end_word"]
        )
        ranks_higher = F.struct(other["containment"], other["length"]) > F.struct(
            match["containment"], match["length"]
        )
        return overlaps & ranks_higher

    unsuppressed = F.filter(
        "finds",
        lambda match: ~F.exists("finds", lambda other: is_suppressed_by(match, other)),
    )
    remaining_matches = matches_by_doc.select(
        "doc_id", "name", F.explode(unsuppressed).alias("find")
    )
    best_matches = remaining_matches.groupBy("doc_id", "name", "find.license").agg(
        F.max("find").alias("find")
    )
    return best_matches.select(
        "doc_id", "license", "find.containment", "find.start_word", "find.end_word"
    )
