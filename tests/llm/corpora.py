"""Helpers for building small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba co de fi gu ha jo ke li mo nu pa qui ro sa te vi wo é ñu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with almost no overlap between seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." if index % 11 == 10 else word for index, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "\0\0 nul\0byte \0",
    "ÉCOLE école Straße İI 日本語のテキスト 🙂🙂 é ́   \x1c\x85 ΟΔΟΣ",
    "it's   they'll'S 12,345.6\n\n\n<|endoftext|> a<|startoftext|>b   ",
    "a" * 5_000,
    "line\nline\n\n \nline \nline",
    generate_text(0, 40_000),
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(partitions)


def edge_case_rows(first_id: int = 1_000) -> list[tuple[int | None, str | None]]:
    """Return a row for each edge-case text, a row with a null ID and a pair of duplicate rows."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, generate_text(901, 60)),
        *[(first_id - 1, generate_text(902, 60))] * 2,
    ]


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names need quoting or may collide with an operator's own columns."""
    return docs.withColumns(
        {
            name: F.lit("mine")
            for name in ("a.b c", "row", "count", "fields", "word", *column_names)
        }
    )
