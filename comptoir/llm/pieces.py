"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    counts_to_offsets,
    list_array,
    broadcast_with_code,
    apply_text_udf,
    concat_ranges,
)
from comptoir.llm.words import CachedWordFunction

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 2_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int,
    *,
    ignores_spacing: bool = False,
) -> DataFrame:
    """Return one row per document piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    ``eos_token_id`` is appended to every document, so an empty document yields a single one-token piece. Only documents
    over ``max_tokens`` are split, into full pieces and a remainder. ``token_ids`` holds little-endian 32-bit integers.
    Rows are processed independently regardless of their ids, and other input columns are dropped.

    Set ``ignores_spacing`` if the tokenizer splits on whitespace and discards it. Each distinct word is then
    tokenized once and cached, which is several times faster than tokenizing every occurrence.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = broadcast_with_code(
        docs.sparkSession, _Encoder(tokenizer, ignores_spacing)
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value(texts)
        ids = np.insert(ids, offsets[1:], eos_token_id).astype(_TOKEN_ID_DTYPE)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // max_tokens)
        starts = np.repeat(offsets[:-1], piece_counts) + max_tokens * concat_ranges(
            0, piece_counts
        )
        pieces = binary_array(
            ids.view(np.uint8), _TOKEN_ID_DTYPE.itemsize * np.append(starts, len(ids))
        )
        return list_array(pieces, counts_to_offsets(piece_counts))

    pieces = F.posexplode(
        apply_text_udf(tokenize_and_split, "text", "array<binary>", BATCH_BYTES)
    ).alias("piece", "token_ids")
    return docs.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.length("token_ids") / _TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "token_ids",
    )


class _Encoder:
    """Encode texts as a flat array of token ids, with each text's offsets into that array."""

    def __init__(self, tokenizer: Tokenizer, ignores_spacing: bool) -> None:
        self._tokenizer = tokenizer
        self._cache = (
            CachedWordFunction(self._encode_words) if ignores_spacing else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cache is None:
            id_lists = [
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ]
            return np.fromiter(
                chain.from_iterable(id_lists), _TOKEN_ID_DTYPE
            ), counts_to_offsets(list(map(len, id_lists)))
        words = pc.ascii_split_whitespace(texts)
        ids = self._cache(words.values)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = [np.zeros(0, _TOKEN_ID_DTYPE)]
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, _TOKEN_ID_DTYPE))
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return list_array(np.concatenate(ids), counts_to_offsets(counts))
