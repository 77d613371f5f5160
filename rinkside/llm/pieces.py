"""Tokenize documents and split them into pieces that fit a training sequence."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinkside.llm.arrays import sizes_to_offsets, concat_ranges
from rinkside.llm.batches import Columns, map_texts
from rinkside.llm.frames import sanitize_text
from rinkside.llm.words import (
    CACHED_SLICE_BYTES,
    WordCache,
    Words,
    split_with_leading_spaces,
)

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Whitespace patterns where tokenizers are known to use context across word boundaries.
SPACING_PROBE = " It's a  test,   of the \n \n\n white\t space   ́ in 1 2 . . words  "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of `capacity` tokens.

    `tokenizer_path` is a `tokenizers` JSON file that must be readable by every executor. The result
    has `doc_id`, `piece` (from 0), `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32 values. Only a document's last piece may be shorter than `capacity`.

    Every row is treated as a document, including duplicates and rows with a null id. A null or
    empty text produces one piece containing only `end_id`. Other columns are ignored, and empty
    input returns no rows.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, token_counts = _get_encoder(tokenizer_path).encode(batch["text"])
        ids = np.insert(
            ids.astype(ID_TYPE, copy=False), np.cumsum(token_counts), end_id
        )
        piece_counts = token_counts // capacity + 1
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(token_counts[doc_idx] + 1 - piece_idx * capacity, capacity)
        piece_bytes = [
            piece.tobytes() for piece in np.split(ids, sizes_to_offsets(lengths)[1:-1])
        ]
        return (
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            piece_bytes,
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_texts(texts, tokenize_batch, PIECE_SCHEMA, CACHED_SLICE_BYTES)


def count_token_ids(texts: pa.Array, words: Words, tokenizer_path: str) -> np.ndarray:
    """Count the tokens in each text; `words` must be `split_with_leading_spaces(texts)`."""
    return _get_encoder(tokenizer_path).count(texts, words)


class _Encoder:
    """Tokenizer wrapper that caches ids per word if words are tokenized independently."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._ids, pa.list_(pa.uint32()))
        probe = pa.array([SPACING_PROBE])
        self._is_separable = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )
        self.encode = self._by_word if self._is_separable else self._by_text

    def count(self, texts: pa.Array, words: Words) -> np.ndarray:
        if not self._is_separable:
            return self._by_text(texts)[1]
        lengths = pc.list_value_length(self._cache.lookup(words.vocabulary)).to_numpy()
        return words.totals(lengths[words.codes])

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(self._ids(texts.to_pylist()), pa.large_list(pa.uint32()))
        return ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_with_leading_spaces(texts)
        ids = self._cache.lookup(words.vocabulary).take(words.codes)
        return ids.flatten().to_numpy(), words.totals(
            pc.list_value_length(ids).to_numpy()
        )


@cache
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)
