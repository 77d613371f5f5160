"""Deduplicate passages using sliding windows of sentences (spans).

Every span of consecutive sentences is hashed. The hashes are joined to their first occurrence in
the corpus, and a sentence is removed if any later occurrence covers it. Spans that repeat within
one slice of documents are deduplicated locally, so common passages add little shuffle.

A passage may start and end mid-sentence and contain too few complete sentences to form a span. Such
short runs are therefore hashed together with adjacent words from the previous or next sentence.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from rinkside.llm.arrays import as_lists, sizes_to_offsets
from rinkside.llm.batches import Columns, map_texts
from rinkside.llm.frames import (
    wrap_rows_in_struct,
    doc_keys,
    aggregate_by_key,
    sanitize_text,
)
from rinkside.session import materialize

# Terminal punctuation with any closing quotes and trailing whitespace, a newline, or CJK terminal
# punctuation.
SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<!\n)["'”’»)\]]*\s+|(?<=[。！？\n])\s*)"""
)
HASH_BYTES = 8
SLICE_BYTES = 4 << 20
# Each `place` value is a character range packed as `start << 32 | end`.
SPANS_SCHEMA = "doc_order bigint, text_id bigint, span array<bigint>, place array<bigint>, cuts array<bigint>"


@dataclass(frozen=True)
class SpanSize:
    """Length thresholds for a run of sentences to count as a span.

    A span needs `sentences` sentences and `min_words` words; raise `min_words` if very short
    sentences repeat by chance. A shorter run also qualifies if it has `enough_words` words. In a
    repeated passage of `passage_words` words, complete sentences are removed however few there are.
    """

    sentences: int = 3
    min_words: int = 0
    enough_words: int = 30
    passage_words: int = 51

    def __post_init__(self):
        if self.passage_words <= self.enough_words:
            raise ValueError("passage_words must exceed enough_words")


def remove_repeated_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Remove every sentence in a duplicate span from `text`, and add `removed_chars`.

    A span is a duplicate if it occurs in a document with a smaller `doc_id` or earlier in the same
    text. Sentences are compared with whitespace normalized. Each is removed with its trailing
    whitespace and the rest is unchanged, so an exact copy of an earlier text becomes empty.

    In a repeated passage of at least `size.passage_words` words (51 by default), every sentence
    that is complete in both occurrences is removed. Partial sentences at either end are kept.

    All rows are returned, and empty input returns no rows. Null, empty and too-short texts are
    unchanged, and very long texts are processed in full. Null ids sort last, and rows with equal
    ids, such as duplicate rows, are not deduplicated against each other. Other columns are
    preserved, except that an existing `removed_chars` column is replaced.
    """
    keys = doc_keys()
    texts = docs.select(
        *(key.alias(name) for name, key in keys.items()), sanitize_text().alias("text")
    )
    doc_spans = materialize(
        map_texts(texts, partial(_extract_spans, size=size), SPANS_SCHEMA, SLICE_BYTES)
    )
    spans = doc_spans.select(*keys, F.inline(F.arrays_zip("span", "place")))
    span_stats = aggregate_by_key(
        spans, "span", F.min("doc_order").alias("first"), F.count("*").alias("uses")
    )
    duplicates = spans.join(span_stats.filter("uses > 1"), "span").filter(
        "doc_order > first"
    )
    cuts = (
        doc_spans.select(*keys, "cuts")
        .filter("size(cuts) > 0")
        .union(duplicates.select(*keys, F.array("place")))
        .groupBy(*keys)
        .agg(F.flatten(F.collect_set("cuts")).alias("cuts"))
    )

    # Marked nondeterministic only to keep the optimizer from evaluating it once per reference.
    remove_ranges_udf = F.arrow_udf(_remove_ranges_batch, "string").asNondeterministic()
    text = F.col("row.text").cast("string")
    deduped_text = F.col("rest")
    removed_chars = F.coalesce(F.length(text) - F.length(deduped_text), F.lit(0)).cast(
        "bigint"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce(deduped_text, text))
        .withField("removed_chars", removed_chars)
    )
    return (
        wrap_rows_in_struct(docs, keys)
        .join(cuts, list(keys), "left")
        .withColumn(
            "rest",
            remove_ranges_udf(
                F.when(F.col("cuts").isNotNull(), sanitize_text("row.text")), "cuts"
            ),
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def _extract_spans(batch: pa.RecordBatch, size: SpanSize) -> Columns:
    """Return per-document hashes and ranges of spans new to the batch, and ranges of duplicates."""
    sentences = []
    word_counts = []
    char_offsets = []
    sentence_counts = []
    for text in batch["text"].to_numpy(zero_copy_only=False):
        sentence_offset = len(word_counts)
        ends = (match.end() for match in SENTENCE_END.finditer(text))
        for start, end in pairwise([0, *ends, len(text)]):
            if words := text[start:end].split():
                sentences.append(" ".join(words).encode())
                word_counts.append(len(words))
                char_offsets += start, end
        sentence_counts.append(len(word_counts) - sentence_offset)

    doc_indices = np.repeat(np.arange(len(batch)), sentence_counts)
    hashes, first, last = _hash_spans(
        sentences, np.array(word_counts, np.int64), doc_indices, size
    )

    starts, ends = np.array(char_offsets, np.int64).reshape(-1, 2).T
    ranges, doc_indices = starts[first] << 32 | ends[last], doc_indices[first]
    is_new = _is_first_occurrence(
        hashes, doc_indices, batch["doc_order"].to_numpy()[doc_indices]
    )

    def group_by_doc(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        return as_lists(
            values[mask], np.searchsorted(doc_indices[mask], range(len(batch) + 1))
        )

    list_columns = (
        group_by_doc(hashes, is_new),
        group_by_doc(ranges, is_new),
        group_by_doc(ranges, ~is_new),
    )
    return batch["doc_order"], batch["text_id"], *list_columns


def _hash_spans(
    sentences: list[bytes],
    word_counts: np.ndarray,
    doc_indices: np.ndarray,
    size: SpanSize,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's hash and its first and last complete sentence indices, in text order."""
    sentence_hashes = b"".join(map(xxh3_64_digest, sentences))
    spans = _find_minimal_spans(word_counts, doc_indices, size)
    short_runs = _find_short_runs(word_counts, doc_indices, size)
    hashes = [
        xxh3_64_digest(sentence_hashes[HASH_BYTES * first : HASH_BYTES * (last + 1)])
        for first, last in zip(*(indices.tolist() for indices in spans), strict=True)
    ]
    for first, last, context_size in zip(*short_runs.tolist(), strict=True):
        run_hashes = sentence_hashes[HASH_BYTES * first : HASH_BYTES * (last + 1)]
        if context_size < 0:
            parts = [
                *sentences[first - 1].rsplit(b" ", -context_size)[context_size:],
                run_hashes,
            ]
        else:
            parts = [
                run_hashes,
                *sentences[last + 1].split(b" ", context_size)[:context_size],
            ]
        hashes.append(xxh3_64_digest(b" ".join(parts)))
    first, last = np.hstack([spans, short_runs[:2]])
    order = np.argsort(first, kind="stable")
    return np.frombuffer(b"".join(hashes), np.int64)[order], first[order], last[order]


def _is_first_occurrence(
    hashes: np.ndarray, doc_indices: np.ndarray, doc_orders: np.ndarray
) -> np.ndarray:
    """Flag spans that occur neither in an earlier document of the batch nor earlier in their own."""
    order = np.lexsort((doc_orders, hashes))
    hashes = hashes[order]
    doc_indices = doc_indices[order]
    doc_orders = doc_orders[order]
    is_first = doc_orders == doc_orders[np.searchsorted(hashes, hashes)]
    is_first[1:] &= (hashes[1:] != hashes[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return is_first[np.argsort(order)]


def _find_minimal_spans(
    word_counts: np.ndarray, doc_indices: np.ndarray, size: SpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last indices of the shortest spans starting or ending at each sentence.

    Using both directions ensures that the spans inside a repeated passage cover it completely.
    """
    indices = np.arange(len(word_counts))
    first = np.concatenate(
        [indices, indices - _count_extra_sentences(word_counts[::-1], size)[::-1]]
    )
    last = np.concatenate(
        [indices + _count_extra_sentences(word_counts, size), indices]
    )
    in_bounds = (first >= 0) & (last < len(word_counts))
    first, last = first[in_bounds], last[in_bounds]
    packed_spans = np.unique(
        (first << 32 | last)[doc_indices[first] == doc_indices[last]]
    )
    return packed_spans >> 32, packed_spans & 0xFFFFFFFF


def _find_short_runs(
    word_counts: np.ndarray, doc_indices: np.ndarray, size: SpanSize
) -> np.ndarray:
    """Find runs too short to be spans that could be the only complete sentences of a long passage.

    Returns three rows: the first sentence index, the last sentence index, and the number of context
    words to add after the run (or before it, if negative). At least one side of the run must hold
    half of the passage's remaining words.
    """
    same_doc = doc_indices[1:] == doc_indices[:-1]
    prev_counts = np.append(0, word_counts[:-1] * same_doc)
    next_counts = np.append(word_counts[1:] * same_doc, 0)
    extra_sentences = _count_extra_sentences(word_counts, size)
    word_offsets = sizes_to_offsets(word_counts)
    runs = [np.empty((3, 0), np.int64)]
    for offset in range(extra_sentences.max(initial=0)):
        first = np.flatnonzero(extra_sentences > offset)
        last = first + offset
        words_needed = size.passage_words - (
            word_offsets[last + 1] - word_offsets[first]
        )
        is_candidate = (doc_indices[first] == doc_indices[last]) & (
            prev_counts[first] + next_counts[last] >= words_needed
        )
        half_needed = (words_needed + 1) // 2
        for context_size, words_available in (
            (-half_needed, prev_counts[first]),
            (half_needed, next_counts[last]),
        ):
            runs.append(
                np.stack([first, last, context_size])[
                    :, is_candidate & (words_available >= half_needed)
                ]
            )
    return np.hstack(runs)


def _count_extra_sentences(word_counts: np.ndarray, size: SpanSize) -> np.ndarray:
    """Count the additional sentences in the shortest span starting at each sentence."""
    indices = np.arange(len(word_counts))
    word_ends = np.cumsum(word_counts)
    word_starts = word_ends - word_counts
    default_last = np.maximum(
        indices + size.sentences - 1,
        np.searchsorted(word_ends, word_starts + size.min_words),
    )
    return (
        np.minimum(
            default_last, np.searchsorted(word_ends, word_starts + size.enough_words)
        )
        - indices
    )


def _remove_ranges_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    pairs = zip(
        *(column.to_numpy(zero_copy_only=False) for column in (texts, cuts)),
        strict=True,
    )
    return pa.array(
        [
            None if text is None else _remove_ranges(text, ranges)
            for text, ranges in pairs
        ],
        pa.string(),
    )


def _remove_ranges(text: str, cuts: np.ndarray) -> str:
    """Remove possibly overlapping character ranges, each packed as `start << 32 | end`."""
    parts, cursor = [], 0
    for start, end in (
        divmod(packed_range, 1 << 32) for packed_range in sorted(cuts.tolist())
    ):
        parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
