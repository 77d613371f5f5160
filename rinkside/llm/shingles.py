"""Word shingling, MinHash signatures and exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rinkside.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from rinkside.llm.words import split_lowercase_words

NUM_PERMUTATIONS = 128
# The multipliers are odd, so each one defines a permutation of the 64-bit hash space.
MINHASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(b"%d" % number) | 1 for number in range(NUM_PERMUTATIONS)],
    np.uint64,
)
WORD_HASH_MULTIPLIER = np.uint64(xxh3_64_intdigest(b"word") | 1)
SHINGLES_PER_CHUNK = 4096


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercase `size`-word shingles in text order, and per-text counts.

    A text with fewer than `size` words, including an empty text, produces a single shingle.
    """
    words = split_lowercase_words(texts)
    starts = words.bounds[:-1] + size * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()[words.codes]
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes = hashes * WORD_HASH_MULTIPLIER + padded[offset : offset - size]
    counts = np.maximum(words.counts - size + 1, 1)
    return hashes[concat_ranges(starts, counts)], counts


def compute_minhash_signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each text's minimum hash under `NUM_PERMUTATIONS` permutations.

    Two texts have the same minimum hash with a probability equal to their Jaccard similarity.
    """
    starts = sizes_to_offsets(counts)[:-1]
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts)
        for multiplier in MINHASH_MULTIPLIERS
    ]
    return np.column_stack(min_hashes).astype(np.uint32)


def compute_pairwise_jaccard(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity matrix, with zeros on the diagonal."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = np.repeat(np.arange(len(counts)), counts)[order]
    is_distinct = np.append(
        True, (shingles[1:] != shingles[:-1]) | (text_indices[1:] != text_indices[:-1])
    )
    shingles = shingles[is_distinct]
    text_indices = text_indices[is_distinct]
    set_sizes = np.bincount(text_indices)

    doc_freqs = np.diff(run_offsets(shingles))
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    intersections = np.zeros((len(counts), len(counts)))
    for start in range(0, len(doc_freqs), SHINGLES_PER_CHUNK):
        chunk_freqs = doc_freqs[start : start + SHINGLES_PER_CHUNK]
        incidence = np.zeros((len(counts), len(chunk_freqs)), np.float32)
        rows = text_indices[offsets[start] : offsets[start + len(chunk_freqs)]]
        incidence[rows, np.repeat(np.arange(len(chunk_freqs)), chunk_freqs)] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)
