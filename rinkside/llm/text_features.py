"""Extract fixed-size, length-normalized feature vectors from text."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rinkside.llm.arrays import concat_ranges
from rinkside.llm.shingles import WORD_HASH_MULTIPLIER
from rinkside.llm.words import Words, split_lowercase_words

# Byte classes to count. All other bytes, such as those of accented letters, share one extra class.
BYTE_CLASSES = (
    "aeiou",
    "bcdfghlmnprst",
    "jkqvwxyz",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    *string.punctuation,
)
CLASS_OF_BYTE = np.array(
    [
        next((n for n, members in enumerate(BYTE_CLASSES) if chr(byte) in members), -1)
        + 1
        for byte in range(256)
    ]
)
# Inclusive upper bounds of the word length buckets. Longer words go in an overflow bucket.
WORD_LENGTHS = (1, 2, 3, 4, 6, 9, 14, 24)
# Added to every denominator so that very short texts do not produce extreme ratios.
SMOOTHING_WORDS = 8
SMOOTHING_BYTES = 48
# Long texts naturally repeat most words, so repeats are counted within windows of this size.
WINDOW_WORDS = 200
PHRASE_WORDS = 5


class WordFeatures(NamedTuple):
    """A mapping from sorted word `hashes` to indices in a binary feature vector of size `width`."""

    hashes: np.ndarray
    features: np.ndarray
    width: int

    @classmethod
    def of(cls, hashes: Sequence[int], max_width: int) -> "WordFeatures":
        """Assign one feature per word, bucketing adjacent words if there are over `max_width`."""
        hashes, width = np.array(hashes, np.int64), min(len(hashes), max_width)
        order = np.argsort(hashes)
        return cls(hashes[order], order * width // max(len(hashes), 1), width)


def extract_text_features(texts: pa.Array, word_features: WordFeatures) -> np.ndarray:
    """Return one feature vector per non-null text. The last value is 0 only if it has no words.

    Each vector holds ratios for character classes, word lengths and repeats, presence indicators
    for the words in `word_features`, and the text's length.
    """
    words = split_lowercase_words(texts)
    text_indices, codes, term_freqs = words.frequencies()
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_indices, term_freqs - 1)
    hashes = words.hashes()
    word_stats = np.column_stack(
        [_count_words_by_length(words), max_repeats, *_count_repeats(words, hashes)]
    )
    ratios = np.hstack(
        [
            _compute_byte_class_ratios(texts),
            word_stats / (words.counts[:, None] + SMOOTHING_WORDS),
        ]
    )

    hashes = hashes.view(np.int64)
    has_feature = np.isin(hashes, word_features.hashes)[codes]
    feature_indices = word_features.features[
        np.searchsorted(word_features.hashes, hashes[codes[has_feature]])
    ]
    indicators = np.zeros((len(texts), word_features.width))
    indicators[text_indices[has_feature], feature_indices] = 1
    log_length = np.log1p(np.minimum(words.counts, WINDOW_WORDS)) / 10
    return np.column_stack([ratios, np.sqrt(ratios), indicators, log_length])


def _compute_byte_class_ratios(texts: pa.Array) -> np.ndarray:
    encoded_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encoded_texts
        ]
    )
    class_counts = byte_counts @ np.eye(len(BYTE_CLASSES) + 1)[CLASS_OF_BYTE]
    return class_counts / (class_counts.sum(axis=1, keepdims=True) + SMOOTHING_BYTES)


def _count_words_by_length(words: Words) -> np.ndarray:
    num_buckets = len(WORD_LENGTHS) + 1
    buckets = np.searchsorted(WORD_LENGTHS, pc.utf8_length(words.vocabulary).to_numpy())
    flat_indices = words.owners * num_buckets + buckets[words.codes]
    return np.bincount(flat_indices, minlength=len(words.counts) * num_buckets).reshape(
        -1, num_buckets
    )


def _count_repeats(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """Count each text's consecutive word repeats, word repeats in a window, and phrase repeats."""
    text_indices = words.owners
    word_hashes = hashes[words.codes]
    positions = concat_ranges(np.zeros_like(words.counts), words.counts)
    phrase_hashes = word_hashes
    for lag in range(1, PHRASE_WORDS):
        phrase_hashes = phrase_hashes * WORD_HASH_MULTIPLIER + np.roll(word_hashes, lag)

    def find_duplicates(group_starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the text index of each key already seen in its group of consecutive words."""
        sorted_keys = np.sort(group_starts << 32 | (keys >> 32).astype(np.int64))
        return text_indices[sorted_keys[1:][np.diff(sorted_keys) == 0] >> 32]

    word_indices = np.arange(len(positions))
    ends_phrase = positions >= PHRASE_WORDS - 1
    repeat_text_indices = (
        text_indices[(word_hashes == np.roll(word_hashes, 1)) & (positions > 0)],
        find_duplicates(word_indices - positions % WINDOW_WORDS, word_hashes),
        find_duplicates(
            (word_indices - positions)[ends_phrase], phrase_hashes[ends_phrase]
        ),
    )
    return [
        np.bincount(indices, minlength=len(words.counts))
        for indices in repeat_text_indices
    ]
