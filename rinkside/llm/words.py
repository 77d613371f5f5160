"""Dictionary-encode the words in texts, so each distinct word is processed once per slice."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rinkside.llm.arrays import sizes_to_offsets

SPACE = ord(" ")
# Each lookup scans the whole cache, so callers amortize it over text slices of this size.
CACHED_SLICE_BYTES = 6 << 20
CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 2000


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `i` is `vocabulary[codes[bounds[i] : bounds[i + 1]]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text index of each word occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in the vocabulary."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and term frequency of each distinct word per text."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one integer per word occurrence, for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split on whitespace. A null text has no words."""
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    word_lists = pc.utf8_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return _dictionary_encode(word_lists.flatten(), sizes_to_offsets(counts))


def extract_terms(texts: pa.Array) -> Words:
    """Extract lowercase alphanumeric terms."""
    return split_lowercase_words(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " ")
    )


def split_with_leading_spaces(texts: pa.Array) -> Words:
    """Split texts losslessly before each run of spaces, so words keep their leading spaces."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, content = (buffer or pa.py_buffer(b"") for buffer in texts.buffers())
    text_starts = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    start, end = text_starts[0], text_starts[-1]
    is_space = np.frombuffer(content, np.uint8)[start:end] == SPACE
    is_start = np.zeros(end - start + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[text_starts - start] = True
    word_starts = (np.flatnonzero(is_start) + start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), content
    )
    return _dictionary_encode(words, np.searchsorted(word_starts, text_starts))


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class WordCache:
    """Memoizes an expensive per-word function. Above `max_bytes`, keeps only the latest lookup."""

    def __init__(
        self,
        compute: Callable[[Sequence[str]], list],
        value_type: pa.DataType,
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def lookup(self, vocabulary: pa.StringArray) -> pa.Array:
        """Return each word's value, computing any cache misses. The words must be distinct."""
        vocab_indices = pc.index_in(self._words, value_set=vocabulary)
        slots = np.full(len(vocabulary), -1)
        slots[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))

        new_words = vocabulary.take(misses)
        batches = batched(new_words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        computed = [
            pa.array(self._compute(words), self._values.type) for words in batches
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, *computed])

        values = self._values.take(slots)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = vocabulary, values
        return values
