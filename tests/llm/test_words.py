import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rinkside.llm.arrays import merge_labels
from rinkside.llm.batches import text_slices, rebatch_by_key
from rinkside.llm.words import (
    WordCache,
    split_lowercase_words,
    split_with_leading_spaces,
    extract_terms,
)

TEXTS = st.lists(
    st.none() | st.text("aB é\n\t.-1中", max_size=12), min_size=2, max_size=6
)


def to_word_lists(words):
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_word_splitting_matches_python_reference(texts):
    column = pa.array(texts, pa.string())[1:]
    strings = [text or "" for text in texts[1:]]
    assert to_word_lists(split_lowercase_words(column)) == [
        text.lower().split() for text in strings
    ]
    assert to_word_lists(extract_terms(column)) == [
        re.findall(r"\w+", text.lower()) for text in strings
    ]
    assert to_word_lists(split_with_leading_spaces(column)) == [
        re.findall(" +[^ ]*|[^ ]+", text) for text in strings
    ]


def test_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return [len(word) for word in words]

    cache = WordCache(compute_lengths, pa.int64(), max_bytes=100)
    for vocabulary in (["a", "bb"], ["bb", "ccc"], [], ["d" * 100], ["a"]):
        actual = cache.lookup(pa.array(vocabulary, pa.string()))
        assert actual.to_pylist() == [len(word) for word in vocabulary]
    assert cache_misses == ["a", "bb", "ccc", "d" * 100, "a"]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["ab", None, "c" * 30, "d", "e"])
    assert text_slices(texts, 10) == [slice(0, 2), slice(2, 5)]


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3], [4])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert rebatched == [[1, 1], [2, 2, 2, 2], [3, 4]]


def test_merge_labels_assigns_min_index_per_connected_component():
    labels = np.arange(7)
    merge_labels(labels, np.array([6, 5, 3, 4]), np.array([5, 3, 1, 2]))
    assert labels.tolist() == [0, 1, 2, 1, 2, 1, 1]
