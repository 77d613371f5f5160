"""Compute topic labels and token counts for unlabeled corpora, for use in data mixing."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.arrays import as_binary, as_matrix
from rinkside.llm.batches import Batches, Columns, map_partitions, map_texts
from rinkside.llm.frames import text_hash, sanitize_text
from rinkside.llm.pieces import count_token_ids
from rinkside.llm.words import CACHED_SLICE_BYTES, Words, split_with_leading_spaces
from rinkside.session import materialize

TOPICS = 8
PASSES = 5
PROFILE_SIZE = 256
LANGUAGE_SLOTS = 251
DOCUMENT_SCHEMA = (
    "doc_id bigint, text_id bigint, source string, lang string, tokens bigint"
)

Grouping = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def describe_documents(
    docs: DataFrame, tokenizer_path: str, topics: int = TOPICS
) -> DataFrame:
    """Return each row's `doc_id`, `text_id`, `source`, `lang`, token count (`tokens`) and `topic`.

    Topics are assigned by spherical k-means over the hashed word counts of all documents. Each
    language's centroid is projected out first, so documents do not simply cluster by language.
    Texts are never truncated; null or empty text has 0 tokens and topic 0. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text_hash().alias("text_id"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        sanitize_text().alias("text"),
    )
    profile_fn = partial(_build_profiles, tokenizer_path)
    schema = f"{DOCUMENT_SCHEMA}, profile binary"
    profiles = materialize(map_texts(texts, profile_fn, schema, CACHED_SLICE_BYTES))
    profiles = profiles.withColumn(
        "slot", F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_SLOTS))
    )
    lang_centroids = _compute_centroids(
        profiles, lambda points, slots: (points, slots), LANGUAGE_SLOTS
    )

    def make_grouping(centroids: np.ndarray) -> Grouping:
        def assign_clusters(
            points: np.ndarray, slots: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            lang_vectors = lang_centroids[slots]
            residuals = np.rint(
                points - np.vecdot(points, lang_vectors)[:, None] * lang_vectors
            )
            return residuals, (residuals @ centroids.T).argmax(axis=1)

        return assign_clusters

    grouping = make_grouping(
        np.random.default_rng(0).standard_normal((topics, PROFILE_SIZE))
    )
    for _ in range(PASSES):
        grouping = make_grouping(_compute_centroids(profiles, grouping, topics))

    def assign_topics(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.drop_columns(["profile", "slot"]).columns, _apply_grouping(
                grouping, batch
            )[1]

    return materialize(
        map_partitions(profiles, assign_topics, f"{DOCUMENT_SCHEMA}, topic int")
    )


def _build_profiles(tokenizer_path: str, batch: pa.RecordBatch) -> Columns:
    """Count each text's tokens and vectorize it by signed feature hashing of sqrt word counts."""
    raw_words = split_with_leading_spaces(batch["text"])
    token_counts = count_token_ids(batch["text"], raw_words, tokenizer_path)
    terms = pc.utf8_lower(
        pc.utf8_trim_whitespace(raw_words.vocabulary)
    ).dictionary_encode()
    words = Words(
        terms.dictionary, terms.indices.to_numpy()[raw_words.codes], raw_words.bounds
    )
    text_indices, codes, counts = words.frequencies()
    signs, buckets = np.divmod(words.hashes() % (2 * PROFILE_SIZE), PROFILE_SIZE)
    cells = text_indices * PROFILE_SIZE + buckets.astype(np.int64)[codes]
    sums = np.bincount(
        cells, np.sqrt(counts) * (2.0 * signs - 1)[codes], len(batch) * PROFILE_SIZE
    )
    profiles = np.rint(127 * _normalize_rows(sums.reshape(len(batch), -1))).astype(
        np.int8
    )
    return *batch.drop_columns("text").columns, token_counts, as_binary(profiles)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _apply_grouping(
    grouping: Grouping, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return grouping(
        as_matrix(batch["profile"], np.int8).astype(float), batch["slot"].to_numpy()
    )


def _compute_centroids(
    profiles: DataFrame, grouping: Grouping, num_groups: int
) -> np.ndarray:
    """Return each group's unit-length centroid. Integer sums keep it independent of partitioning."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros((num_groups, PROFILE_SIZE))
        for batch in batches:
            points, labels = _apply_grouping(grouping, batch)
            for label in np.unique(labels):
                sums[label] += points[labels == label].sum(axis=0)
        yield np.flatnonzero(sums), sums[sums != 0]

    partial_sums = map_partitions(
        profiles.select("profile", "slot"), sum_partition, "cell bigint, part double"
    )
    totals = np.zeros(num_groups * PROFILE_SIZE)
    for cell, total in partial_sums.groupBy("cell").sum("part").collect():
        totals[cell] = total
    return _normalize_rows(totals.reshape(num_groups, -1))
