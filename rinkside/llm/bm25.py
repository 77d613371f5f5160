"""Exact top-k BM25 search over a sharded inverted index.

Shards are built within each input partition, so indexing needs no shuffle and frequent terms cause
no skew. The document count, mean document length and per-term document frequencies are aggregated
across all shards. A document's score is therefore independent of its shard, and merging the
per-shard top-k results gives the exact global top-k.

A few pilot shards are searched first to set a score threshold (`floor`) for each query. A query
that can only exceed its threshold through rare terms is then routed to just the shards that might
contain a better document. The remaining queries, including most full-document ones, need nearly
every shard. They are packed into blocks and read alongside each shard, since replicating them per
shard would produce more data than the corpus itself.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.arrays import as_lists, sizes_to_offsets, run_offsets
from rinkside.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    text_slices,
)
from rinkside.llm.frames import aggregate_by_key, sanitize_text
from rinkside.llm.searching import (
    Arrays,
    get_top_k_hits,
    hash_partition,
    search_routes,
    search_shards,
)
from rinkside.llm.term_bounds import (
    SCORE_UNIT,
    find_candidate_shards,
    compute_term_max_scores,
    with_essential_terms,
)
from rinkside.llm.wand import PostingLists
from rinkside.llm.words import extract_terms
from rinkside.session import materialize

K1 = 1.2
B = 0.75
SHARD_POSTINGS = 2_500_000
BLOCK_TERMS = 1_000_000
# A query is routed if it is guaranteed to visit at most this fraction of the shards.
ROUTED_SHARE = 0.5
INDEX_SCHEMA = (
    "doc_ids array<bigint>, doc_lengths array<int>, terms array<bigint>, list_sizes array<int>, "
    "docs array<int>, uses array<int>, most_uses array<int>, least_spacings array<int>"
)
TERM_COLUMNS = ["query_id", "term", "weight", "floor"]


def build_index(docs: DataFrame, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """Build an index with one row of flat arrays per shard of about `shard_postings` postings.

    Terms are lowercased alphanumeric tokens, stored as 64-bit hashes. Every row with a `doc_id` is
    indexed as a document, including duplicates; a null text has no terms. Rows with a null id and
    extra columns are ignored. The index can be written to Parquet and reused.
    """

    def index_partition(batches: Batches) -> Iterator[Columns]:
        chunks, num_docs, shard_size = [], 0, 0
        for batch in batches:
            for rows in text_slices(batch["text"]):
                terms = extract_terms(batch["text"][rows])
                doc_indices, codes, term_freqs = terms.frequencies()
                ids = batch["doc_id"][rows].to_numpy().copy()
                postings = (num_docs + doc_indices).astype(np.int32), term_freqs.astype(
                    np.int32
                )
                chunks.append(
                    (ids, terms.counts, terms.hashes().view(np.int64)[codes], *postings)
                )
                num_docs = num_docs + len(ids)
                shard_size = shard_size + len(ids) + len(term_freqs)
                if shard_size >= shard_postings:
                    yield _build_inverted_shard(chunks)
                    num_docs = shard_size = 0
        if chunks:
            yield _build_inverted_shard(chunks)

    shards = map_partitions(
        _select_id_and_text(docs, "doc_id"), index_partition, INDEX_SCHEMA
    )
    return materialize(shards.withColumn("shard", F.monotonically_increasing_id()))


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, k1: float = K1, b: float = B
) -> DataFrame:
    """Return each query's top `k` documents as `query_id`, `rank` (1-based), `doc_id` and `score`.

    A query has a `query_id` and a `text` of any length. Each of its distinct terms contributes
    `ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))`.
    Ties are broken by ascending `doc_id`. Only documents matching a query term are returned, so a
    null or empty query produces no rows. Rows with the same `query_id` form one query, and rows
    with a null id are ignored. The result is empty if `queries` or `index` is empty.
    """
    shard_length = F.aggregate(
        "doc_lengths", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    num_shards, num_docs, total_length = index.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("doc_ids"))), F.sum(shard_length)
    ).first()
    mean_length = total_length / num_docs if total_length else 1.0
    search = partial(_search_shard, k=k, k1=k1, b=b, mean_length=mean_length)
    max_scores = compute_term_max_scores(index, k1, b, mean_length)
    query_terms = materialize(_weight_query_terms(max_scores, queries, num_docs))

    num_pilots = max(math.ceil(math.sqrt(num_shards)), 1)
    sampled_shards = index.select("shard").orderBy(F.xxhash64("shard")).take(num_pilots)
    is_pilot = F.col("shard").isin([row.shard for row in sampled_shards])
    pilot_shards = materialize(
        index.filter(is_pilot).repartitionByRange(num_pilots, "shard")
    )
    cores = index.sparkSession.sparkContext.defaultParallelism
    blocks = _build_query_blocks(
        query_terms.withColumn("floor", F.lit(0.0)), max(cores // num_pilots, 1)
    )
    pilot_hits = materialize(
        get_top_k_hits(search_shards(pilot_shards, blocks, search), k)
    )

    score_threshold = (F.col("score") - SCORE_UNIT).alias("floor")
    thresholds = pilot_hits.filter(F.col("rank") == k).select(
        "query_id", score_threshold
    )
    annotated_terms = materialize(
        with_essential_terms(
            query_terms.join(thresholds, "query_id", "left").fillna(0.0, "floor")
        )
    )
    is_routed = F.col("key_lists") <= ROUTED_SHARE * num_shards
    routed_terms = annotated_terms.filter(is_routed)
    candidate_shards = find_candidate_shards(routed_terms, max_scores.filter(~is_pilot))
    routes = routed_terms.select(TERM_COLUMNS).join(candidate_shards, "query_id")
    remaining_shards = index.filter(~is_pilot)

    def search_routed(shard: Arrays, rows: pa.RecordBatch) -> Columns:
        return search(
            shard, {f"{name}s": rows[name].to_numpy() for name in TERM_COLUMNS}
        )

    hits = (
        pilot_hits.drop("rank")
        .union(
            search_routes(
                remaining_shards, routes, F.lit(1 / BLOCK_TERMS), search_routed
            )
        )
        .union(
            search_shards(
                remaining_shards,
                _build_query_blocks(annotated_terms.filter(~is_routed), 1),
                search,
            )
        )
    )
    return get_top_k_hits(hits, k).withColumnRenamed("id", "doc_id")


def _select_id_and_text(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).cast("bigint"), sanitize_text().alias("text")).dropna(
        subset=key
    )


def _build_inverted_shard(chunks: list[tuple[np.ndarray, ...]]) -> Columns:
    """Merge `chunks` into a shard, with documents numbered by id and postings sorted by term.

    Clears `chunks` in place. A posting's spacing is its document length divided by its term
    frequency, rounded down.
    """
    ids, lengths, hashes, docs, term_freqs = map(
        np.concatenate, zip(*chunks, strict=True)
    )
    chunks.clear()
    id_order = np.argsort(ids, kind="stable")
    docs = np.argsort(id_order).astype(np.int32)[docs]
    vocabulary, term_indices, sizes = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    order = np.argsort(term_indices << 32 | docs)
    lengths = lengths[id_order]
    docs = docs[order]
    term_freqs = term_freqs[order]
    starts = sizes_to_offsets(sizes)[:-1]
    term_bounds = np.maximum.reduceat(term_freqs, starts), np.minimum.reduceat(
        lengths[docs] // term_freqs, starts
    )
    arrays = ids[id_order], lengths, vocabulary, sizes, docs, term_freqs, *term_bounds
    return [as_lists(array) for array in arrays]


def _weight_query_terms(
    max_scores: DataFrame, queries: DataFrame, num_docs: int
) -> DataFrame:
    """Return each query's distinct indexed terms with global IDF `weight`, `peak` and `holders`."""

    def tokenize(batch: pa.RecordBatch) -> Columns:
        terms = extract_terms(batch["text"])
        query_indices, codes, _ = terms.frequencies()
        return (
            batch["query_id"].take(query_indices),
            terms.hashes().view(np.int64)[codes],
        )

    query_terms = map_texts(
        _select_id_and_text(queries, "query_id"),
        tokenize,
        "query_id bigint, term bigint",
    )
    aggs = (
        F.sum("size").alias("df"),
        F.max("peak").alias("peak"),
        F.count("*").alias("holders"),
    )
    indexed_terms = query_terms.distinct().join(
        aggregate_by_key(max_scores, "term", *aggs), "term"
    )
    idf = F.log(1 + (num_docs - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias(
        "weight"
    )
    return indexed_terms.select("query_id", "term", idf, "peak", "holders")


def _build_query_blocks(query_terms: DataFrame, min_blocks: int) -> DataFrame:
    """Pack rows of `query_id`, `term`, `weight` and `floor` into one row of arrays per block."""
    query_terms = query_terms.select(TERM_COLUMNS)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        if batches := list(batches):
            rows = pa.concat_batches(batches).sort_by("query_id")
            yield [as_lists(column.to_numpy()) for column in rows.columns]

    num_blocks = max(math.ceil(query_terms.count() / BLOCK_TERMS), min_blocks)
    partitioned = hash_partition(query_terms, F.col("query_id"), num_blocks)
    schema = ", ".join(
        f"{name}s array<{data_type}>" for name, data_type in query_terms.dtypes
    )
    return materialize(map_partitions(partitioned, pack_partition, schema))


def _search_shard(
    shard: Arrays, block: Arrays, k: int, k1: float, b: float, mean_length: float
) -> Columns:
    """Return the top `k` documents in a shard for each query in a block."""
    positions = np.searchsorted(shard["terms"], block["terms"])
    in_shard = positions < len(shard["terms"])
    in_shard[in_shard] = shard["terms"][positions[in_shard]] == block["terms"][in_shard]
    if not in_shard.any():
        return [], [], []
    query_ids = block["query_ids"][in_shard]
    weights = np.zeros(len(shard["terms"]))
    weights[positions[in_shard]] = block["weights"][in_shard]
    length_norms = k1 * (1 - b + b * shard["doc_lengths"] / mean_length)
    posting_lists = _score_posting_lists(shard, weights, length_norms, k1)

    list_indices = (np.cumsum(weights > 0) - 1)[positions[in_shard]]
    starts = run_offsets(query_ids)[:-1]
    queries = zip(
        np.split(list_indices, starts[1:]),
        block["floors"][in_shard][starts],
        strict=True,
    )
    docs, scores = zip(
        *(posting_lists.top(indices, k, threshold) for indices, threshold in queries),
        strict=True,
    )
    hit_query_ids = np.repeat(query_ids[starts], [len(hits) for hits in docs])
    return hit_query_ids, shard["doc_ids"][np.concatenate(docs)], np.concatenate(scores)


def _score_posting_lists(
    shard: Arrays, weights: np.ndarray, length_norms: np.ndarray, k1: float
) -> PostingLists:
    """Return the posting lists of positively weighted terms, with each posting's BM25 score."""
    term_mask = weights > 0
    sizes = shard["list_sizes"][term_mask]
    posting_mask = np.repeat(term_mask, shard["list_sizes"])
    docs = shard["docs"][posting_mask]
    term_freqs = shard["uses"][posting_mask]
    scores = (
        np.repeat(weights[term_mask], sizes)
        * term_freqs
        * (k1 + 1)
        / (term_freqs + length_norms[docs])
    )
    return PostingLists(
        docs, np.ceil(scores / SCORE_UNIT) * SCORE_UNIT, sizes, len(length_norms)
    )
