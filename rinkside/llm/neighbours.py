"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are sharded by direction, so a query searches only the few closest shards. Duplicate vectors
within a shard share one node. The index is a table with one row of flat arrays per graph; it can be
saved as Parquet and reloaded for later searches.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rinkside.llm.arrays import as_lists, sizes_to_offsets, concat_ranges, run_offsets
from rinkside.llm.batches import Batches, Columns, map_partitions
from rinkside.llm.cells import MAX_COSINE_GAP, Cells, sample
from rinkside.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, Graph
from rinkside.llm.searching import (
    HITS_SCHEMA,
    Arrays,
    row_to_arrays,
    get_top_k_hits,
    search_routes,
)
from rinkside.session import materialize, ship_package

# Size of a shard and of a query block, in array elements (vector components plus neighbours).
SHARD_NUMBERS = 4_000_000
BLOCK_NUMBERS = 1_000_000
SEARCH_BEAM = 64
MAX_BEAM = 2048
PROBE_QUERIES = 48
ROUTE_PROBES = 256
TARGET_RECALL = 0.95
# Fraction of the allowed recall loss that may come from shards a query is not routed to.
ROUTING_MISSES = 0.2
RESCORED_NUMBERS = 2_000_000
# Tolerance for rounding error due to summation order, relative to the largest possible score.
ROUNDING = 1e-12

# Maps a batch of queries to the (query index, candidate node) pairs to score.
CandidateFinder = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
# Maps a shard and a block of queries of the same dimension to their hits.
SearchFn = Callable[[Arrays, Arrays], Columns]


def build_index(vectors: DataFrame, shard_numbers: int = SHARD_NUMBERS) -> DataFrame:
    """Build an index of the `embedding` column, keyed by `vec_id`.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Rows are deduplicated, and other columns are ignored. Each vector
    dimension gets separate graphs. Node `i` of a graph represents `copies[i]` ids. Sampling is used
    only to fit the shard centroids (see `cells`). Empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors)
    cells = Cells.fit(valid_df, shard_numbers)

    def build_shard_graphs(batches: Batches) -> Iterator[Columns]:
        if batches := list(batches):
            shard_rows = pa.concat_batches(batches)
            shard = shard_rows["shard"][0].as_py()
            for dim in (
                pc.list_value_length(shard_rows["embedding"]).unique().to_pylist()
            ):
                graph = _build_graph_arrays(_select_by_dimension(shard_rows, dim))
                yield [shard], *map(as_lists, (cells.centre_of(shard), *graph))

    sharded_df = valid_df.withColumn("shard", cells.home_shard())
    sharded_df = sharded_df.repartitionById(
        max(cells.shards, 1), F.col("shard").cast("int")
    )
    schema = (
        "shard bigint, centre array<float>, ids array<bigint>, copies array<int>, "
        f"vectors {dict(valid_df.dtypes)['embedding']}, neighbours array<int>"
    )
    return materialize(map_partitions(sharded_df, build_shard_graphs, schema))


def find_nearest(
    index: DataFrame, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank` (from 1), `vec_id` and `score`.

    Queries have a `vec_id` and an `embedding`, validated as in `build_index`. Candidates are all
    vectors with the same dimension and a different id; queries with the same id share a ranking.
    `score` is the double-precision inner product of the original vectors. Ties go to the lower id.

    Recall is measured against brute force twice, each time on a hash-based sample of queries. The
    index-wide measurement sets how far from its own cell a query is routed. The per-task one widens
    the search beam until the combined recall reaches `target_recall`. A task falls back to exact
    search if its shard's vectors are too similar for the graph to rank at any beam width. Returns
    no rows if the queries or the index are empty.
    """
    routing_recall = 1 - ROUTING_MISSES * (1 - target_recall)

    def search_shard(shard: Arrays, block: Arrays) -> Columns:
        vectors = _to_matrix(shard, "copies")
        query_vectors = _to_matrix(block, "ids")
        graph = Graph(_augment_to_unit_norm(vectors), shard["neighbours"])
        probes = query_vectors[np.argsort(_hash_ids(block["ids"]))[:PROBE_QUERIES]]
        beam = _tune_beam_width(
            graph, vectors, probes, k + 1, target_recall / routing_recall
        )
        if beam is None:
            return _search_exact(shard, block, k)
        batch_size = min(
            SEARCH_BATCH_SIZE,
            math.ceil(RESCORED_NUMBERS / (beam * query_vectors.shape[1])),
        )
        return _rescore_candidates(
            shard, block, partial(_find_approximate_nodes, graph, beam), batch_size, k
        )

    cells = Cells.of_index(index)
    valid_queries = _prepare_queries(queries)
    gap = _tune_gap(index, cells, valid_queries, k, routing_recall)
    return _search(
        index, valid_queries, cells.shards_within(gap, k + 1), search_shard, k
    )


def find_exact_nearest(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute the exact result that `find_nearest` approximates, by brute force."""
    all_shards = Cells.of_index(index).shards_within(MAX_COSINE_GAP, k + 1)
    return _search(
        index, _prepare_queries(queries), all_shards, partial(_search_exact, k=k), k
    )


def measure_recall(index: DataFrame, queries: DataFrame, k: int) -> float | None:
    """Return the recall@k of `find_nearest`, or None if the queries have no true neighbours."""
    approx_df = find_nearest(index, queries, k).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    exact_df = find_exact_nearest(index, queries, k).join(
        approx_df.distinct(), ["query_id", "vec_id"], "left"
    )
    return exact_df.agg(F.avg(F.coalesce("found", F.lit(0)))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    ship_package(vectors.sparkSession)
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    return vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )


def _prepare_queries(queries: DataFrame) -> DataFrame:
    return materialize(_filter_valid_vectors(queries).distinct())


def _select_by_dimension(batch: pa.RecordBatch, dim: int) -> Arrays:
    """Return the `ids` (first column) and flattened `vectors` of the rows with dimension `dim`."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), dim))
    return {
        "ids": batch.column(0).to_numpy(),
        "vectors": batch["embedding"].flatten().to_numpy(),
    }


def _build_graph_arrays(rows: Arrays) -> tuple[np.ndarray, ...]:
    """Build a graph from the rows and return its `ids`, `copies`, `vectors` and `neighbours`."""
    unique_vectors, nodes = np.unique(
        _to_matrix(rows, "ids"), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    nodes, ids = np.unique([np.argsort(order)[nodes.ravel()], rows["ids"]], axis=1)
    graph = Graph.build(_augment_to_unit_norm(unique_vectors[order]))
    return (
        ids.copy(),
        np.bincount(nodes),
        unique_vectors[order].ravel(),
        graph.neighbours,
    )


def _search(
    index: DataFrame, queries: DataFrame, shards: Column, search_fn: SearchFn, k: int
) -> DataFrame:
    """Route each query to its `shards`, search them, and merge the hits."""
    query_id = F.col("vec_id").alias("query_id")
    shard = F.explode(shards).alias("shard")
    routes = queries.select(query_id, "embedding", shard)
    block_fraction = F.size("embedding") / BLOCK_NUMBERS
    hits = search_routes(
        index, routes, block_fraction, partial(_search_matching_dimension, search_fn)
    )
    return get_top_k_hits(hits, k).withColumnRenamed("id", "vec_id")


def _search_matching_dimension(
    search_fn: SearchFn, shard: Arrays, queries: pa.RecordBatch
) -> Columns:
    """Search a shard using only the queries that match its vector dimension."""
    block = _select_by_dimension(queries, _to_matrix(shard, "copies").shape[1])
    if not len(block["ids"]):
        return [], [], []
    return search_fn(shard, block | {"vectors": block["vectors"].astype(np.float64)})


def _tune_gap(
    index: DataFrame, cells: Cells, queries: DataFrame, k: int, recall: float
) -> float:
    """Return the smallest cosine gap at which routing reaches `recall` on a sample of queries."""
    if not (num_queries := queries.count()):
        return 0.0
    probes = sample(queries, ROUTE_PROBES, num_queries).sort_by("vec_id")

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            hits = _search_matching_dimension(
                partial(_search_exact, k=k), row_to_arrays(row), probes
            )
            gaps = cells.gaps_to(row["shard"].as_py(), probes["embedding"])
            yield *hits, gaps[probes["vec_id"].to_numpy().searchsorted(hits[0])]

    exact_df = get_top_k_hits(
        map_partitions(index, score_partition, f"{HITS_SCHEMA}, gap float"), k, "gap"
    )
    gaps = [min(row.gap, MAX_COSINE_GAP) for row in exact_df.select("gap").collect()]
    return float(np.quantile(gaps, recall, method="higher")) if gaps else 0.0


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return np.array([xxh3_64_intdigest(vec_id.tobytes()) for vec_id in ids], np.uint64)


def _to_matrix(arrays: Arrays, row_count_key: str) -> np.ndarray:
    return arrays["vectors"].reshape(len(arrays[row_count_key]), -1)


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors by a common factor and append a component that gives each unit norm.

    Queries have 0 in the extra component, which reduces maximum inner product search to nearest
    neighbour search and lets the graph be built on a true distance metric.
    """
    scaled = vectors.astype(np.float64) / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    extra_component = np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))
    return np.column_stack([scaled, extra_component]).astype(np.float32)


def _find_approximate_nodes(
    graph: Graph, beam: int, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    directions = np.pad(
        queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
    )
    nodes = graph.search(directions.astype(np.float32), beam)
    return np.nonzero(nodes != NO_NODE)[0], nodes[nodes != NO_NODE]


def _find_exact_nodes(
    vectors: np.ndarray, k: int, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's top `k` nodes by brute force, including ties within rounding error."""
    scores = queries @ vectors.T
    kth_score = np.sort(scores, axis=1)[:, -min(k, len(vectors))]
    tolerance = ROUNDING * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    return np.nonzero(~(scores < (kth_score - tolerance)[:, None]))


def _tune_beam_width(
    graph: Graph, vectors: np.ndarray, probes: np.ndarray, k: int, target_recall: float
) -> int | None:
    """Return the smallest tested beam width that reaches `target_recall` on the probes, or None."""
    is_true_neighbour = np.zeros((len(probes), len(vectors)), bool)
    is_true_neighbour[_find_exact_nodes(vectors, k, probes)] = True
    beam = max(SEARCH_BEAM, k)
    while beam <= max(MAX_BEAM, k):
        query_idx, nodes = _find_approximate_nodes(graph, beam, probes)
        hits = np.minimum(
            np.bincount(query_idx, is_true_neighbour[query_idx, nodes]), k
        )
        if hits.mean() >= target_recall * min(k, len(vectors)):
            return beam
        beam += beam // 2
    return None


def _search_exact(shard: Arrays, block: Arrays, k: int) -> Columns:
    vectors = _to_matrix(shard, "copies").astype(np.float64)
    batch_size = math.ceil(RESCORED_NUMBERS / vectors.size)
    return _rescore_candidates(
        shard, block, partial(_find_exact_nodes, vectors, k + 1), batch_size, k
    )


def _rescore_candidates(
    shard: Arrays,
    block: Arrays,
    find_candidates: CandidateFinder,
    batch_size: int,
    k: int,
) -> Columns:
    """Score candidate nodes exactly, in batches of queries, and keep the top `k` ids per query."""
    vectors = _to_matrix(shard, "copies")
    query_vectors = _to_matrix(block, "ids")
    id_offsets = sizes_to_offsets(shard["copies"])
    hits = []
    for start in range(0, len(query_vectors), batch_size):
        query_idx, nodes = find_candidates(query_vectors[start : start + batch_size])
        query_idx += start
        scores = (vectors[nodes] * query_vectors[query_idx]).sum(axis=1)
        copies = np.minimum(shard["copies"][nodes], k + 1)
        ids = shard["ids"][concat_ranges(id_offsets[nodes], copies)]
        query_ids = np.repeat(block["ids"][query_idx], copies)
        scores = np.repeat(scores, copies)
        order = np.lexsort((ids, -scores, query_ids))
        order = order[(ids != query_ids)[order]]
        bounds = run_offsets(query_ids[order])
        top_k = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
        hits.append((query_ids[top_k], ids[top_k], scores[top_k]))
    return [np.concatenate(column) for column in zip(*hits, strict=True)]
