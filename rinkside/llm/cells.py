"""Partition vectors into cells by cosine similarity, for shard assignment and query routing.

Centroids are fitted by spherical k-means on a sample of at most `SAMPLE_NUMBERS` components. The
vectors in each cell are then counted, and oversized cells are split across as many shards as needed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.llm.arrays import as_lists, sizes_to_offsets, concat_ranges
from rinkside.llm.frames import uniform
from rinkside.llm.hnsw import DEGREE

MIN_SHARDS = 6
MAX_CELLS = 4096
SAMPLE_NUMBERS = 8_000_000
SAMPLE_PER_CELL = 256
KMEANS_ITERATIONS = 10
BATCH_ROWS = 1024
# Quantizing makes cosines exact in any summation order, so a retried task picks the same cells.
QUANTIZATION_STEP = 2.0**-11
# Upper bound on the difference between two cosine similarities.
MAX_COSINE_GAP = 3.0


@dataclass(frozen=True)
class Cells:
    """One cell per centroid, plus a final cell for vectors of any other dimension.

    Cell `i` holds `sizes[i]` vectors in `shard_counts[i]` shards, numbered from `first_shards[i]`.
    """

    centres: np.ndarray
    sizes: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, values_per_shard: int) -> "Cells":
        """Fit cells whose shards hold about `values_per_shard` components and neighbour links."""
        value_count = F.sum(F.size("embedding") + DEGREE).alias("numbers")
        aggs = F.count("*").alias("rows"), value_count
        dim_stats = vectors.groupBy(F.size("embedding").alias("length")).agg(*aggs)
        modal_dim, total_values = dim_stats.agg(
            F.max(F.struct("rows", "length")), F.sum("numbers")
        ).first()
        if not total_values:
            return cls._of([], [])
        shard_capacity = min(values_per_shard, total_values / MIN_SHARDS)
        num_cells = min(math.ceil(total_values / shard_capacity), MAX_CELLS)
        sample_size = min(
            num_cells * SAMPLE_PER_CELL, math.ceil(SAMPLE_NUMBERS / modal_dim.length)
        )
        sampled = sample(
            vectors.filter(F.size("embedding") == modal_dim.length),
            sample_size,
            modal_dim.rows,
        )
        centroids = _k_means(_normalize_embeddings(sampled["embedding"]), num_cells)

        nearest_cell = _apply_in_batches(
            lambda embeddings: pa.array(
                _cosine_gaps(centroids, embeddings).argmin(axis=1)
            ),
            "bigint",
        )
        sizes, shard_counts = np.zeros((2, len(centroids) + 1), np.int64)
        for cell, num_rows, num_values in (
            vectors.groupBy(nearest_cell.alias("cell")).agg(*aggs).collect()
        ):
            sizes[cell], shard_counts[cell] = num_rows, max(
                round(num_values / shard_capacity), 1
            )
        return cls(centroids, sizes, sizes_to_offsets(shard_counts)[:-1], shard_counts)

    @classmethod
    def of_index(cls, index: DataFrame) -> "Cells":
        """Reconstruct the cells from a stored index with `shard`, `centre` and `ids` columns."""
        aggs = F.sum(F.size("ids")), F.min("shard"), F.max("shard") - F.min("shard") + 1
        rows = sorted(
            index.groupBy("centre").agg(*aggs).collect(), key=lambda row: row[2]
        )
        return cls._of(
            [row.centre for row in rows if row.centre], [row[1:] for row in rows]
        )

    @classmethod
    def _of(
        cls, centroids: list[list[float]], cell_stats: list[tuple[int, int, int]]
    ) -> "Cells":
        if len(cell_stats) == len(centroids):
            cell_stats = [*cell_stats, (0, np.iinfo(np.int64).max, 0)]
        matrix = (
            np.array(centroids, np.float32)
            if centroids
            else np.empty((0, 0), np.float32)
        )
        return cls(matrix, *np.array(cell_stats).T)

    @property
    def shards(self) -> int:
        return int(self.shard_counts.sum())

    def centre_of(self, shard: int) -> np.ndarray:
        """Return the centroid of a shard's cell, or an empty array for the final cell."""
        cell = self._cell_of(shard)
        return self.centres[cell : cell + 1].ravel()

    def home_shard(self) -> Column:
        """Assign each row to one of its nearest cell's shards by row hash."""

        def assign_shards(embeddings: pa.ListArray, hashes: pa.Array) -> pa.Array:
            cells = _cosine_gaps(self.centres, embeddings).argmin(axis=1)
            return pa.array(
                self.first_shards[cells] + hashes.to_numpy() % self.shard_counts[cells]
            )

        return _apply_in_batches(
            assign_shards, "bigint", F.xxhash64("vec_id", "embedding")
        )

    def gaps_to(self, shard: int, embeddings: pa.ListArray) -> np.ndarray:
        """Return each vector's cosine with its nearest centroid minus that with the shard's."""
        return _cosine_gaps(self.centres, embeddings)[:, self._cell_of(shard)]

    def shards_within(self, max_gap: float, min_vectors: int) -> Column:
        """Return the shards of cells within `max_gap` of a row, widening to cover `min_vectors`."""

        def route(embeddings: pa.ListArray) -> pa.Array:
            gaps = _cosine_gaps(self.centres, embeddings)
            order = np.argsort(gaps, axis=1, kind="stable")
            gaps = np.take_along_axis(gaps, order, axis=1)
            sizes = self.sizes[order]
            is_needed = (sizes.cumsum(axis=1) - sizes < min_vectors) & np.isfinite(gaps)
            counts = self.shard_counts[order] * ((gaps <= max_gap) | is_needed)
            shards = concat_ranges(
                self.first_shards[order[counts > 0]], counts[counts > 0]
            )
            return as_lists(shards, sizes_to_offsets(counts.sum(axis=1)))

        return _apply_in_batches(route, "array<bigint>")

    def _cell_of(self, shard: int) -> int:
        return self.first_shards.searchsorted(shard, "right") - 1


def sample(vectors: DataFrame, sample_size: int, num_rows: int) -> pa.RecordBatch:
    """Sample 1 to `sample_size` of the `num_rows` vectors by hash; `num_rows` must be positive."""
    sample_key = uniform("vec_id", "embedding", F.lit("sample"))
    sampled = (
        vectors.filter(sample_key < 2 * sample_size / num_rows)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    # Duplicate rows share a sample key, so the filter may have dropped all of them.
    sampled = sampled or vectors.orderBy(sample_key).limit(1).toArrow()
    return pa.concat_batches(sampled.to_batches())


def _apply_in_batches(
    func: Callable[..., pa.Array], result_type: str, *extra_columns: Column
) -> Column:
    """Apply `func` to `embedding` and `extra_columns` in small batches.

    Batching limits the memory needed to compare each row with every centroid.
    """

    def apply_batched(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), BATCH_ROWS)
        batches = (
            [column.slice(start, BATCH_ROWS) for column in columns] for start in starts
        )
        return pa.concat_arrays([func(*batch) for batch in batches])

    return F.arrow_udf(apply_batched, result_type)("embedding", *extra_columns)


def _cosine_gaps(centroids: np.ndarray, embeddings: pa.ListArray) -> np.ndarray:
    """Return the cosine gap to the nearest cell per vector and cell; inf if dimensions differ."""
    dim_matches = pc.list_value_length(embeddings).to_numpy() == centroids.shape[1]
    gaps = np.full((len(embeddings), len(centroids) + 1), np.inf, np.float32)
    gaps[~dim_matches, -1] = 0
    if dim_matches.any():
        cosines = _normalize_embeddings(embeddings.filter(dim_matches)) @ centroids.T
        gaps[dim_matches, :-1] = cosines.max(axis=1, keepdims=True) - cosines
    return gaps


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    return _normalize_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    return (np.rint(scaled / QUANTIZATION_STEP) * QUANTIZATION_STEP).astype(np.float32)


def _k_means(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` centroids. Vectors are deduplicated, as duplicates always share a cluster."""
    points = np.random.default_rng(0).permutation(np.unique(unit_vectors, axis=0))
    centroids = points[:k].copy()
    batches = np.split(points, range(BATCH_ROWS, len(points), BATCH_ROWS))
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros(centroids.shape)
        for batch in batches:
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_used = sums.any(axis=1)
        centroids[is_used] = _normalize_rows(sums[is_used])
    return centroids
