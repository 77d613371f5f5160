"""Bin training features, pack examples into blocks, and build per-block gradient histograms."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.models.trees import GRADIENT_UNIT, add_trees, find_leaves
from rinkside.session import ship_package

MAX_BINS = 32
# Values are quantized to this many bits of precision for counting, which bounds their cardinality.
COUNTED_BITS = 11
# Histograms are accumulated in chunks of this many rows to keep their cells in the CPU cache.
SUM_CHUNK_ROWS = 1024
# Minimum row count for feature bundling, and minimum rows per cell of a bundle's joint histogram.
BUNDLED_ROWS = 4096
ROWS_PER_CELL = 6
# A block is flushed once it reaches this many rows.
BLOCK_ROWS = 100_000

Edges = list[np.ndarray]


def compute_bin_edges(examples: DataFrame, num_training_sets: int) -> list[Edges]:
    """Return the lower edge of every bin except the first, for each `training_set` and feature.

    Edges are exact quantiles over the full set. Low-cardinality features get one bin per value.
    """
    ship_package(examples.sparkSession)
    clamped = F.greatest(F.least("value", F.lit(1e30)), F.lit(-1e30))
    step = F.pow(
        2, F.floor(F.log2(F.greatest(F.abs(clamped), F.lit(1e-30)))) - COUNTED_BITS
    )
    counts = (
        examples.select("training_set", "features")
        .mapInArrow(
            _count_feature_values,
            "training_set bigint, feature bigint, value double, count bigint",
        )
        .groupBy(
            "training_set", "feature", (F.floor(clamped / step) * step).alias("value")
        )
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy("training_set", "feature")
    count_below = F.sum("count").over(window.orderBy("value")) - F.col("count")
    quantile = F.floor(count_below * MAX_BINS / F.sum("count").over(window))
    value_rank = F.row_number().over(window.orderBy("value")) - 1
    bin_index = F.when(F.count("*").over(window) <= MAX_BINS, value_rank).otherwise(
        quantile
    )
    binned_values = counts.withColumn("bin", bin_index).filter("bin > 0")

    edges = [[[] for _ in FEATURE_NAMES] for _ in range(num_training_sets)]
    for row in (
        binned_values.groupBy("training_set", "feature", "bin").min("value").collect()
    ):
        edges[row.training_set][row.feature].append(row[-1])
    return [[np.sort(values) for values in set_edges] for set_edges in edges]


def _count_feature_values(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch value counts for each training set and feature."""
    for set_id, batch in _split_by_training_set(batches):
        sorted_values = np.sort(_columns(batch))
        is_run_start = np.ones(sorted_values.shape, bool)
        is_run_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        yield pa.record_batch(
            {
                "training_set": np.full_like(run_starts, set_id),
                "feature": run_starts // len(batch),
                "value": sorted_values.take(run_starts),
                "count": np.diff(run_starts, append=sorted_values.size),
            }
        )


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    return np.ascontiguousarray(
        batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
    )


def bin_features(examples: DataFrame, edges: Sequence[Edges]) -> DataFrame:
    """Replace `features` with `bins`, which uses one byte per feature instead of eight."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for set_id, batch in _split_by_training_set(batches):
            bins = [
                cuts.searchsorted(x, "right")
                for cuts, x in zip(edges[set_id], _columns(batch))
            ]
            buffers = [None, pa.py_buffer(np.column_stack(bins).astype(np.uint8))]
            packed = pa.Array.from_buffers(pa.binary(len(bins)), len(batch), buffers)
            yield batch.drop_columns("features").append_column(
                "bins", packed.cast(pa.binary())
            )

    df = examples.select("training_set", "lot", "home_win", "features")
    schema = "training_set int, lot bigint, home_win boolean, bins binary"
    return df.mapInArrow(bin_batches, schema)


def pack_blocks(binned: DataFrame) -> DataFrame:
    """Pack binned examples into rows for `Block.of`. Each block covers only one training set."""

    def build_block(set_id: int, chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(chunks)
        bins = np.frombuffer(
            b"".join(batch["bins"].to_numpy(zero_copy_only=False)), np.uint8
        )
        return pa.record_batch(
            {
                "training_set": [set_id],
                "bins": [
                    np.ascontiguousarray(bins.reshape(len(batch), -1).T).tobytes()
                ],
                "labels": [batch["home_win"].to_numpy(zero_copy_only=False).tobytes()],
                "lots": [batch["lot"].to_numpy().tobytes()],
            }
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for set_id, batch in _split_by_training_set(batches):
            buffers[set_id].append(batch)
            if sum(map(len, buffers[set_id])) >= BLOCK_ROWS:
                yield build_block(set_id, buffers.pop(set_id))
        for set_id, chunks in buffers.items():
            yield build_block(set_id, chunks)

    return binned.mapInArrow(
        pack, "training_set bigint, bins binary, labels binary, lots binary"
    )


def _split_by_training_set(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for set_id in batch["training_set"].unique().to_pylist():
            yield set_id, batch.filter(batch["training_set"].to_numpy() == set_id)


@dataclass(frozen=True)
class HistogramRequest:
    """Specifies the histograms needed to grow one tree. `draw` seeds the row `subsample`.

    `earlier_trees` are the trees not yet included in the rows' stored logits.
    """

    earlier_trees: Sequence[np.ndarray]
    nodes: np.ndarray
    wanted: np.ndarray
    features: np.ndarray
    first_cells: np.ndarray
    subsample: float
    draw: int

    def rows_and_slots(
        self, leaves: np.ndarray, row_hashes: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and histogram slots of sampled rows whose leaf is a requested node."""
        slots = np.full(len(self.nodes), -1)
        slots[self.wanted] = np.arange(len(self.wanted))
        is_selected = (slots >= 0).take(leaves)
        if self.subsample < 1:
            is_selected &= (
                row_hashes * np.uint64(self.draw | 1) >> 11
            ) < self.subsample * 2**53
        rows = np.flatnonzero(is_selected)
        return rows, slots.take(leaves.take(rows))


@dataclass(frozen=True)
class Block:
    """A columnar block of examples from one training set. `lots` holds each example's key hash."""

    bins: np.ndarray
    labels: np.ndarray
    lots: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "Block":
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(row.labels)).T
        return cls(
            bins, np.frombuffer(row.labels, bool), np.frombuffer(row.lots, np.uint64)
        )

    def advanced(self, logits: np.ndarray, trees: Sequence[np.ndarray]) -> np.ndarray:
        """Return the rows' logits after applying `trees`."""
        return add_trees(logits, trees, self.bins)[-1]

    def wanted_rows(
        self, logits: np.ndarray, request: HistogramRequest
    ) -> tuple[np.ndarray, ...]:
        """Return bins, gradients and Hessians, and slots for sampled rows in the requested nodes."""
        rows, slots = request.rows_and_slots(
            find_leaves([request.nodes], self.bins)[0], self.lots
        )
        all_selected = len(rows) == len(logits)
        columns = (
            self.bins.T if all_selected else self.bins.T.take(rows, 1, mode="clip")
        )
        logits = add_trees(logits[rows], request.earlier_trees, columns.T)[-1]
        if len(request.features) < len(columns):
            columns = columns[request.features]
        return (
            columns.T,
            compute_gradients_and_hessians(logits, self.labels[rows]),
            slots,
        )

    def histograms(self, logits: np.ndarray, request: HistogramRequest) -> np.ndarray:
        """Sum gradients and Hessians by requested node and histogram cell."""
        return build_histograms(
            *self.wanted_rows(logits, request), len(request.wanted), request.first_cells
        )


def compute_gradients_and_hessians(
    logits: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return stacked log-loss gradients and Hessians as integers in units of `GRADIENT_UNIT`."""
    probabilities = 0.5 + 0.5 * np.tanh(logits / 2)
    grad_hess = np.stack([probabilities - labels, probabilities * (1 - probabilities)])
    grad_hess *= 1 / GRADIENT_UNIT
    return np.rint(grad_hess, out=grad_hess).astype(np.int32)


def build_histograms(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    slots: np.ndarray,
    num_nodes: int,
    offsets: np.ndarray,
) -> np.ndarray:
    """Build histograms for `num_nodes` nodes, where `slots` maps each row to its node.

    Gradients and Hessians are summed in one pass as the real and imaginary parts of complex values.
    """
    sums = np.zeros((num_nodes, offsets[-1]), complex)
    accumulate = (
        _accumulate_by_bundle if len(bins) >= BUNDLED_ROWS else _accumulate_by_row
    )
    accumulate(sums, bins, grad_hess[0] + 1j * grad_hess[1], slots, offsets)
    return np.stack([sums.real, sums.imag], axis=1).astype(np.int64)


def _accumulate_by_row(
    sums: np.ndarray,
    bins: np.ndarray,
    both: np.ndarray,
    slots: np.ndarray,
    offsets: np.ndarray,
) -> None:
    for start in range(0, len(bins), SUM_CHUNK_ROWS):
        chunk = slice(start, start + SUM_CHUNK_ROWS)
        cells = np.ascontiguousarray(bins[chunk]) + offsets[:-1]
        cells += slots[chunk, None] * offsets[-1]
        np.add.at(sums.ravel(), cells.ravel(), np.repeat(both[chunk], bins.shape[1]))


def _accumulate_by_bundle(
    sums: np.ndarray,
    bins: np.ndarray,
    both: np.ndarray,
    slots: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Build one joint histogram per feature bundle, then marginalize it for each feature."""
    num_nodes = len(sums)
    bin_counts = np.diff(offsets).tolist()
    max_size = max(len(bins) // ROWS_PER_CELL // num_nodes, *bin_counts)
    columns = np.ascontiguousarray(bins.T)
    slots = slots.astype(np.min_scalar_type(num_nodes * max_size))
    for bundle, size in bundle_features(bin_counts, max_size):
        cells = slots
        joint_hist = np.zeros(num_nodes * size, complex)
        for feature in bundle:
            cells = cells * bin_counts[feature] + columns[feature]
        np.add.at(joint_hist, cells.astype(np.intp), both)
        for feature in bundle:
            joint_hist = joint_hist.reshape(num_nodes, bin_counts[feature], -1)
            sums[:, offsets[feature] : offsets[feature + 1]] = joint_hist.sum(axis=2)
            joint_hist = joint_hist.sum(axis=1)


def bundle_features(
    bin_counts: list[int], max_size: int
) -> Iterator[tuple[list[int], int]]:
    """Yield feature bundles, each with its joint bin count, which is at most `max_size`."""
    remaining = sorted(range(len(bin_counts)), key=bin_counts.__getitem__, reverse=True)
    while remaining:
        bundle, size = [], 1
        for feature in remaining:
            if size * bin_counts[feature] <= max_size:
                bundle.insert(0, feature)
                size *= bin_counts[feature]
        remaining = [feature for feature in remaining if feature not in bundle]
        yield bundle, size
