"""Grow trees node by node on the executors, for workloads with many small nodes.

A hyperparameter search grows thousands of deep trees at once, and their histograms would not fit on
the driver. Instead, each open node's partial data from every block is shuffled to one reducer. A
large node is sent as a histogram and grows by one level. A small node is sent as raw rows, which
are smaller than the histograms its subtree would need, and is fully grown in one step (Panda et
al., 2009). Both paths use integer sums, so the trees are identical to those grown level by level.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from rinkside.models.binning import Block, HistogramRequest, build_histograms
from rinkside.models.params import BoostingParams
from rinkside.models.trees import HistogramTreeBuilder, find_leaves

# Maximum number of raw rows shuffled per node: about the size of five histograms.
MAX_NODE_ROWS = 2048
# Upper bound on one row's contribution to a node's hessian sum.
MAX_HESSIAN = 0.25
CELL_BYTES = 16


@dataclass(frozen=True)
class Share:
    """Partial data for one node: raw rows (`bins` and gradient `lines`) or a histogram (`sums`)."""

    first_cells: np.ndarray
    bins: np.ndarray | None = None
    lines: np.ndarray | None = None
    sums: np.ndarray | None = None

    def histogram(self) -> np.ndarray:
        if self.sums is not None:
            return self.sums
        return build_histograms(
            self.bins,
            self.lines,
            np.zeros(len(self.bins), np.intp),
            1,
            self.first_cells,
        )

    def bounded(self, max_rows: int) -> "Share":
        is_small = self.sums is not None or len(self.bins) <= max_rows
        return self if is_small else Share(self.first_cells, sums=self.histogram())


def compute_node_partials(
    block: Block, logits: np.ndarray, request: HistogramRequest, max_rows: int
) -> Iterator[tuple[int, Share]]:
    """Yield the node ID and partial data of each requested node that has rows in the block.

    A node's hessian sum identifies it as large even if this block has few of its rows. The rows of
    all such nodes are aggregated here in one pass, unless they are smaller than their histogram.
    """
    bins, grad_hess, slots = block.wanted_rows(logits, request)
    node_ids = request.wanted
    bin_offsets = request.first_cells
    row_counts = np.bincount(slots, minlength=len(node_ids))
    is_large = request.nodes["hess_sum"][node_ids] > MAX_HESSIAN * max_rows
    exceeds_hist_size = (
        row_counts * (bins.shape[1] + 2 * grad_hess.itemsize)
        > CELL_BYTES * bin_offsets[-1]
    )
    use_hist = (row_counts > max_rows) | (is_large & exceeds_hist_size)
    hist_idx = np.flatnonzero(use_hist[slots])
    raw_idx = np.flatnonzero(~use_hist[slots])

    if len(hist_idx):
        inputs = (
            (bins.T.take(hist_idx, 1).T, grad_hess.take(hist_idx, 1))
            if len(raw_idx)
            else (bins, grad_hess)
        )
        hists = build_histograms(
            *inputs,
            (use_hist.cumsum() - 1)[slots[hist_idx]],
            use_hist.sum(),
            bin_offsets
        )
        for node_id, hist in zip(node_ids[use_hist].tolist(), hists, strict=True):
            yield node_id, Share(bin_offsets, sums=hist[None])

    raw_idx = raw_idx[
        np.argsort(
            slots[raw_idx].astype(np.min_scalar_type(len(node_ids))), kind="stable"
        )
    ]
    bins = np.ascontiguousarray(bins.T.take(raw_idx, 1).T)
    grad_hess = grad_hess.take(raw_idx, 1)
    bounds = pairwise([0, *row_counts[~use_hist].cumsum().tolist()])
    for node_id, (start, end) in zip(node_ids[~use_hist].tolist(), bounds, strict=True):
        if start < end:
            yield node_id, Share(bin_offsets, bins[start:end], grad_hess[:, start:end])


def join_shares(max_rows: int, left: Share, right: Share) -> Share:
    if left.sums is None and right.sums is None:
        rows = np.vstack([left.bins, right.bins]), np.hstack([left.lines, right.lines])
        return Share(left.first_cells, *rows).bounded(max_rows)
    return Share(left.first_cells, sums=left.histogram() + right.histogram())


def grow_subtree(
    node: Share, params: BoostingParams, remaining_depth: int
) -> tuple[np.ndarray, bool]:
    """Grow a subtree from a node's complete data and return its nodes and whether it is final.

    Feature indices in the result refer to the columns of `node`.
    """
    is_final = node.sums is None or remaining_depth <= 1
    columns = np.arange(len(node.first_cells) - 1)
    bin_counts = np.diff(node.first_cells)
    builder = HistogramTreeBuilder(
        replace(params, max_depth=remaining_depth if is_final else 1),
        columns,
        bin_counts,
    )
    builder.split(node.histogram())
    while len(builder.wanted):
        slots = np.full(len(builder.nodes), -1)
        slots[builder.wanted] = np.arange(len(builder.wanted))
        slots = slots[find_leaves([builder.nodes], node.bins)[0]]
        row_idx = np.flatnonzero(slots >= 0)
        inputs = node.bins[row_idx], node.lines[:, row_idx], slots[row_idx]
        builder.split(build_histograms(*inputs, len(builder.wanted), node.first_cells))
    return builder.nodes, is_final
