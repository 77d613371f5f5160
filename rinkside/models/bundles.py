"""Blocks with bundled features, for fits that make many passes over many rows.

A bundle packs the bin indices of several features into one mixed-radix code per row.
Codes are cheaper to load on each pass than separate bins, and rows are selected and aggregated once
per bundle rather than per feature. Feature histograms are the marginals of the bundle's histogram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np

from rinkside.models.binning import (
    Block,
    HistogramRequest,
    build_histograms,
    bundle_features,
    compute_gradients_and_hessians,
)
from rinkside.models.trees import add_trees, find_leaves

# Maximum distinct codes per bundle, so that one node's histogram fits in the L1 cache.
BUNDLE_CELLS = 1024
# Above this many histogram cells per row, scanning the cells costs more than bundling saves.
MAX_CELLS_PER_ROW = 4

_ONES = np.ones(BUNDLE_CELLS)


@dataclass(frozen=True)
class BundledBlock:
    """A `Block` with one row of `codes` per bundle; the first feature is the leading digit."""

    codes: np.ndarray
    bundles: list[list[int]]
    bin_counts: list[int]
    labels: np.ndarray
    lots: np.ndarray | None

    @classmethod
    def of(
        cls, block: Block, bin_counts: list[int], is_sampled: bool
    ) -> "BundledBlock":
        """Bundle a block's features, keeping key hashes (`lots`) only if a fit subsamples rows."""
        bundles = [bundle for bundle, _ in bundle_features(bin_counts, BUNDLE_CELLS)]
        codes = np.zeros((len(bundles), len(block.labels)), np.uint16)
        for bundle_codes, bundle in zip(codes, bundles, strict=True):
            for feature in bundle:
                bundle_codes *= bin_counts[feature]
                bundle_codes += block.bins[:, feature]
        return cls(
            codes, bundles, bin_counts, block.labels, block.lots if is_sampled else None
        )

    def advanced(self, logits: np.ndarray, trees: Sequence[np.ndarray]) -> np.ndarray:
        """Return the logits after applying `trees`."""
        return self._advanced(logits, trees, self.codes)

    def histograms(self, logits: np.ndarray, request: HistogramRequest) -> np.ndarray:
        """Sum gradients and Hessians by requested node and histogram cell."""
        codes = self.codes
        labels = self.labels
        num_nodes = len(request.wanted)
        if len(request.nodes) == 1 and request.subsample >= 1:
            slots = np.zeros(len(labels), np.intp)
        else:
            (leaves,) = find_leaves(*self._on_own_bins([request.nodes], codes))
            rows, slots = request.rows_and_slots(leaves, self.lots)
            codes = codes.take(rows, 1, mode="wrap")
            labels = labels[rows]
            logits = logits[rows]
        grad_hess = compute_gradients_and_hessians(
            self._advanced(logits, request.earlier_trees, codes), labels
        )
        if num_nodes * BUNDLE_CELLS > MAX_CELLS_PER_ROW * len(slots):
            bins = self._bins(request.features.tolist(), codes)
            return build_histograms(
                bins, grad_hess, slots, num_nodes, request.first_cells
            )

        packed_grad_hess = np.empty(len(slots), complex)
        cells = np.empty(len(slots), np.intp)
        packed_grad_hess.real, packed_grad_hess.imag = grad_hess
        slots = slots.astype(np.min_scalar_type(num_nodes * BUNDLE_CELLS))
        marginals = dict.fromkeys(request.features.tolist())
        for bundle_codes, bundle in zip(codes, self.bundles, strict=True):
            if not marginals.keys().isdisjoint(bundle):
                cells[:] = (
                    bundle_codes * slots.dtype.type(num_nodes) + slots
                    if num_nodes > 1
                    else bundle_codes
                )
                joint_hist = np.zeros(
                    num_nodes * prod(self.bin_counts[i] for i in bundle), complex
                )
                np.add.at(joint_hist, cells, packed_grad_hess)
                marginals.update(self._margins(joint_hist, bundle, num_nodes))
        sums = np.concatenate(
            [marginals[feature] for feature in request.features.tolist()]
        )
        return np.ascontiguousarray(
            sums.reshape(-1, num_nodes, 2).transpose(1, 2, 0), np.int64
        )

    def _margins(
        self, joint_hist: np.ndarray, bundle: list[int], num_nodes: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each feature's marginal histogram, ordered by bin, node and gradient/Hessian.

        The values are integers, so the floating-point sums are exact.
        """
        remaining = joint_hist.view(float)
        for feature in bundle[:-1]:
            remaining = remaining.reshape(self.bin_counts[feature], -1, 2 * num_nodes)
            yield feature, _ONES[: remaining.shape[1]] @ remaining
            remaining = _ONES[: len(remaining)] @ remaining.reshape(len(remaining), -1)
        yield bundle[-1], remaining.reshape(-1, 2 * num_nodes)

    def _advanced(
        self, logits: np.ndarray, trees: Sequence[np.ndarray], codes: np.ndarray
    ) -> np.ndarray:
        return (
            add_trees(logits, *self._on_own_bins(trees, codes))[-1] if trees else logits
        )

    def _on_own_bins(
        self, trees: Sequence[np.ndarray], codes: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the trees reindexed to only the features they use, and those features' bins."""
        features = np.unique(np.concatenate([tree["feature"] for tree in trees]))
        reindexed = [tree.copy() for tree in trees]
        for tree in reindexed:
            tree["feature"] = features.searchsorted(tree["feature"])
        return reindexed, self._bins(features.tolist(), codes)

    def _bins(self, features: list[int], codes: np.ndarray) -> np.ndarray:
        bins = np.empty((len(features), codes.shape[1]), np.uint8)
        bins_by_feature = dict(zip(features, bins, strict=True))
        for bundle_codes, bundle in zip(codes, self.bundles, strict=True):
            for position, feature in enumerate(bundle):
                if feature in bins_by_feature:
                    stride = prod(self.bin_counts[i] for i in bundle[position + 1 :])
                    digits = bundle_codes // stride if stride > 1 else bundle_codes
                    base = self.bin_counts[feature]
                    bins_by_feature[feature][:] = (
                        digits - digits // base * base if position else digits
                    )
        return bins.T
