"""Regression trees stored as node arrays and grown level by level from gradient histograms.

Splits and leaf values follow the second-order objective of Chen and Guestrin (2016). Tree building
uses only sums per node, feature and bin, never the individual training examples.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from rinkside.models.params import BoostingParams

# A row goes to node `left + 1` if its feature value is at least the threshold, otherwise to `left`.
# A leaf has a NaN threshold, and its `left` points to itself.
NODE = np.dtype(
    [("feature", "i4"), ("threshold", "f8"), ("left", "i4")]
    + [(name, "f8") for name in ("value", "gain", "grad_sum", "hess_sum")]
)
# Gradients are quantized to multiples of this and summed as integers, which is exact in any order.
GRADIENT_UNIT = 2.0**-24
# Split gains below this are treated as rounding noise.
MIN_GAIN = 1e-6
# Rows per node, per byte of value width, at which column scans become faster than per-row lookups.
MIN_ROWS_FOR_SPLIT_SCAN = 64


def find_leaves(trees: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Return the leaf for each tree and row, as an index into the trees' concatenated nodes."""
    sizes = [len(tree) for tree in trees]
    columns = np.ascontiguousarray(features.T)
    roots = np.cumsum([0, *sizes[:-1]])
    if len(features) >= MIN_ROWS_FOR_SPLIT_SCAN * np.mean(sizes) * features.itemsize:
        return roots[:, None] + np.stack(
            [_find_leaves_by_split_scan(tree, columns) for tree in trees]
        )
    nodes = np.concatenate(trees)
    column_offsets = nodes["feature"].astype(np.intp) * len(features)
    node_thresholds = nodes["threshold"].copy()
    left = nodes["left"] + np.repeat(roots, sizes)
    row_idx = np.arange(len(features))
    node_ids = np.repeat(roots[:, None], len(features), axis=1)
    while not np.isnan(thresholds := node_thresholds.take(node_ids)).all():
        values = columns.take(column_offsets.take(node_ids) + row_idx)
        node_ids = left.take(node_ids) + (values >= thresholds)
    return node_ids


def _find_leaves_by_split_scan(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Find each row's leaf with one column scan per split. Parents must precede their children."""
    node_ids = np.zeros(columns.shape[1], np.min_scalar_type(len(tree)))
    for node_id, (feature, threshold, left, *_) in enumerate(tree.tolist()):
        if left != node_id:
            goes_right = columns[feature] >= columns.dtype.type(threshold)
            child_offsets = goes_right.view(np.uint8) + node_ids.dtype.type(
                left - node_id
            )
            node_ids += child_offsets * (node_ids == node_id).view(np.uint8)
    return node_ids


def rank_encode(
    trees: Sequence[np.ndarray], features: np.ndarray
) -> tuple[Sequence[np.ndarray], np.ndarray]:
    """Encode thresholds and feature values as small integer ranks, preserving leaf assignments.

    A value's rank is the number of its feature's thresholds that it meets or exceeds. A model's
    trees share a small set of thresholds, so each is compared with the values only once and the
    splits then operate on bytes. Small batches are returned unchanged.
    """
    sizes = [len(tree) for tree in trees]
    if not sizes or len(features) < MIN_ROWS_FOR_SPLIT_SCAN * np.mean(sizes):
        return trees, features
    nodes, cut_points = np.concatenate(trees), {}
    split_ids = np.flatnonzero(~np.isnan(nodes["threshold"]))
    split_features = nodes["feature"][split_ids]
    thresholds = nodes["threshold"][split_ids]
    for feature in np.unique(split_features).tolist():
        cut_points[feature], cut_idx = np.unique(
            thresholds[split_features == feature], return_inverse=True
        )
        nodes["threshold"][split_ids[split_features == feature]] = cut_idx + 1
    max_rank = max(map(len, cut_points.values()), default=0)
    ranks = np.zeros(features.shape, np.min_scalar_type(max_rank), order="F")
    for feature, feature_cuts in cut_points.items():
        values = np.ascontiguousarray(features[:, feature])
        feature_ranks = ranks[:, feature]
        for threshold in feature_cuts:
            feature_ranks += (values >= threshold).view(np.uint8)
    return np.split(nodes, np.cumsum(sizes)[:-1]), ranks


def add_trees(
    logits: np.ndarray, trees: Sequence[np.ndarray], features: np.ndarray
) -> np.ndarray:
    """Return the initial logits followed by the cumulative logits after each tree."""
    staged_logits = np.empty((len(trees) + 1, len(logits)))
    staged_logits[0] = logits
    if trees:
        values = np.concatenate([tree["value"] for tree in trees])
        for stage, leaves in enumerate(find_leaves(trees, features)):
            np.add(
                staged_logits[stage], values.take(leaves), out=staged_logits[stage + 1]
            )
    return staged_logits


class HistogramTreeBuilder:
    """Builds a tree on binned features, requesting histograms for its `wanted` nodes until done.

    A histogram has two rows, the gradient sums and the hessian sums, with one cell per bin of each
    feature in `features`. Only the sibling with the smaller hessian sum is requested; the other is
    derived by histogram subtraction.
    """

    def __init__(
        self, params: BoostingParams, features: np.ndarray, bin_counts: np.ndarray
    ):
        self.features = features
        self.first_cells = np.cumsum([0, *bin_counts])
        self.wanted = np.zeros(1, np.intp)
        self.depth = 0
        self._params = params
        self._cell_features = np.repeat(np.arange(len(features)), bin_counts)
        self._least_weight = max(params.min_child_weight / GRADIENT_UNIT, 1)
        self._siblings = self._parent_sums = None
        self.nodes = self._leaves(0, np.zeros((1, 2), np.int64))

    def split(self, hists: np.ndarray) -> None:
        """Grow the tree by one level, given the histograms of the `wanted` nodes."""
        node_ids = self.wanted
        if self.depth:
            node_ids = np.concatenate([node_ids, self._siblings])
            hists = np.concatenate([hists, self._parent_sums - hists])
        total = hists[:, :, : self.first_cells[1]].sum(axis=2, keepdims=True)
        if not self.depth:
            self.nodes = self._leaves(0, total[:, :, 0])
        can_split = (total[:, 1, 0] >= 2 * self._least_weight) & (
            self.depth < self._params.max_depth
        )
        node_ids = node_ids[can_split]
        hists = hists[can_split]
        total = total[can_split]
        # Subtract the total at each feature boundary so the cumulative sum resets per feature.
        prefix_sums = hists.copy()
        prefix_sums[:, :, self.first_cells[1:-1]] -= total
        prefix_sums.cumsum(axis=2, out=prefix_sums)

        split_scores = self._merits(prefix_sums) + self._merits(total - prefix_sums)
        gains = split_scores.max(axis=1) - self._merits(total)[:, 0]
        split_idx = np.flatnonzero((gains >= self._params.gamma) & (gains > MIN_GAIN))
        best_cells = split_scores.argmax(axis=1)[split_idx]
        left_sums = prefix_sums[split_idx, :, best_cells]
        child_sums = np.stack([left_sums, total[split_idx, :, 0] - left_sums], axis=1)

        parent_ids = node_ids[split_idx]
        left_ids = len(self.nodes) + 2 * np.arange(len(split_idx))
        self.nodes["feature"][parent_ids] = self.features[
            self._cell_features[best_cells]
        ]
        self.nodes["threshold"][parent_ids] = (
            best_cells + 1 - self.first_cells[self._cell_features[best_cells]]
        )
        self.nodes["left"][parent_ids] = left_ids
        self.nodes["gain"][parent_ids] = gains[split_idx]
        self.nodes = np.append(
            self.nodes, self._leaves(len(self.nodes), child_sums.reshape(-1, 2))
        )

        self.depth += 1
        smaller_child = child_sums[:, :, 1].argmin(axis=1)
        self.wanted = (
            left_ids + smaller_child
            if self.depth < self._params.max_depth
            else left_ids[:0]
        )
        self._siblings, self._parent_sums = (
            left_ids + 1 - smaller_child,
            hists[split_idx],
        )

    def graft(self, subtrees: Mapping[int, tuple[np.ndarray, bool]]) -> None:
        """Add a level by replacing `wanted` nodes with subtrees grown on the `features` subset.

        The leaves of non-final subtrees become the next `wanted` nodes.
        """
        parts = [self.nodes]
        num_nodes = len(self.nodes)
        pending_ids = []
        for node_id, (subtree, is_final) in sorted(subtrees.items()):
            subtree = subtree.copy()
            subtree["feature"] = self.features[subtree["feature"]]
            subtree["left"] = np.where(
                subtree["left"], subtree["left"] + num_nodes - 1, node_id
            )
            self.nodes[node_id] = subtree[0]
            parts.append(subtree[1:])
            pending_ids += (
                [] if is_final else range(num_nodes, num_nodes + len(subtree) - 1)
            )
            num_nodes += len(subtree) - 1
        self.nodes, self.wanted = np.concatenate(parts), np.array(pending_ids, np.intp)
        self.depth += 1

    def _penalized(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gradient = sums[:, 0] * GRADIENT_UNIT
        alpha = self._params.reg_alpha
        hessian = np.maximum(sums[:, 1], 1) * GRADIENT_UNIT
        return (
            gradient - np.clip(gradient, -alpha, alpha),
            hessian + self._params.reg_lambda,
        )

    def _merits(self, sums: np.ndarray) -> np.ndarray:
        """Return twice each candidate leaf's loss reduction, or -inf below the minimum weight."""
        gradient, hessian = self._penalized(sums)
        return np.where(
            sums[:, 1] >= self._least_weight, gradient * gradient / hessian, -np.inf
        )

    def _leaves(self, start_id: int, sums: np.ndarray) -> np.ndarray:
        gradient, hessian = self._penalized(sums)
        leaves = np.zeros(len(sums), NODE)
        leaves["threshold"], leaves["left"] = np.nan, start_id + np.arange(len(sums))
        leaves["value"] = -self._params.learning_rate * gradient / hessian
        leaves["grad_sum"], leaves["hess_sum"] = sums.T * GRADIENT_UNIT
        return leaves
