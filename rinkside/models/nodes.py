"""Serialize boosted trees to a node table and score examples from it.

Boosting rounds and node IDs are 1-based. Node n routes values below its threshold to node 2n and
the rest to node 2n + 1. Features are stored by name, so the table survives catalogue changes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.models.boosted import BoostedModel
from rinkside.models.trees import NODE
from rinkside.operators.metrics import PROBABILITY
from rinkside.session import create_local_df

NODE_COLUMNS = {
    "boost_round": "int",
    "node_id": "int",
    "feature": "string",
    **dict.fromkeys(("threshold", "gain", "leaf_value"), "double"),
    **dict.fromkeys(("grad_sum", "hess_sum", "base_margin"), "double"),
}


def build_node_table(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return one row per node. Splits have a null `leaf_value`; leaves have null split fields."""
    rows = (
        (boost_round, *node, model.base)
        for boost_round, tree in enumerate(model.forest, start=1)
        for node in _to_node_rows(tree)
    )
    return create_local_df(spark, rows, ", ".join(map(" ".join, NODE_COLUMNS.items())))


def _to_node_rows(tree: np.ndarray) -> Iterator[tuple]:
    node_ids = {0: 1}
    for index, (feature, threshold, left, value, gain, *sums) in enumerate(
        tree.tolist()
    ):
        if left == index:
            yield node_ids[index], None, None, None, value, *sums
        else:
            node_ids[left], node_ids[left + 1] = (
                2 * node_ids[index],
                2 * node_ids[index] + 1,
            )
            yield node_ids[index], FEATURE_NAMES[feature], threshold, gain, None, *sums


@dataclass(frozen=True)
class TabledTrees:
    """A boosted tree model backed by a node table."""

    nodes: DataFrame

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted probability. Features no longer in the catalogue are treated as 0.

        The trees are collected once and sent to the executors; their size is bounded by the tree
        count and depth.
        """
        nodes = sorted(
            self.nodes.select(*NODE_COLUMNS).collect(), key=lambda node: node[:2]
        )
        if not nodes:
            return examples.withColumn(PROBABILITY, F.lit(None).cast("double"))
        forest = tuple(
            _build_tree(group) for _, group in groupby(nodes, attrgetter("boost_round"))
        )
        return BoostedModel(nodes[0].base_margin, forest).score(examples)


def _build_tree(nodes: Iterable[Row]) -> np.ndarray:
    """Build a tree array for scoring from nodes sorted by ID.

    In that order, the children of the k-th split are at indices 2k - 1 and 2k.
    """
    tree, split_count = [], 0
    for index, node in enumerate(nodes):
        split_count += node.feature is not None
        if node.feature is None:
            fields = 0, math.nan, index, node.leaf_value
        elif node.feature in FEATURE_NAMES:
            fields = (
                FEATURE_NAMES.index(node.feature),
                node.threshold,
                2 * split_count - 1,
                0,
            )
        else:
            fields = (
                0,
                math.inf if node.threshold > 0 else -math.inf,
                2 * split_count - 1,
                0,
            )
        tree.append((*fields, 0, 0, 0))
    return np.array(tree, NODE)
