"""Gradient-boosted trees with logistic loss, trained by distributed histogram aggregation.

Examples stay in their partitions. One Spark job per tree level aggregates gradients by node,
feature and bin for all active fits, and splits are chosen from the resulting histograms.
When nodes are numerous or small, split finding runs on the executors (see `subtrees`).
Bin edges use all training rows, sums are integers and row sampling is based on key hashes, so a
model is independent of the core count and the partitioning.
"""

import gc
import math
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import accumulate, batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.features.datasets import EXAMPLE_KEY
from rinkside.models.binning import (
    Block,
    Edges,
    HistogramRequest,
    compute_bin_edges,
    bin_features,
    pack_blocks,
)
from rinkside.models.bundles import BundledBlock
from rinkside.models.examples import SEED, LabelCounts
from rinkside.models.params import DEFAULT_PARAMS, BoostingParams
from rinkside.models.subtrees import (
    MAX_NODE_ROWS,
    Share,
    grow_subtree,
    join_shares,
    compute_node_partials,
)
from rinkside.models.trees import HistogramTreeBuilder, add_trees, rank_encode
from rinkside.operators.metrics import PROBABILITY
from rinkside.operators.series import evaluate_series
from rinkside.session import materialize, ship_package, spread

# Task size in rows times fits. Training takes many passes, so avoid both tiny and long tasks.
MIN_TASK_ROWS = 4_000
MAX_TASK_ROWS = 2_000_000
MIN_TASKS = 2
# Maximum number of task histograms merged by a single reducer.
FAN_IN = 16
# Number of boosting rounds between logit checkpoints.
ROUNDS_PER_CHECKPOINT = 8
# Between checkpoints, update the logits once rows per task times pending trees reaches this limit.
# Beyond it, traversing those trees at every level costs more than caching new logits.
MAX_TASK_WALKS = 50_000
SCORED_LEAVES = 500_000
# Above this many leaves per round, split finding moves from the driver to the executors.
MAX_DRIVER_LEAVES = 2048
# Just under the largest allocation that glibc will serve from previously used memory.
REUSED_BYTES = 31 << 20

# A block and its logits, keyed by the index of each fit that trains on it.
Rows = tuple[Block | BundledBlock, dict[int, np.ndarray]]
# A partial result for an open node, keyed by (fit index, node position).
_KeyedNodePartial = tuple[tuple[int, int], Share]


def to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


@dataclass(frozen=True)
class BoostedModel:
    """A base logit plus an additive ensemble of trees."""

    base: float
    forest: tuple[np.ndarray, ...] = ()

    @property
    def trees(self) -> int:
        return len(self.forest)

    def first(self, trees: int) -> "BoostedModel":
        return replace(self, forest=self.forest[:trees])

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted probability using a scalar UDF that Spark can batch with others."""

        def predict(features: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(to_feature_matrix(features), [self.trees]).ravel()
            )

        ship_package(examples.sparkSession)
        return examples.withColumn(
            PROBABILITY, F.arrow_udf(predict, "double")("features")
        )

    def probabilities(self, matrix: np.ndarray, stages: list[int]) -> np.ndarray:
        """Return probabilities of shape (rows, stages), where each stage is a tree count."""
        by_stage = dict(self.at_stages(matrix, stages))
        return np.column_stack([by_stage[num_trees] for num_trees in stages])

    def at_stages(
        self, matrix: np.ndarray, stages: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (tree count, probabilities) for each stage in ascending order."""
        forest, matrix = rank_encode(
            self.forest[: max(stages, default=0)], np.asfortranarray(matrix)
        )
        logits = np.full(len(matrix), self.base)
        num_trees = 0
        if num_trees in stages:
            yield num_trees, 0.5 + 0.5 * np.tanh(logits / 2)
        batch_size = SCORED_LEAVES // (len(matrix) + 1) + 1
        for tree_batch in batched(forest, batch_size):
            for logits in add_trees(logits, tree_batch, matrix)[1:]:
                num_trees += 1
                if num_trees in stages:
                    yield num_trees, 0.5 + 0.5 * np.tanh(logits / 2)

    def evaluate_stages(
        self, examples: DataFrame, stages: Collection[int]
    ) -> DataFrame:
        """Compute the `evaluate` metrics at each stage, with the tree count in `trees`."""

        def predict_batch(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            labels = batch["home_win"].to_numpy(zero_copy_only=False)
            for stage, probabilities in self.at_stages(
                to_feature_matrix(batch["features"]), stages
            ):
                yield stage, probabilities, labels

        metrics_df = evaluate_series(
            examples.select("features", "home_win"), predict_batch, len(stages)
        )
        return metrics_df.withColumn("trees", F.col("series").cast("int")).drop(
            "series"
        )

    def score_in_stages(self, examples: DataFrame, stages: Sequence[int]) -> DataFrame:
        """Return one row per example and stage, with the tree count (`trees`) and probability."""
        stages = list(stages)

        def predict_stages(features: pa.Array) -> pa.Array:
            values = self.probabilities(to_feature_matrix(features), stages).ravel()
            return pa.ListArray.from_arrays(
                range(0, len(values) + 1, len(stages)), values
            )

        ship_package(examples.sparkSession)
        staged = F.posexplode(F.arrow_udf(predict_stages, "array<double>")("features"))
        return (
            examples.select("*", staged.alias("_stage", PROBABILITY))
            .withColumn("trees", F.lit(stages)[F.col("_stage")])
            .drop("_stage")
        )

    def gains(self) -> list[float]:
        """Return the total split gain for each feature."""
        gains = np.zeros(len(FEATURE_NAMES))
        for tree in self.forest:
            np.add.at(gains, tree["feature"], tree["gain"])
        return gains.tolist()


class Fit(NamedTuple):
    """The training set index and hyperparameters of one model to fit."""

    training_set: int
    params: BoostingParams

    def with_trees(self, trees: int) -> "Fit":
        return Fit(self.training_set, replace(self.params, n_estimators=trees))


def fit_boosted(
    examples: DataFrame, params: BoostingParams = DEFAULT_PARAMS
) -> BoostedModel | None:
    """Fit all `params.n_estimators` trees. Return None unless both classes are present."""
    return fit_boosted_each([examples], params)[0]


def fit_boosted_each(
    training_sets: Sequence[DataFrame], params: BoostingParams
) -> list[BoostedModel | None]:
    """Fit one model per training set, sharing passes over the data."""
    return fit_boosted_models(
        training_sets, [Fit(i, params) for i in range(len(training_sets))]
    )


def fit_boosted_models(
    training_sets: Sequence[DataFrame],
    fits: Sequence[Fit],
    initial_models: Sequence[BoostedModel | None] = (),
) -> list[BoostedModel | None]:
    """Run `boost` to completion and return the final models."""
    return (
        deque(boost(training_sets, fits, initial_models), maxlen=1).pop()
        if fits
        else []
    )


def boost(
    training_sets: Sequence[DataFrame],
    fits: Sequence[Fit],
    initial_models: Sequence[BoostedModel | None] = (),
) -> Iterator[list[BoostedModel | None]]:
    """Lazily yield the models before the first boosting round and after each round.

    A model is None unless its training set has both classes. Fits on the same training set share
    bins. A fit warm-starts from its entry in `initial_models`, if any, and gives the same result
    as an uninterrupted run.
    """
    examples, label_counts = _union_training_sets(training_sets, fits)
    edges = compute_bin_edges(examples, len(training_sets))
    warm_starts = dict(enumerate(initial_models))
    states, loads = {}, [0] * len(training_sets)
    for fit_index, fit in enumerate(fits):
        if (counts := label_counts[fit.training_set]).rarer:
            model = warm_starts.get(fit_index) or BoostedModel(
                math.log(counts.wins / counts.losses)
            )
            states[fit_index] = _FitState(fit, edges[fit.training_set], model)
            loads[fit.training_set] += counts.rows
    max_leaves = sum(2**fit.params.max_depth for fit in fits)
    use_executors = (
        max_leaves > MAX_DRIVER_LEAVES
        or max(counts.rows for counts in label_counts) <= MAX_NODE_ROWS
    )
    base_logits = {
        i: (state.fit.training_set, state.model.base) for i, state in states.items()
    }
    blocks_df = materialize(
        pack_blocks(_repartition_by_load(bin_features(examples, edges), loads))
    )
    # Use an RDD: a fit runs hundreds of short jobs, and query planning would double their runtime.
    rows = blocks_df.rdd.map(partial(_start, base_logits))
    if not use_executors:
        bin_counts = {i: state.bin_counts.tolist() for i, state in states.items()}
        subsampled_fits = {
            i for i, state in states.items() if state.fit.params.subsample < 1
        }
        rows = rows.map(partial(_bundle_block, bin_counts, subsampled_fits))
    rows_per_task = sum(loads) / max(rows.getNumPartitions(), 1)
    cached_rdds = [rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    try:
        for round_index in count():
            yield [states[i].model if i in states else None for i in range(len(fits))]
            active = {i: state for i, state in states.items() if not state.is_finished}
            if not active:
                return
            pending_trees = max(len(state.recent) for state in active.values())
            should_checkpoint = (
                pending_trees > 0 and round_index % ROUNDS_PER_CHECKPOINT == 0
            )
            if should_checkpoint or pending_trees * rows_per_task >= MAX_TASK_WALKS:
                rows = rows.map(
                    partial(
                        _update_logits,
                        {i: state.settle() for i, state in active.items()},
                    )
                )
                cached_rdds.append(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if should_checkpoint:
                rows.checkpoint()
            _grow_round(rows, active, use_executors)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


class _FitState:
    """The state of a fit in progress.

    `recent` holds the trees not yet applied to the cached logits, with bin indices as thresholds.
    """

    def __init__(self, fit: Fit, edges: Edges, model: BoostedModel):
        self.fit = fit
        self.edges = edges
        self.model = model
        self.bin_counts = np.array([len(feature_edges) + 1 for feature_edges in edges])
        self.recent = [
            _convert_thresholds(
                tree, lambda feature, value: edges[feature].searchsorted(value, "right")
            )
            for tree in model.forest
        ]

    @property
    def is_finished(self) -> bool:
        return self.model.trees >= self.fit.params.n_estimators

    def settle(self) -> list[np.ndarray]:
        pending_trees, self.recent = self.recent, []
        return pending_trees

    def next_tree(self) -> tuple[HistogramTreeBuilder, int]:
        """Return a tree builder for this round's sampled features, and a seed for row sampling."""
        rng = np.random.default_rng([SEED, self.model.trees])
        num_features = max(1, int(self.fit.params.colsample_bytree * len(self.edges)))
        features = np.sort(rng.permutation(len(self.edges))[:num_features])
        builder = HistogramTreeBuilder(
            self.fit.params, features, self.bin_counts[features]
        )
        return builder, int(rng.integers(2**63))

    def request(self, builder: HistogramTreeBuilder, seed: int) -> HistogramRequest:
        layout = builder.nodes, builder.wanted, builder.features, builder.first_cells
        return HistogramRequest(self.recent, *layout, self.fit.params.subsample, seed)

    def add(self, nodes: np.ndarray) -> None:
        self.recent.append(nodes)
        tree = _convert_thresholds(
            nodes, lambda feature, first_bin: self.edges[feature][int(first_bin) - 1]
        )
        self.model = replace(self.model, forest=(*self.model.forest, tree))


def _convert_thresholds(
    nodes: np.ndarray, convert: Callable[[int, float], float]
) -> np.ndarray:
    """Copy a tree, converting its thresholds from bin indices to feature values or vice versa."""
    tree = nodes.copy()
    is_split = ~np.isnan(nodes["threshold"])
    splits = nodes[is_split][["feature", "threshold"]].tolist()
    tree["threshold"][is_split] = [convert(*split) for split in splits]
    return tree


def _union_training_sets(
    training_sets: Sequence[DataFrame], fits: Sequence[Fit]
) -> tuple[DataFrame, list[LabelCounts]]:
    """Return the union of the training sets used by `fits`, and its label counts per set."""
    key_hash = F.xxhash64(*EXAMPLE_KEY).alias("lot")
    examples = reduce(
        DataFrame.union,
        (
            training_sets[i].select(
                F.lit(i).alias("training_set"), key_hash, "features", "home_win"
            )
            for i in sorted({fit.training_set for fit in fits})
        ),
    )
    ship_package(examples.sparkSession)
    label_counts = [LabelCounts(0, 0)] * len(training_sets)
    home_win = F.col("home_win")
    counts_df = examples.groupBy("training_set").agg(
        F.count_if(home_win), F.count_if(~home_win)
    )
    for set_index, wins, losses in counts_df.collect():
        label_counts[set_index] = LabelCounts(wins, losses)
    return spread(examples), label_counts


def _repartition_by_load(examples: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Give each training set a contiguous partition range sized by its load (rows times fits)."""
    cores = examples.sparkSession.sparkContext.defaultParallelism
    total_load = max(sum(loads), 1)
    # Use full waves of tasks, otherwise most cores would be idle at the end of every pass.
    waves = math.ceil(total_load / MAX_TASK_ROWS / cores)
    num_tasks = max(min(total_load // MIN_TASK_ROWS, waves * cores), MIN_TASKS)
    bounds = F.lit([0, *accumulate(loads)]).cast("array<bigint>")
    start = bounds[F.col("training_set")]
    end = bounds[F.col("training_set") + 1]
    offset = start + F.pmod("lot", end - start)
    return examples.filter(start < end).repartitionById(
        num_tasks, (offset / total_load * num_tasks).cast("int")
    )


def _start(base_logits: Mapping[int, tuple[int, float]], row: Row) -> Rows:
    base_by_fit = {
        i: base
        for i, (set_index, base) in base_logits.items()
        if set_index == row.training_set
    }
    return Block.of(row), {
        i: np.full(len(row.labels), base) for i, base in base_by_fit.items()
    }


def _bundle_block(
    bin_counts: Mapping[int, list[int]], subsampled_fits: set[int], rows: Rows
) -> Rows:
    block, logits = rows
    is_sampled = not subsampled_fits.isdisjoint(logits)
    return BundledBlock.of(block, bin_counts[min(logits)], is_sampled), logits


def _update_logits(trees: Mapping[int, list[np.ndarray]], rows: Rows) -> Rows:
    _prepare_worker()
    block, logits = rows
    return block, {i: block.advanced(logits[i], trees[i]) for i in logits if i in trees}


def _grow_round(
    rows: RDD, states: Mapping[int, _FitState], use_executors: bool
) -> None:
    """Add one tree to each fit, with at most one pass over the rows per level."""
    next_trees = {i: state.next_tree() for i, state in states.items()}
    trees = {i: tree for i, (tree, _) in next_trees.items()}
    while requests := {
        i: states[i].request(tree, seed)
        for i, (tree, seed) in next_trees.items()
        if len(tree.wanted)
    }:
        if use_executors:
            _split_in_executors(
                rows, requests, trees, {i: states[i].fit.params for i in requests}
            )
        else:
            _split_on_driver(rows, requests, trees)
    for i, tree in trees.items():
        states[i].add(tree.nodes)


def _split_on_driver(
    rows: RDD,
    requests: Mapping[int, HistogramRequest],
    trees: Mapping[int, HistogramTreeBuilder],
) -> None:
    histograms = rows.map(partial(_compute_histograms, requests))
    num_tasks = rows.getNumPartitions()
    depth = math.ceil(math.log(num_tasks, FAN_IN))
    totals = (
        histograms.treeReduce(_merge_histograms, depth)
        if depth > 1
        else histograms.reduce(_merge_histograms)
    )
    for i, sums in totals.items():
        trees[i].split(sums)


def _split_in_executors(
    rows: RDD,
    requests: Mapping[int, HistogramRequest],
    trees: Mapping[int, HistogramTreeBuilder],
    params: Mapping[int, BoostingParams],
) -> None:
    remaining_levels = {i: params[i].max_depth - trees[i].depth for i in requests}
    num_open_nodes = sum(len(request.wanted) for request in requests.values())
    num_reducers = min(
        num_open_nodes, max(rows.context.defaultParallelism, rows.getNumPartitions())
    )
    partials = rows.flatMap(partial(_emit_node_partials, requests, MAX_NODE_ROWS))
    nodes = partials.reduceByKey(
        partial(join_shares, MAX_NODE_ROWS), num_reducers, partitionFunc=sum
    )
    subtrees = defaultdict(dict)
    for (i, position), subtree in nodes.map(
        partial(_grow_keyed_subtree, params, remaining_levels)
    ).collect():
        subtrees[i][position] = subtree
    for i in requests:
        trees[i].graft(subtrees[i])


@cache
def _prepare_worker() -> None:
    """Tune garbage collection and allocation once per Python worker to cut per-pass overhead.

    Spark runs garbage collection after every task, and scanning all loaded modules takes longer
    than a pass, so existing objects are frozen. glibc maps fresh pages for any array larger than
    the largest it has freed, so an array larger than a block is allocated and freed up front.
    """
    gc.collect()
    gc.freeze()
    np.empty(REUSED_BYTES, np.uint8)


def _compute_histograms(
    requests: Mapping[int, HistogramRequest], rows: Rows
) -> dict[int, np.ndarray]:
    _prepare_worker()
    block, logits = rows
    return {
        i: block.histograms(logits[i], requests[i]) for i in logits if i in requests
    }


def _emit_node_partials(
    requests: Mapping[int, HistogramRequest], max_rows: int, rows: Rows
) -> Iterator[_KeyedNodePartial]:
    _prepare_worker()
    block, logits = rows
    for i in logits.keys() & requests.keys():
        for position, node_partial in compute_node_partials(
            block, logits[i], requests[i], max_rows
        ):
            yield (i, position), node_partial


def _grow_keyed_subtree(
    params: Mapping[int, BoostingParams],
    levels: Mapping[int, int],
    node: _KeyedNodePartial,
) -> tuple[tuple[int, int], tuple[np.ndarray, bool]]:
    (i, position), node_partial = node
    return (i, position), grow_subtree(node_partial, params[i], levels[i])


def _merge_histograms(
    sums: dict[int, np.ndarray], other: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return sums | {i: histogram + sums.get(i, 0) for i, histogram in other.items()}
