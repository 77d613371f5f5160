"""Tests for boosted trees on synthetic examples and for backtests on the sample tables."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.models import backtest, boosted, training
from rinkside.models.binning import (
    MAX_BINS,
    SUM_CHUNK_ROWS,
    Block,
    HistogramRequest,
    build_histograms,
    compute_bin_edges,
    bin_features,
    pack_blocks,
)
from rinkside.models.boosted import Fit, fit_boosted, fit_boosted_models
from rinkside.models.calibrated import CalibratedMember, CalibratedModel, fit_calibrated
from rinkside.models.examples import load_examples, split_in_time
from rinkside.models.logistic import fit_logistic
from rinkside.models.params import BoostingParams, resolve_params
from rinkside.models.store import load_model, save_model
from rinkside.models.subtrees import compute_node_partials
from rinkside.models.trees import NODE, find_leaves
from rinkside.operators.metrics import PROBABILITY, evaluate
from rinkside.session import materialize
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import MODEL_RUNS
from rinkside.tracking.performance import by_season
from tests.league import at, prediction, values

BASE_PARAMS = BoostingParams(n_estimators=3, max_depth=3, learning_rate=0.3)


def make_synthetic_examples(spark, num_rows, levels):
    """Generate six features with `levels` values each and a noisy label from the first three."""
    hash_exprs = [
        f"pmod(xxhash64(id, {n}), {levels}) / {levels} - 0.5" for n in range(7)
    ]
    features = ", ".join(hash_exprs[:6] + ["0D"] * (len(FEATURE_NAMES) - 6))
    return materialize(
        spark.range(num_rows).selectExpr(
            "id AS game_id",
            "TIMESTAMP_NTZ '2024-01-01' AS as_of_ts_utc",
            f"array({features}) AS features",
            f"features[0] + 3 * features[1] * features[2] > {hash_exprs[6]} AS home_win",
        )
    )


@pytest.fixture(scope="module")
def examples(spark):
    return make_synthetic_examples(spark, 600, levels=12)


def probabilities(model, examples):
    scored = values(model.score(examples), "game_id", "home_win_probability")
    return np.array([probability for _, probability in scored])


def brute_force_boosting(features, labels, params):
    """Return training probabilities from exact greedy second-order boosting, without binning."""

    def thresholded_gradient(rows):
        total = gradients[rows].sum()
        return np.sign(total) * max(abs(total) - params.reg_alpha, 0)

    def node_score(rows):
        return thresholded_gradient(rows) ** 2 / (
            hessians[rows].sum() + params.reg_lambda
        )

    def grow_tree(rows, depth):
        splits = [
            (rows[column < value], rows[column >= value])
            for column in features[rows].T
            for value in np.unique(column)[1:]
            if depth < params.max_depth
        ]
        min_weight = params.min_child_weight
        splits = [
            split
            for split in splits
            if all(hessians[c].sum() >= min_weight for c in split)
        ]
        best_split = max(
            splits, key=lambda split: sum(map(node_score, split)), default=()
        )
        if sum(map(node_score, best_split)) - node_score(rows) >= max(
            params.gamma, 1e-6
        ):
            for child_rows in best_split:
                grow_tree(child_rows, depth + 1)
        else:
            weight = thresholded_gradient(rows) / (
                hessians[rows].sum() + params.reg_lambda
            )
            logits[rows] -= params.learning_rate * weight

    logits = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(params.n_estimators):
        probs = 1 / (1 + np.exp(-logits))
        gradients, hessians = probs - labels, probs * (1 - probs)
        grow_tree(np.arange(len(labels)), 0)
    return 1 / (1 + np.exp(-logits))


@pytest.mark.parametrize("node_rows", [0, 600], ids=["by level", "by node"])
def test_matches_brute_force_for_each_hyperparameter(examples, monkeypatch, node_rows):
    monkeypatch.setattr(boosted, "MAX_NODE_ROWS", node_rows)
    overrides = {
        "n_estimators": 11,
        "max_depth": 2,
        "learning_rate": 0.05,
        "gamma": 4.0,
        "min_child_weight": 10.0,
        "reg_alpha": 2.0,
        "reg_lambda": 25.0,
    }
    param_sets = [
        BASE_PARAMS,
        *(replace(BASE_PARAMS, **{name: value}) for name, value in overrides.items()),
    ]
    models = fit_boosted_models([examples], [Fit(0, params) for params in param_sets])
    rows = values(examples, "game_id", "features", "home_win")
    _, features, labels = map(np.array, zip(*rows, strict=True))
    model_probs = [probabilities(model, examples) for model in models]
    for params, probs in zip(param_sets, model_probs, strict=True):
        expected = brute_force_boosting(features[:, :6], labels, params)
        assert probs == pytest.approx(expected, abs=1e-6)
    assert all(np.abs(probs - model_probs[0]).max() > 0.01 for probs in model_probs[1:])


def test_learning_rate_scales_first_tree_and_sampling_is_per_tree(examples):
    stumps = replace(BASE_PARAMS, max_depth=1, learning_rate=1e-9, n_estimators=6)
    param_sets = [
        BASE_PARAMS,
        replace(BASE_PARAMS, learning_rate=0.03),
        stumps,
        replace(stumps, subsample=0.5),
    ]
    param_sets.append(replace(BASE_PARAMS, n_estimators=8, colsample_bytree=0.011))
    repeated_features = F.expr("transform(features, (x, n) -> features[n % 6])")
    train_df = examples.withColumn("features", repeated_features)
    high_lr, low_lr, unsampled, row_sampled, col_sampled = fit_boosted_models(
        [train_df], [Fit(0, p) for p in param_sets]
    )

    assert high_lr.forest[0]["value"] == pytest.approx(10 * low_lr.forest[0]["value"])
    gain_ratios = [
        tree["gain"][0] / unsampled.forest[0]["gain"][0] for tree in row_sampled.forest
    ]
    assert len(set(gain_ratios)) == 6 and np.mean(gain_ratios) == pytest.approx(
        0.5, abs=0.1
    )
    used = [set(tree["feature"][tree["gain"] > 0]) for tree in col_sampled.forest]
    assert {len(features) for features in used} == {1} and len(set.union(*used)) > 4


def test_model_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    large_df = make_synthetic_examples(spark, 30_000, levels=10_007)
    params = replace(BASE_PARAMS, n_estimators=10, subsample=0.8, colsample_bytree=0.7)
    grow_round = boosted._grow_round
    round_configs = set()

    def spy_grow_round(rdd, active_fits, by_node):
        round_configs.add((rdd.getNumPartitions(), by_node))
        grow_round(rdd, active_fits, by_node)

    def fit_and_score(cores, train_df, max_driver_leaves=boosted.MAX_DRIVER_LEAVES):
        with monkeypatch.context() as patch:
            patch.setattr(boosted, "MAX_DRIVER_LEAVES", max_driver_leaves)
            patch.setattr(boosted, "MAX_NODE_ROWS", 12_000)
            patch.setattr(SparkContext, "defaultParallelism", cores)
            patch.setattr(boosted, "_grow_round", spy_grow_round)
            patch.setattr(boosted, "FAN_IN", 3)
            return probabilities(fit_boosted(train_df, params), large_df)

    expected = fit_and_score(2, large_df.coalesce(1))
    assert np.array_equal(
        fit_and_score(7, large_df.repartition(5, "home_win")), expected
    )
    assert np.array_equal(fit_and_score(3, large_df, max_driver_leaves=0), expected)
    assert round_configs == {(2, False), (7, False), (3, True)}


def test_caching_and_evicting_logits_every_round_does_not_change_model(
    examples, monkeypatch
):
    params = replace(BASE_PARAMS, n_estimators=5)
    expected = fit_boosted(examples, params)
    grow_round = boosted._grow_round
    pending_tree_counts = []

    def grow_round_and_unpersist(rdd, active_fits, by_node):
        pending_tree_counts.append(len(active_fits[0].recent))
        grow_round(rdd, active_fits, by_node)
        rdd.unpersist(blocking=True)

    monkeypatch.setattr(boosted, "MAX_TASK_WALKS", 1)
    monkeypatch.setattr(boosted, "ROUNDS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(boosted, "_grow_round", grow_round_and_unpersist)
    actual = fit_boosted(examples, params)
    assert pending_tree_counts == [0] * 5
    assert (
        np.concatenate(actual.forest).tobytes()
        == np.concatenate(expected.forest).tobytes()
    )


def test_repartition_balances_rows_weighted_by_fit_count(spark):
    df = spark.range(21_000).selectExpr(
        "if(id < 16000, 0, if(id < 20000, 2, 1)) AS training_set", "xxhash64(id) AS lot"
    )
    balanced_df = boosted._repartition_by_load(df, [16_000, 0, 4 * 4_000])
    load_sum = F.sum(F.expr("if(training_set = 2, 4, 1)"))
    loads = [
        load
        for _, load in balanced_df.groupBy(F.spark_partition_id())
        .agg(load_sum)
        .collect()
    ]
    assert sum(loads) == 32_000
    assert len(loads) >= boosted.MIN_TASKS and max(loads) < 1.2 * min(loads)


def test_histograms_are_exact_for_multi_chunk_and_empty_inputs():
    rng = np.random.default_rng(1)
    num_rows = 2 * SUM_CHUNK_ROWS + 7
    bins = rng.integers(0, [2, 1, 5], (num_rows, 3), np.uint8)
    stats = rng.integers(-(2**24), 2**24, (2, num_rows), np.int32)
    slots = rng.integers(0, 3, num_rows)
    bin_offsets = np.array([0, 2, 3, 8])
    expected = np.zeros((4, 2, 8), np.int64)
    for row_bins, row_stats, slot in zip(bins, stats.T, slots, strict=True):
        for bin_index in bin_offsets[:-1] + row_bins:
            expected[slot, :, bin_index] += row_stats
    assert np.array_equal(
        build_histograms(bins, stats, slots, 4, bin_offsets), expected
    )
    assert not build_histograms(bins[:0], stats[:, :0], slots[:0], 4, bin_offsets).any()


@pytest.mark.parametrize("nodes", [1, 8, 300])
def test_feature_bundling_preserves_exact_per_feature_histograms(nodes):
    rng = np.random.default_rng(2)
    num_rows = 30_000
    bin_counts = [32, 1, 7, 2, 32, 11, 3]
    bins = rng.integers(0, bin_counts, (num_rows, len(bin_counts)), np.uint8)
    bin_offsets = np.cumsum([0, *bin_counts])
    stats = rng.integers(-(2**24), 2**24, (2, num_rows))
    slots = rng.integers(0, nodes, num_rows)
    expected = np.zeros((nodes, 2, bin_offsets[-1]), np.int64)
    for stat in range(2):
        np.add.at(
            expected,
            (slots[:, None], stat, bins + bin_offsets[:-1]),
            stats[stat, :, None],
        )
    assert np.array_equal(
        build_histograms(bins, stats, slots, nodes, bin_offsets), expected
    )


def test_partials_hold_histograms_for_large_nodes_and_rows_for_small_nodes():
    rng = np.random.default_rng(3)
    bin_offsets = np.array([0, 2, 10])
    bins = rng.integers(0, [2, 8], (900, 2), np.uint8)
    block = Block(bins, rng.random(900) < 0.5, np.arange(900, dtype=np.uint64))
    leaves = [
        (0, np.nan, node_id, 0, 0, 0, weight)
        for node_id, weight in ((1, 5000), (2, 110))
    ]
    nodes = np.array([(0, 1, 1, 0, 0, 0, 5110), *leaves], NODE)
    request = HistogramRequest(
        [], nodes, np.array([1, 2]), np.arange(2), bin_offsets, 1.0, 0
    )
    partials = dict(compute_node_partials(block, np.zeros(900), request, 2048))
    assert partials[1].bins is None and np.array_equal(
        partials[2].bins, bins[bins[:, 0] == 1]
    )
    histograms = np.vstack([partials[node_id].histogram() for node_id in (1, 2)])
    assert np.array_equal(histograms, block.histograms(np.zeros(900), request))


def test_block_spans_arrow_batches_and_leaves_match_chunked_lookup(spark, examples):
    df = make_synthetic_examples(spark, 25_000, levels=12).coalesce(1)
    df = df.selectExpr("*", "0 AS training_set", "game_id AS lot")
    (block,) = map(
        Block.of, pack_blocks(bin_features(df, compute_bin_edges(df, 1))).collect()
    )
    assert block.bins.shape == (25_000, len(FEATURE_NAMES))
    forest = fit_boosted(examples, BASE_PARAMS).forest
    features = block.bins / 12 - 0.5
    chunk_leaves = [find_leaves(forest, chunk) for chunk in np.split(features, 1250)]
    assert np.array_equal(find_leaves(forest, features), np.hstack(chunk_leaves))


def test_skips_single_class_and_empty_training_sets_without_affecting_others(examples):
    invalid_dfs = [examples.filter("home_win"), examples.limit(0)]
    *skipped, model = boosted.fit_boosted_each([*invalid_dfs, examples], BASE_PARAMS)
    assert skipped == boosted.fit_boosted_each(invalid_dfs, BASE_PARAMS) == [None, None]
    assert model.gains() == fit_boosted(examples, BASE_PARAMS).gains()


def test_splits_when_gain_equals_gamma(examples):
    stump = replace(BASE_PARAMS, n_estimators=1, max_depth=1)
    gain = fit_boosted(examples, stump).forest[0]["gain"][0]
    param_sets = (
        replace(stump, gamma=gamma) for gamma in (gain, np.nextafter(gain, np.inf))
    )
    models = fit_boosted_models([examples], [Fit(0, params) for params in param_sets])
    assert [len(model.forest[0]) for model in models] == [3, 1]


def test_bins_are_equal_frequency_or_one_per_distinct_value(spark):
    df = spark.range(3200).selectExpr(
        "0 AS training_set",
        "array(id * 1D, if(id = 5, -0.3D, -0.1D), 1e300) AS features",
    )
    ((continuous_edges, rare_value_edges, constant_edges, *_),) = compute_bin_edges(
        df, 1
    )
    assert continuous_edges.tolist() == list(range(100, 3200, 3200 // MAX_BINS))
    assert rare_value_edges.searchsorted([-0.3, -0.1], "right").tolist() == [0, 1]
    assert constant_edges.size == 0


def test_early_stopping_ends_training_after_patience_rounds(examples, monkeypatch):
    grow_round, rounds = boosted._grow_round, []
    monkeypatch.setattr(
        boosted, "_grow_round", lambda *args: rounds.append(grow_round(*args))
    )
    overfit_params = BoostingParams(n_estimators=500, max_depth=4, learning_rate=1)
    train_val_dfs = examples.filter("game_id < 300"), examples.filter("game_id >= 300")
    model = training.train_boosted(*train_val_dfs, overfit_params, patience=2).model
    assert len(rounds) == model.trees + 2 < 30


def test_calibrated_model_scores_all_members_in_one_pass(examples):
    base_model = fit_boosted(examples, BoostingParams(n_estimators=3, max_depth=2))
    members = [CalibratedMember(base_model.first(n), -1.0 - n, 0.5) for n in (1, 2, 3)]
    scored_df = CalibratedModel(tuple(members)).score(examples)
    assert (
        scored_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )

    rows = scored_df.collect()
    staged_probs = base_model.probabilities(
        np.array([row.features for row in rows]), [1, 2, 3]
    )
    expected = (1 / (1 + np.exp(staged_probs * [-2.0, -3.0, -4.0] + 0.5))).mean(axis=1)
    assert [row[PROBABILITY] for row in rows] == pytest.approx(expected)


def test_save_load_round_trip_preserves_predictions(examples, warehouse_with):
    warehouse = warehouse_with(
        model_runs=[{"model_id": 3, "model_kind": "boosted"}],
        predictions=[prediction(7, 1, 0.5, "2025-01-01")],
    )
    models = [
        fit_logistic(examples),
        fit_boosted(examples, BASE_PARAMS),
        fit_calibrated(examples, BASE_PARAMS),
    ]
    model_ids = [
        save_model(warehouse, model, at("2025-02-01"), BASE_PARAMS) for model in models
    ]
    assert model_ids == [8, 9, 10]
    for model_id, model in zip(model_ids, models, strict=True):
        loaded = load_model(warehouse_with(), model_id)
        assert probabilities(loaded, examples) == pytest.approx(
            probabilities(model, examples)
        )
    saved_params_df = resolve_params(warehouse.read(MODEL_RUNS))
    assert values(saved_params_df, "model_id", "max_depth")[-1] == (10, 3)
    with pytest.raises(LookupError):
        load_model(warehouse, 3)


@pytest.fixture(scope="module")
def sample_examples(spark, test_data):
    return load_examples(Warehouse(spark, str(test_data / "sf0.01")))


def test_calibrated_model_beats_chance_in_each_validation_season(sample_examples):
    train_val_dfs = split_in_time(sample_examples, at("2023-07-01"))
    scored_df = materialize(backtest.score_validation(*train_val_dfs))
    assert evaluate(scored_df).first().auc > 0.58
    assert [row.auc > 0.55 for row in by_season(scored_df).collect()] == [True, True]


def test_calibrated_model_beats_chance_in_walk_forward_backtest(sample_examples):
    folds = backtest.walk_forward(sample_examples).collect()
    assert len(folds) == 5
    assert np.mean([row.auc for row in folds]) > 0.55
