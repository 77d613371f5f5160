"""Model tests on synthetic games where the team with the better goal differential tends to win."""

import csv
import json
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.features.matrix import with_feature_array
from rinkside.models import backtest, linear, queries, splits, training
from rinkside.models.boosted import fit_boosted
from rinkside.models.examples import load_examples, split_in_time
from rinkside.models.importance import get_fitted_importances
from rinkside.models.logistic import fit_logistic, rank_coefficients
from rinkside.models.params import (
    DEFAULT_PARAMS,
    BoostingParams,
    read_params,
)
from rinkside.operators.metrics import evaluate
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS, MODEL_RUNS
from tests.league import at, labelled_games, write_input_tables, snapshot, values

SMALL_PARAMS = BoostingParams(n_estimators=5, max_depth=2, learning_rate=0.3)
SIGNAL_FEATURES = {"home_goal_diff_pct", "away_goal_diff_pct"}
NOW = at("2025-02-01")


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("games"))
    write_input_tables(data_dir, **labelled_games(303, "2023-01-01"))
    write_input_tables(data_dir, **labelled_games(150, "2024-01-31", first_id=1000))
    return load_examples(Warehouse(spark, data_dir))


@pytest.fixture(scope="module")
def both_sets(examples):
    return split_in_time(examples, at("2023-07-01"))


def probabilities(scored_df):
    return np.array(
        [p for _, p in values(scored_df, "game_id", "home_win_probability")]
    )


def split_ranges(time_splits):
    return [(split.start, split.boundary, split.end) for split in time_splits]


def test_split_ranges():
    assert (
        splits.expanding_folds(5) == splits.rolling_splits(24, overlapping=False) == []
    )
    assert split_ranges(splits.expanding_folds(20)) == [
        (0, end - 3, end) for end in range(8, 21, 3)
    ]
    assert (
        split_ranges(splits.rolling_splits(24, overlapping=True)) == [(0, 20, 24)] * 5
    )
    assert split_ranges(splits.rolling_splits(53, overlapping=True))[:2] == [
        (0, 43, 53),
        (2, 45, 55),
    ]
    assert split_ranges(splits.rolling_splits(53, overlapping=False))[3:] == [
        (6, 49, 51),
        (8, 51, 53),
    ]


def test_holdout_is_deterministic_stratified_20_percent_sample(
    examples, many_partitions
):
    def collect_holdout(df):
        holdout_df = splits.with_stratified_holdout(df).filter("subset = 'calibration'")
        return values(holdout_df, "game_id", "home_win", "calibration_size")

    holdout = collect_holdout(examples)
    assert {size for _, _, size in holdout} == {len(holdout)} == {91}
    assert (
        abs(
            sum(label for _, label, _ in holdout)
            - examples.filter("home_win").count() * 91 / 453
        )
        < 1
    )
    assert 15 < sum(game_id >= 1000 for game_id, _, _ in holdout) < 45
    assert collect_holdout(examples.repartition(3)) == holdout


def test_stratified_folds_assign_minority_class_to_first_folds(examples):
    imbalanced_df = (
        examples.filter("home_win")
        .limit(2)
        .union(examples.filter("NOT home_win").limit(7))
    )
    sizes = Counter(
        values(splits.with_stratified_fold(imbalanced_df), "home_win", "fold")
    )
    assert sizes == {
        (False, 0): 3,
        (False, 1): 2,
        (False, 2): 2,
        (True, 0): 1,
        (True, 1): 1,
    }


@pytest.mark.parametrize("separable", [False, True])
def test_logistic_fit_converges_to_regularized_optimum(spark, examples, separable):
    if separable:
        goal_diff_pct = F.col("features")[FEATURE_NAMES.index("home_goal_diff_pct")]
        examples = examples.withColumn("home_win", goal_diff_pct > 1.5)
    model = fit_logistic(examples)
    rows = examples.orderBy("game_id").collect()
    features = np.array([r.features for r in rows])
    labels = np.array([r.home_win for r in rows])

    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1)
    standardized = (features - features.mean(axis=0)) / scale
    fitted = 1 / (1 + np.exp(-(standardized @ model.coefficients + model.intercept)))
    assert model.spread == pytest.approx(scale)
    assert (fitted - labels) @ standardized + model.coefficients == pytest.approx(
        0, abs=1e-6
    )
    assert (fitted - labels).sum() == pytest.approx(0, abs=1e-6)
    assert probabilities(model.score(examples)) == pytest.approx(fitted)

    ranked = values(rank_coefficients(spark, model), "place", "feature", "coefficient")
    assert ranked[0][1] in SIGNAL_FEATURES
    constant_features = sorted(
        set(FEATURE_NAMES) - SIGNAL_FEATURES - {"home_rest_days"}
    )
    assert [row[1:] for row in ranked[3:]] == [(name, 0) for name in constant_features]


def test_ablation_increases_log_loss_only_for_predictive_group(both_sets):
    rows = {
        row.dropped_group: row for row in training.ablate_groups(*both_sets).collect()
    }
    baseline = evaluate(training.train_logistic(*both_sets).validation).first()
    assert len(rows) == 11
    assert rows["none"].log_loss == pytest.approx(baseline.log_loss)
    assert rows["none"].auc == pytest.approx(baseline.auc)
    assert rows["season_overview"].feature_count == 89
    assert rows["season_overview"].log_loss_change > 0.2
    assert rows["streaks"].log_loss_change == pytest.approx(0, abs=1e-9)


def test_staged_predictions_match_ensembles_of_same_size(spark, both_sets):
    train_df, validation_df = both_sets
    model = fit_boosted(train_df, SMALL_PARAMS)
    two_tree_model = fit_boosted(
        train_df.repartition(3), replace(SMALL_PARAMS, n_estimators=2)
    )
    staged_df = model.score_in_stages(validation_df, [2, 5])
    for num_trees, ensemble in ((2, two_tree_model), (5, model), (2, model.first(2))):
        expected = probabilities(ensemble.score(validation_df))
        assert probabilities(
            staged_df.filter(F.col("trees") == num_trees)
        ) == pytest.approx(expected)

    importances = values(
        get_fitted_importances(spark, model), "place", "feature", "importance"
    )
    assert {feature for _, feature, _ in importances[:2]} == SIGNAL_FEATURES
    assert sum(importance for _, _, importance in importances) == pytest.approx(1)


def test_early_stopping_selects_first_best_stage_within_patience():
    scores = [0.5, 0.7, 0.7, 0.6, 0.9]
    assert training.find_best_stage(scores, patience=2) == 2
    assert training.find_best_stage(scores, patience=3) == 5
    assert training.find_best_stage([]) is None


def test_boosted_model_stops_at_best_validation_auc(both_sets):
    curve = (
        training.compute_learning_curve(*both_sets, SMALL_PARAMS)
        .orderBy("boost_round")
        .collect()
    )
    (best,) = (row for row in curve if row.is_best)
    assert [(row.train_games, row.val_games) for row in curve] == [(303, 150)] * 5
    assert curve[-1].train_log_loss < curve[0].train_log_loss
    assert best == max(curve, key=lambda row: row.val_auc)

    trained = training.train_boosted(*both_sets, SMALL_PARAMS)
    assert trained.model.trees == best.boost_round
    assert evaluate(trained.validation).first().auc == pytest.approx(best.val_auc)
    assert best.val_auc > 0.8


def test_calibration_reduces_log_loss_of_overfit_model(both_sets):
    train_df, validation_df = both_sets
    overfit_params = BoostingParams(
        n_estimators=4, max_depth=6, learning_rate=1, min_child_weight=0
    )
    raw_metrics = evaluate(
        fit_boosted(train_df, overfit_params).score(validation_df)
    ).first()
    trained = training.train_calibrated(train_df, validation_df, overfit_params)
    calibrated_metrics = evaluate(trained.validation).first()
    assert calibrated_metrics.log_loss < raw_metrics.log_loss
    assert calibrated_metrics.auc > 0.8

    member_probabilities = [
        1
        / (
            1
            + np.exp(
                member.cal_a * probabilities(member.model.score(validation_df))
                + member.cal_b
            )
        )
        for member in trained.model.members
    ]
    assert len(member_probabilities) == 3
    assert probabilities(trained.validation) == pytest.approx(
        np.mean(member_probabilities, axis=0)
    )


def test_cross_validation_trains_only_on_earlier_games(both_sets):
    train_df, _ = both_sets
    folds = backtest.cross_validate(train_df, SMALL_PARAMS).orderBy("fold").collect()
    assert [row[:3] for row in folds] == [
        (fold, 53 + 50 * fold, 50) for fold in range(5)
    ]
    model = fit_boosted(train_df.filter("game_id < 103"), SMALL_PARAMS)
    expected = evaluate(
        model.score(train_df.filter("game_id BETWEEN 103 AND 152"))
    ).first()
    assert (folds[1].log_loss, folds[1].auc) == pytest.approx(
        (expected.log_loss, expected.auc)
    )


def test_walk_forward_uses_consecutive_test_periods(examples):
    steps = backtest.walk_forward(examples, SMALL_PARAMS).orderBy("split").collect()
    assert [row[:3] for row in steps] == [(split, 363, 18) for split in range(1, 6)]
    timestamps = [ts for row in steps for ts in (row.test_from, row.test_to)]
    assert timestamps == sorted(timestamps)
    assert np.mean([row.auc for row in steps]) > 0.75


def test_backtest_summary_covers_seasons_qualifying_months_and_complete_splits(
    both_sets,
):
    summary_df = backtest.run_all(*both_sets, SMALL_PARAMS)
    assert values(summary_df, "backtest", "result_rows", "games") == [
        ("month", 1, 102),
        ("rolling", 1, 90),
        ("season", 1, 150),
    ]
    assert summary_df.filter("mean_accuracy > 0.7").count() == 3


@pytest.mark.parametrize(
    "query",
    [
        queries.train_logistic_baseline,
        queries.logistic_coefficients,
        queries.feature_group_ablation,
        queries.train_boosted_model,
        queries.boosted_feature_importance,
        queries.boosting_curve,
        queries.cross_validate_boosted,
        queries.train_calibrated_model,
        queries.backtest_by_season,
        queries.backtest_by_month,
        queries.backtest_rolling,
        queries.backtest_walk_forward,
        queries.predict_upcoming_games,
    ],
)
def test_single_class_input_returns_no_rows(spark, data_dir, query):
    for first_id, start in ((0, "2023-01-01"), (100, "2025-03-01")):
        tables = labelled_games(30, start, first_id)
        write_input_tables(
            data_dir,
            **tables
            | {"outcomes": [row for row in tables["outcomes"] if row["home_win"]]}
        )
    assert query(spark, data_dir).collect() == []


def test_missing_or_invalid_params_fall_back_to_defaults_individually(spark, tmp_path):
    path = tmp_path / "config.json"
    assert read_params(spark, str(path)) == DEFAULT_PARAMS
    saved_params = {
        "max_depth": 3.9,
        "gamma": "0.5",
        "subsample": 0.7,
        "Learning_rate": 1,
    }
    path.write_text(json.dumps({"best_params": saved_params}, indent=4))
    assert read_params(spark, str(path)) == replace(
        DEFAULT_PARAMS, max_depth=3, subsample=0.7
    )


@pytest.mark.parametrize("models_per_pass", [1, 100])
def test_saved_models_are_aligned_with_current_features(
    warehouse_with, models_per_pass
):
    terms = [
        {"name": "retired", "center": 1.0, "spread": 2.0, "weight": 1.0},
        {"name": "rest_diff", "center": None, "spread": 0.0, "weight": 0.5},
        {"name": "rest_diff", "center": 1.0, "spread": None, "weight": 0.25},
        {"name": "home_points", "center": 5.0, "spread": 1.0, "weight": None},
    ]
    features = {"rest_diff": 3, "home_points": 9, "retired": 7}
    warehouse = warehouse_with(
        feature_snapshots=[snapshot(1, "2024-01-01", features)],
        model_runs=[
            {
                "model_id": 1,
                "model_kind": "logistic",
                "intercept": None,
                "features": terms,
            },
            {
                "model_id": 2,
                "model_kind": "logistic",
                "intercept": -2.0,
                "features": None,
            },
            {"model_id": 3, "model_kind": "Logistic"},
        ],
    )
    features_df = with_feature_array(warehouse.read(FEATURE_SNAPSHOTS))
    models = linear.fold_saved_models(warehouse.read(MODEL_RUNS))
    forecasts_df = linear.score_with_models(features_df, models, models_per_pass)
    actual = dict(values(forecasts_df, "model_id", "probability"))
    assert actual == pytest.approx(
        {1: 1 / (1 + math.exp(-1.5)), 2: 1 / (1 + math.exp(2))}
    )
