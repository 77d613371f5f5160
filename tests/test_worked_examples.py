"""Test the built-in queries on small synthetic datasets against hand-computed results."""

import math

from pyspark.sql import functions as F

from rinkside.features import queries as features
from rinkside.models import queries as models
from rinkside.quality import queries as quality
from rinkside.tracking import queries as tracking
from tests.comparing import assert_same_rows
from tests.league import (
    at,
    day,
    game,
    write_input_tables,
    outcome,
    prediction,
    snapshot,
    standing,
    values,
)


def mean_log_loss(*probabilities):
    return -sum(map(math.log, probabilities)) / len(probabilities)


def test_models_are_compared_on_shared_games_only(spark, data_dir):
    prediction_args = [(1, 1, 0.8), (1, 2, 0.6), (1, 3, 0.5), (1, 4, 0.9)]
    prediction_args += [(2, 1, 0.7), (2, 2, 0.5), (2, 3, 0.9), (3, 4, 0.2)]
    write_input_tables(
        data_dir,
        games=[game(game_id, "2025-01-10") for game_id in (1, 2, 3, 4)],
        outcomes=[
            outcome(1, 2, 1),
            outcome(2, 1, 2),
            outcome(3, 2, 1),
            outcome(4, 2, 1),
        ],
        predictions=[prediction(*args, "2025-01-09") for args in prediction_args],
    )
    expected = [
        (1, 2, 3, 1, 0, 2, mean_log_loss(0.8, 0.4, 0.5), mean_log_loss(0.7, 0.5, 0.9)),
        (1, 3, 1, 0, 1, 0, mean_log_loss(0.9), mean_log_loss(0.2)),
    ]
    assert_same_rows(tracking.compare_models(spark, data_dir).collect(), expected)


def test_trailing_accuracy_uses_thirty_calendar_day_window(spark, data_dir):
    start_times = {1: "2025-01-01 23:00", 2: "2025-01-30", 3: "2025-01-31"}
    write_input_tables(
        data_dir,
        games=[
            game(game_id, start_time) for game_id, start_time in start_times.items()
        ],
        outcomes=[outcome(game_id, 2, 1) for game_id in start_times],
        predictions=[
            prediction(1, n, p, "2024-12-01") for n, p in ((1, 0.2), (2, 0.8), (3, 0.6))
        ],
    )
    expected = [
        (1, day("2025-01-01"), 1, 0.0, mean_log_loss(0.2)),
        (1, day("2025-01-30"), 2, 0.5, mean_log_loss(0.2, 0.8)),
        (1, day("2025-01-31"), 2, 1.0, mean_log_loss(0.8, 0.6)),
    ]
    assert_same_rows(tracking.trailing_accuracy(spark, data_dir).collect(), expected)


def test_calibration_requires_both_sigmoid_parameters(spark, data_dir):
    predictions = [
        prediction(model_id, 1, 0.75, "2025-01-01") for model_id in (1, 2, 3)
    ]
    write_input_tables(
        data_dir,
        model_runs=[
            {"model_id": 1, "cal_a": -4.0, "cal_b": 1.0},
            {"model_id": 2, "cal_a": -4.0},
        ],
        predictions=[*predictions, *predictions, prediction(1, 1, 1.5, "2025-01-01")],
    )
    calibrated_df = tracking.apply_calibration(spark, data_dir)
    assert_same_rows(
        values(calibrated_df, "model_id", "is_calibrated", "home_win_probability"),
        [(1, True, 1 / (1 + math.exp(-2))), (2, False, 0.75), (3, False, 0.75)],
    )


def test_snapshots_are_audited_against_standings_before_cutoff(spark, data_dir):
    snapshots = [
        snapshot(1, "2024-10-10 00:00", {"home_points": 2}),
        snapshot(1, "2024-10-10 12:00", {"home_points": 2, "away_games_played": 1}),
        snapshot(1, "2024-10-11 19:00", {"home_points": 4}),
        snapshot(2, "2024-10-10 12:00"),
    ]
    write_input_tables(
        data_dir,
        games=[game(1, "2024-10-11 19:00")],
        team_stats=[
            standing(1, "2024-10-09", points=2),
            standing(1, "2024-10-10", points=4),
        ],
        feature_snapshots=snapshots,
    )
    audit_df = quality.stale_snapshot_audit(spark, data_dir)
    audit_rows = values(audit_df, "snapshot_id", "differing", "verdict")
    assert [row[1:] for row in audit_rows] == [
        (0, "current"),
        (2, "stale"),
        (0, "after_start"),
        (None, "unknown_game"),
    ]


def test_rest_days_count_from_previous_home_or_away_game_date(spark, data_dir):
    games = [
        game(1, "2024-10-01 23:00", home=1, away=2),
        game(2, "2024-10-02 01:00", home=3, away=1),
        game(3, "2024-10-02 20:00", home=1, away=3),
        game(4, "2024-10-05 12:00", home=2, away=3),
    ]
    write_input_tables(data_dir, games=games)
    rest_days_df = features.rest_days_from_schedule(spark, data_dir)
    assert values(rest_days_df, *rest_days_df.columns) == [
        (1, None, None, 0, 0, 0),
        (2, None, 1, -1, 0, 1),
        (3, 1, None, 1, 1, 0),
        (4, 4, 3, 1, 0, 0),
    ]


def test_selects_latest_snapshot_before_game_start(spark, data_dir):
    cutoffs = [
        (1, "2024-10-09"),
        (1, "2024-10-08"),
        (1, "2024-10-10"),
        (2, "2024-10-11"),
    ]
    write_input_tables(
        data_dir,
        games=[game(1, "2024-10-10"), game(2, "2024-10-10")],
        feature_snapshots=[
            snapshot(*cutoff) for cutoff in [*cutoffs, (3, "2024-10-01")]
        ],
    )
    latest_df = features.latest_snapshot_per_game(spark, data_dir)
    assert values(latest_df, "game_id", "as_of_ts_utc", "candidates") == [
        (1, at("2024-10-09"), 2)
    ]


def test_own_forecasts_avoid_leakage_and_are_tracked_with_logged_predictions(
    spark, data_dir
):
    """With identical features, the model predicts the home win rate known at training time: 3/4."""
    training_labels = [(1, True), (2, True), (3, True), (4, False)]
    labels = [*training_labels, (5, False), (6, True), (7, False), (8, True)]
    start_times = {
        game_id: "2024-12-01" if game_id <= 5 else "2025-01-10" for game_id, _ in labels
    }
    overrides = {"created_at": at("2024-12-02")}
    outcomes = [
        outcome(game_id, int(won), int(not won), **overrides) for game_id, won in labels
    ]
    outcomes[4]["created_at"] = at("2025-01-05")
    cutoffs = [*((game_id, "2024-11-30") for game_id in range(1, 7)), (4, "2025-01-03")]
    cutoffs += [(7, "2025-01-08"), (8, "2025-01-09")]
    write_input_tables(
        data_dir,
        games=[
            game(game_id, start_time) for game_id, start_time in start_times.items()
        ],
        outcomes=outcomes,
        feature_snapshots=[
            snapshot(*cutoff, created_at=at(cutoff[1])) for cutoff in cutoffs
        ],
        predictions=[prediction(4, 6, 0.4, "2025-01-09")],
        model_runs=[],
    )
    metrics_df = models.track_own_forecasts(spark, data_dir)
    assert_same_rows(
        metrics_df.withColumn("log_loss", F.round("log_loss", 4)).collect(),
        [
            (4, False, 1, 0.0, round(mean_log_loss(0.4), 4), None, 1.0),
            (5, True, 2, 0.5, round(mean_log_loss(0.75, 0.25), 4), 0.5, 0.5),
        ],
    )
