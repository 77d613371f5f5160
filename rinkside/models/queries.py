"""Predefined modelling queries over the tables in a data directory.

Examples that start before `TRAIN_BEFORE` form the training set; the rest form the validation set.
Queries that fit a model return no rows if either class has too few examples. Queries that write
output use a new directory under `spark.checkpoint.dir`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.defaults import NOW, TRAIN_BEFORE
from rinkside.features.datasets import (
    EXAMPLE_KEY,
    get_labelled_snapshots,
    starts_before,
)
from rinkside.features.matrix import with_feature_array
from rinkside.functions.probability import forecast_columns
from rinkside.models import backtest, importance, linear, splits, training
from rinkside.models.boosted import fit_boosted
from rinkside.models.examples import load_examples, split_in_time
from rinkside.models.export import TUNED_MODEL, export_model
from rinkside.models.forecast import forecast_upcoming
from rinkside.models.logistic import fit_logistic, rank_coefficients
from rinkside.models.params import (
    FULL_GRID,
    REGULARIZATION_GRID,
    SIZE_GRID,
    TUNED_PARAMS,
    Grid,
    read_params,
    resolve_params,
)
from rinkside.models.replay import replay_forecasts, track_replay
from rinkside.models.selection import train_and_select
from rinkside.operators.metrics import PROBABILITY, evaluate
from rinkside.session import create_local_df, materialize, spread
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS, GAMES, MODEL_RUNS, TUNING_SCORES
from rinkside.tracking import performance
from rinkside.tracking.log import get_effective_predictions, filter_recent_games

_SCORED_COLUMNS = (*EXAMPLE_KEY, "home_win", PROBABILITY)


def _load_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_examples(Warehouse(spark, data_dir), before=TRAIN_BEFORE)


def _load_training_and_validation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return split_in_time(load_examples(Warehouse(spark, data_dir)), TRAIN_BEFORE)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the examples without their features, which are not needed for splitting."""
    return get_labelled_snapshots(Warehouse(spark, data_dir)).select(
        *splits.TIME_ORDER, "home_win"
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_labels(spark, data_dir).filter(starts_before(TRAIN_BEFORE))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set into five expanding-window time series folds."""
    indexed, row_count = splits.with_time_position(
        _load_training_labels(spark, data_dir)
    )
    return splits.with_roles(indexed, splits.expanding_folds(row_count), "fold").select(
        "fold", *EXAMPLE_KEY, F.col("position").alias("row_index"), "role"
    )


def rolling_split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the five rolling backtest windows and flag those that fit within the data."""
    return splits.describe_rolling_splits(_load_labels(spark, data_dir))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set with a stratified random 20% marked as the calibration holdout."""
    return splits.with_stratified_holdout(
        _load_training_labels(spark, data_dir)
    ).select(*EXAMPLE_KEY, "home_win", "subset", "calibration_size")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set into three unshuffled folds, stratified by `home_win`."""
    return splits.with_stratified_fold(_load_training_labels(spark, data_dir)).select(
        *EXAMPLE_KEY, "home_win", "label_index", "fold"
    )


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic baseline and score the validation set."""
    result = training.train_logistic(*_load_training_and_validation(spark, data_dir))
    return result.validation.select(*_SCORED_COLUMNS)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's scaling parameters and coefficients, largest first."""
    return rank_coefficients(spark, fit_logistic(_load_training(spark, data_dir)))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping each feature group affects the logistic baseline on validation."""
    return training.ablate_groups(*_load_training_and_validation(spark, data_dir))


def train_boosted_model(
    spark: SparkSession, data_dir: str, params_path: str | None = None
) -> DataFrame:
    """Train boosted trees and score the validation set using the trees up to `best_round`."""
    params = read_params(spark, params_path)
    result = training.train_boosted(
        *_load_training_and_validation(spark, data_dir), params
    )
    best_round = result.model.trees if result.model else 0
    return result.validation.select(
        *_SCORED_COLUMNS, F.lit(best_round).alias("best_round")
    )


def export_tuned_model(
    spark: SparkSession, data_dir: str, params_path: str | None = None
) -> DataFrame:
    """Export the tuned boosted model and return its nodes with their gradient and Hessian sums."""
    warehouse = Warehouse(spark, data_dir)
    params = read_params(spark, params_path, TUNED_PARAMS)
    export_model(warehouse, *_load_training_and_validation(spark, data_dir), params)
    return warehouse.read(TUNED_MODEL).drop("params", "feature_list")


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training set and return each feature's share of the total gain."""
    return importance.get_fitted_importances(
        spark, fit_boosted(_load_training(spark, data_dir))
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation metrics per boosting round, to guide early stopping."""
    return training.compute_learning_curve(
        *_load_training_and_validation(spark, data_dir)
    )


def cross_validate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the default boosted model on five time series folds of the training set."""
    return backtest.cross_validate(_load_training(spark, data_dir))


def train_calibrated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with three-fold sigmoid calibration and score the validation set."""
    result = training.train_calibrated(*_load_training_and_validation(spark, data_dir))
    return result.validation.select(*_SCORED_COLUMNS)


def train_and_register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register three models and return validation metrics for them and saved logistic models."""
    datasets = _load_training_and_validation(spark, data_dir)
    return train_and_select(Warehouse(spark, data_dir), *datasets, NOW).drop("held_at")


def backtest_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated model's validation metrics by season."""
    scored = backtest.score_validation(*_load_training_and_validation(spark, data_dir))
    return performance.by_season(scored)


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibrated model on each calendar month with over 50 validation examples."""
    scored = backtest.score_validation(*_load_training_and_validation(spark, data_dir))
    return performance.scores_by_month(scored)


def backtest_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the calibrated model on 80% of all examples and evaluate it on the next 20%."""
    return backtest.rolling(load_examples(Warehouse(spark, data_dir)))


def backtest_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the calibrated model over five consecutive test periods."""
    return backtest.walk_forward(load_examples(Warehouse(spark, data_dir)))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean accuracy for each of the season, month and rolling backtests."""
    return backtest.run_all(*_load_training_and_validation(spark, data_dir))


def predict_upcoming_games(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    params_path: str | None = None,
) -> DataFrame:
    """Return the production model's forecast for every snapshot of an upcoming game."""
    return forecast_upcoming(
        Warehouse(spark, data_dir), now, read_params(spark, params_path)
    )


def replay_and_track_forecasts(
    spark: SparkSession,
    data_dir: str,
    days: int = performance.RECENT_DAYS,
    now: datetime = NOW,
) -> DataFrame:
    """Return each recent game's latest forecast from the production model as of `days` days ago."""
    warehouse = Warehouse(spark, data_dir)
    return track_replay(warehouse, replay_forecasts(warehouse, now, days), now)


def track_own_forecasts(
    spark: SparkSession,
    data_dir: str,
    days: int = performance.RECENT_DAYS,
    now: datetime = NOW,
) -> DataFrame:
    """Compare a logistic baseline with the logged models over the last `days` days.

    The baseline is trained as of the start of that window and saved, and its forecasts are logged.
    Its row is flagged with `is_own`.
    """
    warehouse = Warehouse(spark, data_dir)
    model_id = replay_forecasts(
        warehouse, now, days, fit_logistic, params=None
    ).model_id
    predictions = get_effective_predictions(
        warehouse, filter_recent_games(warehouse.read(GAMES), days, now)
    )
    is_own = F.col("model_id").eqNullSafe(model_id).alias("is_own")
    metrics = evaluate(predictions, ["model_id"])
    return metrics.select(
        "model_id", is_own, *performance.METRIC_COLUMNS, "always_home_accuracy"
    )


def resolve_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters from each saved model's config, with defaults filled in."""
    model_runs = Warehouse(spark, data_dir).read(MODEL_RUNS)
    return resolve_params(model_runs.select("model_id", "config_json"))


def importance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved tree model's normalized feature gains, marking the top 20 and bottom 10."""
    return importance.get_saved_importances(Warehouse(spark, data_dir).read(MODEL_RUNS))


def score_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every snapshot with every saved logistic model."""
    warehouse = Warehouse(spark, data_dir)
    snapshots = spread(
        warehouse.read(FEATURE_SNAPSHOTS).select(*EXAMPLE_KEY, "feature_json")
    )
    models = linear.fold_saved_models(warehouse.read(MODEL_RUNS))
    return linear.score_with_models(with_feature_array(snapshots), models).select(
        "model_id", *EXAMPLE_KEY, *forecast_columns(F.col("probability"))
    )
