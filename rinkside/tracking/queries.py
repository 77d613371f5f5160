"""Report queries over the prediction log in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.defaults import NOW
from rinkside.functions.probability import calibrate, forecast_columns
from rinkside.operators.metrics import PROBABILITY, estimate_auc, evaluate
from rinkside.operators.sigmoid import fit_sigmoids
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import GAMES, MODEL_RUNS, PREDICTIONS
from rinkside.tracking import performance
from rinkside.tracking.log import (
    get_effective_predictions,
    has_valid_probability,
    filter_recent_games,
)
from rinkside.tracking.performance import RECENT_DAYS, METRIC_COLUMNS, TOP_PREDICTIONS

AUC_TOLERANCE = 0.005


def _load_effective_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_effective_predictions(Warehouse(spark, data_dir))


def _load_recent_predictions(
    spark: SparkSession, data_dir: str, days: int, now: datetime
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return get_effective_predictions(
        warehouse, filter_recent_games(warehouse.read(GAMES), days, now)
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's overall metrics and `improvement` over the always-home baseline."""
    improvement = F.col("accuracy") - F.col("always_home_accuracy")
    return evaluate(_load_effective_predictions(spark, data_dir), ["model_id"]).select(
        "model_id",
        *METRIC_COLUMNS,
        "always_home_accuracy",
        improvement.alias("improvement"),
    )


def track_recent_predictions(
    spark: SparkSession, data_dir: str, days: int = RECENT_DAYS, now: datetime = NOW
) -> DataFrame:
    """Return each model's metrics and always-home baseline for games in the last `days` days."""
    metrics = evaluate(
        _load_recent_predictions(spark, data_dir, days, now), ["model_id"]
    )
    return metrics.select("model_id", *METRIC_COLUMNS, "always_home_accuracy")


def most_confident_predictions(
    spark: SparkSession,
    data_dir: str,
    days: int = RECENT_DAYS,
    now: datetime = NOW,
    top: int = TOP_PREDICTIONS,
) -> DataFrame:
    """Return each model's most confident predictions for the last `days` days, with outcomes."""
    return performance.most_confident(
        _load_recent_predictions(spark, data_dir, days, now), top
    )


def metrics_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's metrics per season."""
    metrics = performance.by_season(
        _load_effective_predictions(spark, data_dir), "model_id"
    )
    return performance.with_mean_accuracy(metrics)


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's metrics per calendar month with more than 50 games."""
    metrics = performance.scores_by_month(
        _load_effective_predictions(spark, data_dir), "model_id"
    )
    return performance.with_mean_accuracy(metrics)


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's expected and actual accuracy per confidence bin."""
    return performance.accuracy_by_confidence(
        _load_effective_predictions(spark, data_dir)
    )


def trailing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's rolling 30-day accuracy and log loss per game day."""
    return performance.trailing_scores(_load_effective_predictions(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the games that both predicted."""
    return performance.compare_model_pairs(_load_effective_predictions(spark, data_dir))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC per season from histograms, with a maximum error of 0.005."""
    return estimate_auc(
        _load_effective_predictions(spark, data_dir),
        ["model_id", "season"],
        AUC_TOLERANCE,
    )


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration for each model with both outcomes and non-constant predictions."""
    fits = fit_sigmoids(_load_effective_predictions(spark, data_dir), ["model_id"])
    return fits.filter("NOT constant AND home_wins > 0 AND home_wins < games").drop(
        "constant"
    )


def apply_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each model's saved calibration, if any, to its logged probabilities."""
    warehouse = Warehouse(spark, data_dir)
    predictions = (
        warehouse.read(PREDICTIONS)
        .filter(has_valid_probability())
        .drop("predicted_at")
        .distinct()
    )
    calibration_params = warehouse.read(MODEL_RUNS).select("model_id", "cal_a", "cal_b")
    raw = F.col(PROBABILITY)
    calibrated = calibrate(raw, F.col("cal_a"), F.col("cal_b"))
    return predictions.join(calibration_params, "model_id", "left").select(
        "prediction_id",
        "model_id",
        "game_id",
        calibrated.isNotNull().alias("is_calibrated"),
        raw.alias("raw_probability"),
        *forecast_columns(F.coalesce(calibrated, raw)),
    )
