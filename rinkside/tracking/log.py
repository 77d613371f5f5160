"""Read the prediction log and select the predictions used to evaluate each model."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.functions.dates import timestamp_literal
from rinkside.operators.metrics import PROBABILITY
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import (
    FORECASTS,
    GAMES,
    OUTCOMES,
    PREDICTIONS,
    REPLAYED_PREDICTIONS,
)

MODEL_GAME_KEY = ("model_id", "game_id")
# Break ties by ID for logged predictions and by snapshot cutoff for this library's forecasts.
PREDICTION_ORDER = ("predicted_at", "prediction_id", "as_of_ts_utc")

_GAME_DETAILS = ("season", "game_date", "home_team_name", "away_team_name")


def has_valid_probability() -> Column:
    """Return a filter condition that rejects null, NaN and out-of-range probabilities."""
    return F.col(PROBABILITY).between(0, 1)


def filter_recent_games(games: DataFrame, days: int, now: datetime) -> DataFrame:
    start = F.col("game_date")
    return games.filter(
        (start >= timestamp_literal(now - timedelta(days=days)))
        & (start < timestamp_literal(now))
    )


def union_forecasts(predictions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union the logged predictions with this library's forecasts."""
    return predictions.unionByName(forecasts, allowMissingColumns=True)


def latest_pregame_predictions(predictions: DataFrame, games: DataFrame) -> DataFrame:
    """Return the latest valid pregame prediction per model and game, with game details.

    Joining directly to `games` before aggregating lets Spark split skewed partitions for games
    with many predictions and partially aggregate them map-side.
    """
    latest = F.max(F.struct(*PREDICTION_ORDER, PROBABILITY)).alias("last")
    return (
        predictions.filter(has_valid_probability())
        .join(games.select("game_id", *_GAME_DETAILS), "game_id")
        .filter(F.col("predicted_at") < F.col("game_date"))
        .groupBy(*MODEL_GAME_KEY)
        .agg(latest, *(F.any_value(name).alias(name) for name in _GAME_DETAILS))
        .select(*MODEL_GAME_KEY, "last.*", *_GAME_DETAILS)
    )


def get_effective_predictions(
    warehouse: Warehouse, games: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid pregame prediction or forecast per model and game, with `home_win`.

    Only games with an outcome are included. `games` defaults to all games in the warehouse.
    """
    games = warehouse.read(GAMES) if games is None else games
    predictions = warehouse.read(PREDICTIONS).union(
        warehouse.read(REPLAYED_PREDICTIONS)
    )
    prediction_log = union_forecasts(predictions, warehouse.read(FORECASTS))
    outcomes = warehouse.read(OUTCOMES).select("game_id", "home_win")
    return latest_pregame_predictions(prediction_log, games).join(outcomes, "game_id")
