"""Replay recent daily forecasts using point-in-time data as of each midnight."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.datasets import (
    get_labelled_games,
    filter_regular_season,
    starts_before,
)
from rinkside.features.matrix import with_feature_array
from rinkside.functions.dates import to_naive_utc, timestamp_literal
from rinkside.models.boosted import fit_boosted
from rinkside.models.examples import Model, build_examples, score
from rinkside.models.params import DEFAULT_PARAMS, BoostingParams
from rinkside.models.store import load_model, register_model
from rinkside.operators.asof import Ticks, bitemporal_join
from rinkside.operators.metrics import PROBABILITY, evaluate
from rinkside.reporting import log_summary
from rinkside.session import broadcast_if_small, repartition_by_row_count, materialize
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS, GAMES, REPLAYED_PREDICTIONS
from rinkside.tracking.log import get_effective_predictions
from rinkside.tracking.performance import RECENT_DAYS, most_confident

_TRACKED_SCORES = ("accuracy", "log_loss", "auc", "always_home_accuracy")


@dataclass(frozen=True)
class Replay:
    """A replay's model ID (None if no model could be fitted) and the snapshot used per forecast."""

    model_id: int | None
    train_games: int
    snapshots_used: DataFrame


def replay_forecasts(
    warehouse: Warehouse,
    now: datetime,
    days: int = RECENT_DAYS,
    fit_fn: Callable[..., Model | None] = fit_boosted,
    params: BoostingParams | None = DEFAULT_PARAMS,
) -> Replay:
    """Write forecasts for the last `days` midnights before `now` to `replayed_predictions`.

    Fits and registers a model on the examples whose game, snapshot and label all predate the first
    midnight. At each midnight, it forecasts every upcoming regular-season game from the latest
    pre-game snapshot available at that time. Rows with a null creation timestamp are never treated
    as available. Reruns are idempotent: they neither refit the model nor duplicate forecasts.
    """
    last_midnight = datetime.combine(
        (to_naive_utc(now) - timedelta.resolution).date(), time()
    )
    midnights = Ticks(last_midnight - timedelta(days=days - 1), timedelta(days=1), days)
    start = timestamp_literal(midnights.first)
    snapshots = warehouse.read(FEATURE_SNAPSHOTS)

    labels = get_labelled_games(warehouse).filter(starts_before(midnights.first))
    training = build_examples(
        snapshots.filter(F.col("created_at") < start),
        labels.filter(F.col("labelled_at") < start),
    )
    model_id = register_model(warehouse, fit_fn, [training], midnights.first, params)

    snapshots_used = bitemporal_join(
        filter_regular_season(warehouse.read(GAMES)).select("game_id", "game_date"),
        snapshots.select("game_id", "as_of_ts_utc", "created_at", "snapshot_id"),
        by="game_id",
        at="game_date",
        valid_from="as_of_ts_utc",
        known_from="created_at",
        ticks=midnights,
    )
    snapshots_used = materialize(
        snapshots_used.withColumnRenamed("tick", "predicted_at")
    )
    if model_id is not None:
        features = _get_used_snapshots(snapshots_used, snapshots)
        scored = score(load_model(warehouse, model_id), with_feature_array(features))
        forecasts = snapshots_used.join(
            scored.select("snapshot_id", PROBABILITY), "snapshot_id"
        )
        log_records = forecasts.withColumn("model_id", F.lit(model_id).cast("bigint"))
        warehouse.merge(REPLAYED_PREDICTIONS, materialize(log_records))
    return Replay(model_id, training.count(), snapshots_used)


def _get_used_snapshots(snapshots_used: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the snapshots used by the replay, evenly repartitioned.

    They are the newest rows and are clustered in the table, which would otherwise cause skew.
    """
    snapshot_ids = materialize(snapshots_used.select("snapshot_id").distinct())
    features = snapshots.select("snapshot_id", "feature_json")
    matched = features.join(
        broadcast_if_small(snapshot_ids), "snapshot_id", "left_semi"
    )
    return repartition_by_row_count(matched, snapshot_ids.count())


def track_replay(warehouse: Warehouse, replay: Replay, now: datetime) -> DataFrame:
    """Return the latest logged forecast for each game decided by `now`, with overall metrics."""
    past_games = warehouse.read(GAMES).filter(starts_before(now))
    predictions = get_effective_predictions(warehouse, past_games).filter(
        F.col("model_id") == replay.model_id
    )
    cutoffs = replay.snapshots_used.select("game_id", "predicted_at", "as_of_ts_utc")
    replayed = materialize(
        predictions.drop("as_of_ts_utc").join(cutoffs, ["game_id", "predicted_at"])
    )
    metrics = materialize(evaluate(replayed))
    log_summary("Replayed forecasts", metrics)
    log_summary("Most confident forecasts", most_confident(replayed), ["place"])

    overall_metrics = metrics.select(F.struct(*_TRACKED_SCORES)).scalar()
    return replayed.withColumn("overall", overall_metrics).select(
        *cutoffs.columns,
        PROBABILITY,
        "home_win",
        F.lit(replay.train_games).cast("bigint").alias("train_games"),
        "overall.*",
    )
