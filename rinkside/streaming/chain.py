"""End-to-end streaming pipeline from raw API responses to each game's current win probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.datasets import EXAMPLE_KEY
from rinkside.features.matrix import with_feature_array
from rinkside.features.snapshots import encode
from rinkside.ingest.outcomes import withdraw_outcomes
from rinkside.models.linear import FoldedModel, get_latest_saved_model
from rinkside.operators.merge import filter_by_keys
from rinkside.operators.metrics import PROBABILITY
from rinkside.plans.backfill import overview
from rinkside.plans.changes import ChangeLog
from rinkside.plans.incremental import take_in
from rinkside.session import materialize
from rinkside.sources.warehouse import Warehouse
from rinkside.streaming.runner import CATCH_UP, Clock, Pace, for_each_batch
from rinkside.tables import (
    API_RESPONSES,
    FEATURE_SNAPSHOTS,
    FORECASTS,
    GAMES,
    MODEL_RUNS,
    Table,
)

GAME_PROBABILITIES = Table(
    "game_probabilities",
    {name: FORECASTS.columns[name] for name in (*EXAMPLE_KEY, "model_id", PROBABILITY)},
    key=("game_id",),
    by_season=True,
)


def follow_feed_to_predictions(
    warehouse: Warehouse, clock: Clock, trigger: Pace = CATCH_UP
) -> None:
    """Keep teams, games, standings, outcomes, snapshots and `game_probabilities` up to date.

    The final tables match a single batch load of all responses. To ensure this, each micro-batch
    retracts earlier results that are no longer valid: outcomes of games that turn out not to be
    completed, and snapshots for start times that have since changed. Probabilities come from the
    latest saved logistic model, and are null if none exists.
    """

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        change_log = ChangeLog(warehouse, "feed/last_batch", str(batch_id))
        is_initial_load = not warehouse.is_written(GAME_PROBABILITIES)
        rebuilt = take_in(
            warehouse, responses, clock(), change_log, in_full=is_initial_load
        )
        changed_games = filter_by_keys(
            warehouse.read(GAMES), change_log.of_step(GAMES), GAMES.key
        )
        withdraw_outcomes(warehouse, changed_games)

        model = get_latest_saved_model(warehouse.read(MODEL_RUNS))
        if rebuilt is not None:
            _retract_superseded(warehouse, rebuilt)
            _score_snapshots(warehouse, model, encode(rebuilt))
        _rescore_stale(warehouse, model)

    responses = warehouse.stream(API_RESPONSES, trigger.files_per_batch)
    for_each_batch(
        warehouse, "feed", responses, process_batch, trigger, also_when_idle=True
    )


def game_board(warehouse: Warehouse) -> DataFrame:
    """Return every game with its key snapshot metrics, label and current win probability."""
    games = overview(
        warehouse, warehouse.read(GAMES), warehouse.read(FEATURE_SNAPSHOTS)
    )
    probabilities = warehouse.read(GAME_PROBABILITIES).drop("as_of_ts_utc")
    return games.drop("home_team").join(probabilities, "game_id", "left")


def _retract_superseded(warehouse: Warehouse, rebuilt: DataFrame) -> None:
    scored = filter_by_keys(warehouse.read(GAME_PROBABILITIES), rebuilt, GAMES.key)
    superseded = materialize(
        filter_by_keys(scored, rebuilt, EXAMPLE_KEY, present=False)
    )
    if not superseded.isEmpty():
        warehouse.restore(FEATURE_SNAPSHOTS, superseded)


def _score_snapshots(
    warehouse: Warehouse, model: FoldedModel | None, snapshots: DataFrame
) -> None:
    if model is None:
        types = {
            name: GAME_PROBABILITIES.columns[name] for name in ("model_id", PROBABILITY)
        }
        scored = snapshots.withColumns(
            {name: F.lit(None).cast(types[name]) for name in types}
        )
    else:
        scored = model.score(with_feature_array(snapshots))
    warehouse.merge(
        GAME_PROBABILITIES, materialize(scored.select(*GAME_PROBABILITIES.columns))
    )


def _rescore_stale(warehouse: Warehouse, model: FoldedModel | None) -> None:
    """Recompute the probabilities that were not produced by the current model."""
    is_current = F.col("model_id").eqNullSafe(None if model is None else model.model_id)
    stale = warehouse.read(GAME_PROBABILITIES).filter(~is_current)
    if not stale.isEmpty():
        snapshots = filter_by_keys(
            warehouse.read(FEATURE_SNAPSHOTS), stale, EXAMPLE_KEY
        )
        _score_snapshots(warehouse, model, snapshots)
