"""Streaming inference on feature snapshots and streaming evaluation of model predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.datasets import EXAMPLE_KEY
from rinkside.features.matrix import with_feature_array
from rinkside.functions.dates import midnight
from rinkside.functions.probability import forecast_columns
from rinkside.models.linear import get_latest_saved_model
from rinkside.operators.metrics import PROBABILITY
from rinkside.session import materialize
from rinkside.sources.warehouse import CHANGE_NO, IS_REMOVED, Warehouse
from rinkside.streaming.runner import CATCH_UP, Pace, for_each_batch
from rinkside.streaming.standings import LIVE_SNAPSHOTS
from rinkside.tables import (
    FEATURE_SNAPSHOTS,
    FORECASTS,
    GAMES,
    MODEL_RUNS,
    OUTCOMES,
    PREDICTIONS,
    Table,
    partition_by_month,
)
from rinkside.tracking.log import (
    MODEL_GAME_KEY,
    PREDICTION_ORDER,
    latest_pregame_predictions,
    union_forecasts,
)
from rinkside.tracking.performance import daily_scores

# Live snapshots take precedence over stored ones, and rebuilt snapshots over the original input.
_SNAPSHOT_VERSION = {"is_live": "boolean", CHANGE_NO: "int", IS_REMOVED: "boolean"}
SCORED_SNAPSHOTS = Table(
    "scored_snapshots",
    {
        **{name: FORECASTS.columns[name] for name in (*EXAMPLE_KEY, "model_id")},
        **dict.fromkeys(
            (PROBABILITY, "away_win_probability", "prediction_confidence"), "double"
        ),
        **_SNAPSHOT_VERSION,
    },
    key=EXAMPLE_KEY,
    version=tuple(_SNAPSHOT_VERSION),
    divided_by=partition_by_month("as_of_ts_utc"),
)
EFFECTIVE_PREDICTIONS = Table(
    "counted_predictions",
    {**PREDICTIONS.columns, **FORECASTS.columns, "game_date": "timestamp_ntz"},
    key=MODEL_GAME_KEY,
    version=PREDICTION_ORDER,
    by_season=True,
)
SCOREBOARD = Table(
    "scoreboard",
    {
        "model_id": "bigint",
        "game_day": "date",
        "games": "bigint",
        "correct": "bigint",
        "log_loss": "double",
    },
    key=("model_id", "game_day"),
    divided_by=partition_by_month("game_day"),
)


def score_arriving_snapshots(
    warehouse: Warehouse, trigger: Pace = CATCH_UP
) -> DataFrame:
    """Maintain and return one forecast per snapshot, using the latest saved logistic model.

    The stream includes input snapshots, rebuilds, live refreshes and deletes. The latest snapshot
    version determines the forecast, regardless of arrival order.
    """
    model = get_latest_saved_model(warehouse.read(MODEL_RUNS))

    def stream_snapshots(table: Table) -> DataFrame:
        is_live = F.lit(table is LIVE_SNAPSHOTS).alias("is_live")
        snapshots = warehouse.stream(table, trigger.files_per_batch)
        return snapshots.select(
            *EXAMPLE_KEY, "feature_json", is_live, CHANGE_NO, IS_REMOVED
        )

    def process_batch(snapshots: DataFrame, _: int) -> None:
        forecasts = model.score(with_feature_array(snapshots)).select(
            *EXAMPLE_KEY,
            "model_id",
            *forecast_columns(F.col(PROBABILITY)),
            *_SNAPSHOT_VERSION
        )
        warehouse.merge(SCORED_SNAPSHOTS, materialize(forecasts))

    if model is not None:
        source = stream_snapshots(FEATURE_SNAPSHOTS).union(
            stream_snapshots(LIVE_SNAPSHOTS)
        )
        for_each_batch(warehouse, SCORED_SNAPSHOTS.name, source, process_batch, trigger)
    return (
        warehouse.read(SCORED_SNAPSHOTS)
        .filter(~F.col(IS_REMOVED))
        .drop(*_SNAPSHOT_VERSION)
    )


def stream_scoreboard(warehouse: Warehouse, trigger: Pace = CATCH_UP) -> None:
    """Maintain each model's daily metrics, using its latest pregame prediction for each game.

    Predictions, forecasts and outcomes may arrive in any order. Affected (model, day) groups are
    fully recomputed, so replayed batches and duplicate rows are never double-counted.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        games = warehouse.read(GAMES)
        warehouse.merge(
            EFFECTIVE_PREDICTIONS,
            materialize(latest_pregame_predictions(batch_df, games)),
        )
        results = warehouse.read(OUTCOMES).select("game_id", "home_win")
        affected = materialize(
            _filter_to_affected_days(
                warehouse.read(EFFECTIVE_PREDICTIONS), batch_df, games
            )
        )
        daily_metrics = materialize(daily_scores(affected.join(results, "game_id")))
        warehouse.replace(
            SCOREBOARD, affected.withColumnRenamed("day", "game_day"), daily_metrics
        )

    predictions, forecasts, outcomes = (
        warehouse.stream(table, trigger.files_per_batch)
        for table in (PREDICTIONS, FORECASTS, OUTCOMES)
    )
    prediction_log = union_forecasts(predictions, forecasts)
    source = prediction_log.unionByName(
        outcomes.select("game_id"), allowMissingColumns=True
    )
    for_each_batch(warehouse, SCOREBOARD.name, source, process_batch, trigger)


def _filter_to_affected_days(
    predictions: DataFrame, batch_df: DataFrame, games: DataFrame
) -> DataFrame:
    """Return predictions in the batch's (model, day) groups. An outcome affects every model."""
    batch_keys = batch_df.selectExpr(
        "game_id AS new_game", "model_id AS new_model"
    ).distinct()
    start_times = games.join(
        batch_keys, F.expr("game_id = new_game"), "left_semi"
    ).select("game_date")
    day = F.col("game_date").cast("date")
    date_range = start_times.agg(F.min(day), F.date_add(F.max(day), 1)).first()
    candidates = predictions.filter(
        F.col("game_date").between(*(midnight(F.lit(bound)) for bound in date_range))
    )
    candidates = candidates.withColumn("day", day)
    is_affected = F.expr("game_id = new_game AND coalesce(model_id = new_model, true)")
    affected_days = (
        candidates.join(batch_keys, is_affected, "left_semi")
        .select("model_id", "day")
        .distinct()
    )
    return candidates.join(affected_days, ["model_id", "day"], "left_semi")
