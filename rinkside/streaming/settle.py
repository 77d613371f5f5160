"""Streaming settlement of predictions against game outcomes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.functions.probability import is_correct, log_loss
from rinkside.ingest.outcomes import merge_outcomes
from rinkside.operators.merge import last_per_key
from rinkside.operators.metrics import PROBABILITY
from rinkside.session import materialize
from rinkside.sources.warehouse import Warehouse
from rinkside.streaming.runner import CATCH_UP, Clock, Pace, for_each_batch
from rinkside.tables import API_RESPONSES, GAMES, OUTCOMES, PREDICTIONS, Division, Table
from rinkside.tracking.log import MODEL_GAME_KEY, has_valid_probability

SETTLEMENTS = Table(
    "settlements",
    {
        **dict.fromkeys(MODEL_GAME_KEY, "bigint"),
        **PREDICTIONS.columns,
        "season": "string",
        "state": "string",
        "response_id": "bigint",
        "home_win": "boolean",
        "correct": "boolean",
        "log_loss": "double",
    },
    key=MODEL_GAME_KEY,
    by_season=True,
)
# Settlements inserted or updated by each micro-batch.
SETTLEMENT_UPDATES = Table(
    "settlement_updates",
    {"batch": "bigint", **SETTLEMENTS.columns},
    key=("batch", *MODEL_GAME_KEY),
    divided_by=Division("of_batch", "CAST(batch AS string)"),
)
SEASON_TOTALS = Table(
    "season_tallies",
    {
        "model_id": "bigint",
        "season": "string",
        "games": "bigint",
        "hits": "bigint",
        "loss": "double",
    },
    key=("model_id", "season"),
)


def follow_settlements(
    warehouse: Warehouse, clock: Clock, trigger: Pace = CATCH_UP
) -> None:
    """Maintain the latest prediction and its result for each model and game in `settlements`.

    The state is `pending` until the game has an outcome, then `settled`, or `overturned` if a
    boxscore reverses the outcome in the input table. The two streams may arrive in any order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_updates(changes: DataFrame) -> None:
            updates = changes.withColumn("batch", F.lit(batch_id).cast("bigint"))
            warehouse.write(SETTLEMENT_UPDATES, updates, [(str(batch_id),)])

        merge_outcomes(warehouse, batch_df.select(*API_RESPONSES.columns), clock())
        games = warehouse.read(GAMES).select("game_id", "season", "game_date")
        games = materialize(
            games.join(batch_df.select("game_id").distinct(), "game_id", "semi")
        )
        if seasons := games.agg(F.collect_set("season")).first()[0]:
            latest_predictions = _latest_valid_predictions(
                batch_df, _read_season_settlements(warehouse, seasons), games
            )
            warehouse.merge(
                SETTLEMENTS,
                materialize(_settle_predictions(warehouse, latest_predictions)),
                announce=write_updates,
            )
            warehouse.merge(
                SEASON_TOTALS,
                materialize(
                    _aggregate_season_totals(
                        _read_season_settlements(warehouse, seasons)
                    )
                ),
            )

    predictions, responses = (
        warehouse.stream(table, trigger.files_per_batch)
        for table in (PREDICTIONS, API_RESPONSES)
    )
    boxscores = responses.filter(F.col("endpoint") == "boxscore")
    source = predictions.unionByName(boxscores, allowMissingColumns=True)
    for_each_batch(warehouse, SETTLEMENTS.name, source, process_batch, trigger)


def summarize_model_performance(warehouse: Warehouse) -> DataFrame:
    """Return each model's `games`, `accuracy` and `log_loss` over games with a known outcome."""
    season_totals = warehouse.read(SEASON_TOTALS)
    game_count = F.sum("games")
    return season_totals.groupBy("model_id").agg(
        game_count.alias("games"),
        (F.sum("hits") / game_count).alias("accuracy"),
        (F.sum("loss") / game_count).alias("log_loss"),
    )


def _read_season_settlements(warehouse: Warehouse, seasons: list[str]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (warehouse.read_season(SETTLEMENTS, season) for season in seasons),
    )


def _latest_valid_predictions(
    incoming: DataFrame, existing: DataFrame, games: DataFrame
) -> DataFrame:
    """Combine both inputs and return each model's latest valid pregame prediction for `games`."""
    predictions = incoming.select(*PREDICTIONS.columns).union(
        existing.select(*PREDICTIONS.columns)
    )
    valid = (
        predictions.filter(has_valid_probability())
        .join(games, "game_id")
        .filter("predicted_at < game_date")
    )
    return last_per_key(valid, MODEL_GAME_KEY, ["predicted_at", "prediction_id"])


def _settle_predictions(warehouse: Warehouse, predictions: DataFrame) -> DataFrame:
    outcomes = warehouse.read(OUTCOMES).select(
        "game_id", "origin.response_id", "home_win"
    )
    initial_outcomes = warehouse.read_input(OUTCOMES).selectExpr(
        "game_id", "home_win AS first_home_win"
    )
    joined = predictions.join(outcomes, "game_id", "left").join(
        initial_outcomes, "game_id", "left"
    )
    probability = F.col(PROBABILITY)
    home_win = F.col("home_win")
    state = F.when(home_win.isNull(), "pending").when(
        home_win != F.col("first_home_win"), "overturned"
    )
    return joined.select(
        "*",
        state.otherwise("settled").alias("state"),
        is_correct(probability, home_win).alias("correct"),
        F.when(home_win.isNotNull(), log_loss(probability, home_win)).alias("log_loss"),
    )


def _aggregate_season_totals(settlements: DataFrame) -> DataFrame:
    """Fully recompute each model's season totals, so replaying a batch is idempotent."""
    return (
        settlements.filter(F.col("home_win").isNotNull())
        .groupBy(*SEASON_TOTALS.key)
        .agg(F.count("*"), F.count_if("correct"), F.sum("log_loss"))
        .toDF(*SEASON_TOTALS.columns)
    )
