"""Snapshot datasets for model training and inference."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.functions.dates import timestamp_literal
from rinkside.session import run_concurrently, materialize, disable_broadcast
from rinkside.sources.warehouse import TableSource, Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS, GAMES, OUTCOMES, Table

EXAMPLE_KEY = FEATURE_SNAPSHOTS.key
MODELING_VIEW = "modeling_dataset"
UPCOMING_VIEW = "upcoming_games"

_MODELING_COLUMNS = {
    "game_id": "bigint",
    "season": "string",
    "game_date": "timestamp_ntz",
    "as_of_ts_utc": "timestamp_ntz",
    "feature_json": "string",
    "home_win": "boolean",
}
MODELING_TRAIN = Table("modeling_train", _MODELING_COLUMNS, key=EXAMPLE_KEY)
MODELING_VAL = Table("modeling_val", _MODELING_COLUMNS, key=EXAMPLE_KEY)


def filter_regular_season(games_df: DataFrame) -> DataFrame:
    return games_df.filter(F.col("game_type") == "REGULAR")


def starts_before(cutoff: datetime) -> Column:
    return F.col("game_date") < timestamp_literal(cutoff)


def get_labelled_games(tables: TableSource) -> DataFrame:
    """Return regular-season games that have an outcome, with its load time as `labelled_at`."""
    labels_df = tables.read(OUTCOMES).selectExpr(
        "game_id", "home_win", "created_at AS labelled_at"
    )
    games_df = filter_regular_season(tables.read(GAMES)).select(
        "game_id", "season", "game_date"
    )
    return games_df.join(disable_broadcast(labels_df), "game_id")


def get_labelled_snapshots(
    tables: TableSource, snapshots_df: DataFrame | None = None
) -> DataFrame:
    """Return the labelled examples: all snapshots of regular-season games that have an outcome."""
    snapshots_df = (
        tables.read(FEATURE_SNAPSHOTS) if snapshots_df is None else snapshots_df
    )
    return snapshots_df.join(get_labelled_games(tables), "game_id").select(
        *_MODELING_COLUMNS
    )


def publish_modeling_view(warehouse: Warehouse) -> DataFrame:
    """Register the labelled examples as the temp view `modeling_dataset`."""
    get_labelled_snapshots(warehouse).createOrReplaceTempView(MODELING_VIEW)
    return warehouse.spark.table(MODELING_VIEW)


def write_modeling_split(warehouse: Warehouse, train_before: datetime) -> None:
    """Overwrite `modeling_train` and `modeling_val` with the examples split by game start time.

    Games that start before `train_before` go to training, and those at or after it to validation.
    """
    examples_df = materialize(get_labelled_snapshots(warehouse))
    is_training = starts_before(train_before)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.write(MODELING_TRAIN, examples_df.filter(is_training)),
            lambda: warehouse.write(MODELING_VAL, examples_df.filter(~is_training)),
        ],
    )


def get_upcoming_snapshots(tables: TableSource, now: datetime) -> DataFrame:
    """Return all snapshots of regular-season games that start after `now` and have no outcome."""
    future_games_df = filter_regular_season(tables.read(GAMES)).filter(
        F.col("game_date") > timestamp_literal(now)
    )
    return (
        tables.read(FEATURE_SNAPSHOTS)
        .join(future_games_df, "game_id")
        .join(disable_broadcast(tables.read(OUTCOMES)), "game_id", "left_anti")
        .select(
            *EXAMPLE_KEY,
            "season",
            "game_date",
            "home_team_id",
            "away_team_id",
            "home_team_name",
            "away_team_name",
            "feature_json",
        )
    )


def publish_datasets(tables: TableSource, now: datetime) -> DataFrame:
    """Register both datasets as temp views and return their union with a `dataset` column."""
    labelled_df = get_labelled_snapshots(tables)
    upcoming_df = get_upcoming_snapshots(tables, now)
    labelled_df.createOrReplaceTempView(MODELING_VIEW)
    upcoming_df.createOrReplaceTempView(UPCOMING_VIEW)
    combined_df = labelled_df.withColumn("dataset", F.lit("modeling")).unionByName(
        upcoming_df.withColumn("dataset", F.lit("upcoming")), allowMissingColumns=True
    )
    return combined_df.select("dataset", *_MODELING_COLUMNS)


def get_latest_pregame_snapshots(
    snapshots_df: DataFrame, games_df: DataFrame
) -> DataFrame:
    """Return each game's latest pre-game snapshot and its pre-game snapshot count (`candidates`).

    The aggregation uses only the keys; the JSON is joined back for just the selected snapshots.
    """
    latest_ids_df = (
        snapshots_df.join(games_df.select("game_id", "game_date"), "game_id")
        .filter(F.col("as_of_ts_utc") < F.col("game_date"))
        .groupBy("game_id")
        .agg(
            F.max_by("snapshot_id", "as_of_ts_utc").alias("snapshot_id"),
            F.count("*").alias("candidates"),
        )
    )
    return snapshots_df.join(latest_ids_df.drop("game_id"), "snapshot_id").select(
        "game_id", "snapshot_id", "as_of_ts_utc", "feature_json", "candidates"
    )
