"""Preconfigured streaming queries over the tables in a data directory.

Each query processes all available files, writes to a new folder under
`spark.checkpoint.dir`, and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkside.defaults import NOW
from rinkside.features.catalogue import prefix_with_sides
from rinkside.features.datasets import EXAMPLE_KEY
from rinkside.ingest.standings import pack_standings
from rinkside.sources.warehouse import Warehouse
from rinkside.streaming import chain, scores, settle, standings
from rinkside.streaming.feeds import stream_feed
from rinkside.tables import GAMES, OUTCOMES, TEAM_STATS, Table


def _run_feed_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    stream_feed(warehouse, table, lambda: NOW)
    return warehouse.read(table).drop("origin")


def stream_standings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed standings documents and return the daily standings."""
    return pack_standings(_run_feed_stream(spark, data_dir, TEAM_STATS))


def stream_schedule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed schedule documents and return the games."""
    return _run_feed_stream(spark, data_dir, GAMES)


def stream_outcomes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed boxscores, including corrections, and return the outcomes."""
    return _run_feed_stream(spark, data_dir, OUTCOMES)


def stream_current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily standings loads and return each team's current standing."""
    warehouse = Warehouse(spark, data_dir)
    standings.follow_current_standings(warehouse)
    return warehouse.read(standings.CURRENT_STANDINGS).drop("created_at", "origin")


def stream_score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed snapshots with the latest saved logistic model and return the forecasts."""
    return scores.score_arriving_snapshots(Warehouse(spark, data_dir))


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logged predictions and return the metrics for each model and game day."""
    warehouse = Warehouse(spark, data_dir)
    scores.stream_scoreboard(warehouse)
    return warehouse.read(scores.SCOREBOARD)


def stream_feed_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses and return each game's key metrics, label and win probability."""
    warehouse = Warehouse(spark, data_dir)
    chain.follow_feed_to_predictions(warehouse, lambda: NOW)
    return chain.game_board(warehouse)


def stream_settle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream predictions and boxscores; return the latest prediction and result per model and game."""
    warehouse = Warehouse(spark, data_dir)
    settle.follow_settlements(warehouse, lambda: NOW)
    return warehouse.read(settle.SETTLEMENTS).drop("predicted_at", "season")
