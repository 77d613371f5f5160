"""Predefined ingestion queries over the tables in a data directory.

Queries that write use a new directory under `spark.checkpoint.dir` and return the written data.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.defaults import NOW, SEASON
from rinkside.ingest import cache, standings
from rinkside.ingest.entries import (
    ENDPOINTS,
    validate_bodies,
    get_quarantine_table,
    get_rejected_entries,
)
from rinkside.reporting import log_summary
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import (
    API_RESPONSES,
    GAMES,
    OUTCOMES,
    ROSTERS,
    TEAM_CODES,
    TEAM_STATS,
    TEAMS,
)


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert teams from every season's October 15 standings and return the merged table."""
    warehouse = Warehouse(spark, data_dir)
    standings.merge_teams(warehouse, warehouse.read(API_RESPONSES), NOW)
    return warehouse.read(TEAMS).drop("origin")


def load_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all standings documents and return the daily standings, one row per team and day."""
    warehouse = Warehouse(spark, data_dir)
    standings.merge_standings(warehouse, warehouse.read(API_RESPONSES), NOW)
    return standings.pack_standings(warehouse.read(TEAM_STATS))


def standings_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the feed omits each standings field, causing its default to be used."""
    return standings.compute_field_coverage(
        Warehouse(spark, data_dir).read(API_RESPONSES)
    )


def compact_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the standings log to one row per team and day, with a load count for each."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.write(
        standings.COMPACTED_TEAM_STATS,
        standings.compact_loads(warehouse.read(TEAM_STATS)),
    )
    return standings.pack_standings(
        warehouse.read(standings.COMPACTED_TEAM_STATS),
        before=("stat_id",),
        after=("created_at", "loads"),
    )


def response_cache_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request with its cache key and cached response."""
    return cache.index_responses(Warehouse(spark, data_dir).read(API_RESPONSES))


def missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that must still be fetched to fully backfill the season."""
    warehouse = Warehouse(spark, data_dir)
    required_requests = cache.build_season_requests(
        warehouse.read(TEAM_CODES), warehouse.read(GAMES), SEASON
    )
    return cache.find_cache_misses(required_requests, warehouse.read(API_RESPONSES))
