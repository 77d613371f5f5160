"""Migrate outdated snapshots to the current 100-key layout, one season at a time."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.catalogue import SNAPSHOT_KEYS
from rinkside.features.snapshots import build_snapshots, encode
from rinkside.functions.documents import top_level_keys
from rinkside.operators.merge import filter_by_keys
from rinkside.reporting import log_summary
from rinkside.session import create_local_df, materialize, disable_broadcast
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS, GAME_SEASON, GAMES, TEAM_STATS, Table

REBUILT = "rebuilt"

# Add `snapshot_id` to the feature store key so rows sharing a game and cutoff stay distinct.
_STORE = replace(
    FEATURE_SNAPSHOTS, key=(*FEATURE_SNAPSHOTS.key, "snapshot_id"), kept=(), serial=None
)
# One row per outdated snapshot: `rebuilt`, or a skip reason (`unknown_game` or `after_start`).
UPGRADE_LOG = Table(
    "upgrade_log",
    {**{name: _STORE.columns[name] for name in _STORE.key}, "action": "string"},
    key=_STORE.key,
    by_season=True,
)
SEASONS_LEFT = Table("seasons_left_to_upgrade", {"season": "string"}, key=())


def upgrade_store(
    warehouse: Warehouse, now: datetime, seasons: Sequence[str] | None = None
) -> int:
    """Rebuild outdated snapshots in `seasons` at their original cutoffs and return the count.

    Defaults to all seasons, or resumes the pending seasons of an interrupted run. Each season is
    updated atomically, and only partitions containing a rebuilt snapshot are rewritten.
    """
    repartition_by_season(warehouse)
    pending_seasons = _collect_seasons(warehouse.read(SEASONS_LEFT))
    if seasons is None:
        seasons = pending_seasons or [*_collect_seasons(warehouse.read(GAMES)), None]
    deferred_seasons = [season for season in pending_seasons if season not in seasons]

    def save_progress(remaining_seasons: Sequence[str | None]) -> None:
        rows = ((season,) for season in [*remaining_seasons, *deferred_seasons])
        warehouse.write(
            SEASONS_LEFT, create_local_df(warehouse.spark, rows, SEASONS_LEFT.schema)
        )

    rebuilt_count = 0
    for index, season in enumerate(seasons):
        save_progress(seasons[index:])
        rebuilt_count += _upgrade_season(warehouse, season, now)
    save_progress([])
    skipped = warehouse.read(UPGRADE_LOG).filter(F.col("action") != REBUILT)
    log_summary(
        "Outdated snapshots that cannot be rebuilt", skipped, ["action", "snapshot_id"]
    )
    return rebuilt_count


def repartition_by_season(warehouse: Warehouse) -> None:
    """Partition snapshots by game season, moving any whose season has changed or become known."""
    if not warehouse.is_written(_STORE):
        warehouse.write(_STORE, warehouse.read(_STORE))
        return
    stored = warehouse.read_partitions(_STORE)
    columns = [*_STORE.key, GAME_SEASON]
    expected = warehouse.with_partition(_STORE, stored)
    misplaced = materialize(stored.select(columns).subtract(expected.select(columns)))
    if not misplaced.isEmpty():
        warehouse.merge(
            _STORE, materialize(filter_by_keys(stored, misplaced, _STORE.key))
        )


def _collect_seasons(df: DataFrame) -> list[str | None]:
    seasons = df.select("season").distinct().orderBy(F.asc_nulls_last("season"))
    return [season for (season,) in seasons.collect()]


def _upgrade_season(warehouse: Warehouse, season: str | None, now: datetime) -> int:
    missing_keys = F.array_except(
        F.lit(list(SNAPSHOT_KEYS)), top_level_keys(F.col("feature_json"))
    )
    action = (
        F.when(F.col("game_date").isNull(), "unknown_game")
        .when(F.col("as_of_ts_utc") >= F.col("game_date"), "after_start")
        .otherwise(REBUILT)
    )
    outdated = materialize(
        warehouse.read_season(_STORE, season)
        .filter(F.size(missing_keys) > 0)
        .join(
            disable_broadcast(warehouse.read_season(GAMES, season)), "game_id", "left"
        )
        .select(*_STORE.key, "home_team_id", "away_team_id", action.alias("action"))
    )
    previously_skipped = warehouse.read_season(UPGRADE_LOG, season).filter(
        F.col("action") != REBUILT
    )
    warehouse.replace(UPGRADE_LOG, previously_skipped, outdated)

    targets = outdated.filter(F.col("action") == REBUILT).withColumnRenamed(
        "as_of_ts_utc", "cutoff"
    )
    if count := targets.count():
        rebuilt = materialize(
            build_snapshots(targets.drop("action"), warehouse.read(TEAM_STATS))
        )
        warehouse.merge(_STORE, encode(rebuilt, "snapshot_id"), now)
    return count
