"""Streaming loaders that produce the same tables as a batch load, regardless of arrival order."""

from pyspark.sql import DataFrame

from rinkside.ingest.outcomes import merge_or_hold_outcomes
from rinkside.ingest.rosters import merge_rosters
from rinkside.ingest.schedule import merge_schedule
from rinkside.ingest.standings import merge_standings, merge_teams
from rinkside.sources.warehouse import Warehouse
from rinkside.streaming.runner import CATCH_UP, Clock, Pace, for_each_batch
from rinkside.tables import (
    API_RESPONSES,
    GAMES,
    OUTCOMES,
    ROSTERS,
    TEAM_STATS,
    TEAMS,
    Table,
)

_LOADERS = {
    TEAMS.name: merge_teams,
    TEAM_STATS.name: merge_standings,
    GAMES.name: merge_schedule,
    ROSTERS.name: merge_rosters,
    OUTCOMES.name: merge_or_hold_outcomes,
}


def stream_feed(
    warehouse: Warehouse, table: Table, clock: Clock, trigger: Pace = CATCH_UP
) -> None:
    """Merge new API responses into `teams`, `team_stats`, `games`, `rosters` or `outcomes`.

    Games are deferred until their teams exist, and boxscores until their game is completed.
    Deferred records are retried on every micro-batch and every run.
    """
    loader = _LOADERS[table.name]

    def process_batch(responses: DataFrame, _: int) -> None:
        loader(warehouse, responses, clock())

    responses = warehouse.stream(API_RESPONSES, trigger.files_per_batch)
    can_defer = table in (GAMES, OUTCOMES)
    for_each_batch(
        warehouse,
        table.name,
        responses,
        process_batch,
        trigger,
        also_when_idle=can_defer,
    )
