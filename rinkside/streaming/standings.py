"""Tables maintained incrementally from new, late-arriving and corrected standings records.

Records come from input files and from the change log written by the standings loader's merges.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.features.catalogue import PASSTHROUGH_COLUMNS
from rinkside.features.form import fetch_rows, locate_rows
from rinkside.features.lookups import LOAD_ORDER, prune_standings
from rinkside.features.matrix import streak_value
from rinkside.features.sides import (
    with_default_cutoff,
    unpivot_sides,
    filter_games_by_either_side,
)
from rinkside.features.snapshots import as_documents, assemble
from rinkside.functions.dates import midnight
from rinkside.operators.merge import last_per_key
from rinkside.session import create_local_df, materialize
from rinkside.sources.warehouse import Warehouse
from rinkside.streaming.runner import CATCH_UP, Clock, Pace, for_each_batch
from rinkside.streaming.state import stream_max_per_key
from rinkside.tables import (
    BY_TEAM,
    FEATURE_SNAPSHOTS,
    GAMES,
    TEAM_STATS,
    Table,
    partition_by_month,
)

# Corrections keep the row's original ID and timestamp, so within a day sort by origin first.
_RECENCY_ORDER = ("stat_date", "origin", *LOAD_ORDER)
_STANDINGS_COLUMNS = (
    "games_played",
    "points",
    "league_sequence",
    "streak_code",
    "streak_count",
)
CURRENT_STANDINGS = Table(
    "current_standings",
    {
        **{
            name: TEAM_STATS.columns[name]
            for name in ("team_id", "stat_id", "stat_date", *_STANDINGS_COLUMNS)
        },
        "streak": "double",
        **{name: TEAM_STATS.columns[name] for name in ("created_at", "origin")},
    },
    key=("team_id",),
    version=_RECENCY_ORDER,
    divided_by=BY_TEAM,
)
LIVE_SNAPSHOTS = replace(FEATURE_SNAPSHOTS, name="live_snapshots")

_SIDE_KEY = ["game_id", "cutoff", "side", "team_id"]
_LOOKUP_NAMES = ("recent", "old")


def follow_current_standings(warehouse: Warehouse, trigger: Pace = CATCH_UP) -> None:
    """Maintain one row per team: the latest record for its most recent date.

    A stateful aggregation filters the stream so that only teams whose row changed are merged.
    """

    def process_batch(changed: DataFrame, _: int) -> None:
        warehouse.merge(CURRENT_STANDINGS, materialize(changed))

    streak = streak_value(F.col("streak_code"), F.col("streak_count"))
    standings = warehouse.stream(TEAM_STATS, trigger.files_per_batch).withColumn(
        "streak", streak
    )
    source = stream_max_per_key(
        standings.select(*CURRENT_STANDINGS.columns), ["team_id"], _RECENCY_ORDER
    )
    for_each_batch(warehouse, CURRENT_STANDINGS.name, source, process_batch, trigger)


def follow_snapshots(
    warehouse: Warehouse, clock: Clock, trigger: Pace = CATCH_UP
) -> None:
    """Incrementally update `live_snapshots` so each game's snapshot matches a full rebuild.

    `snapshot_inputs` stores the two standings rows used for each side. Each micro-batch is compared
    with those rows instead of the full history, and only for games after its earliest date.
    Snapshots are rebuilt for the games that receive a newer row.
    """
    empty_standings = create_local_df(warehouse.spark, [], TEAM_STATS.schema)
    columns = dict(
        _look_up_standings(_read_game_sides(warehouse), empty_standings).dtypes
    )
    inputs_table = Table(
        "snapshot_inputs",
        columns,
        tuple(_SIDE_KEY[:3]),
        divided_by=partition_by_month("cutoff"),
    )

    def process_batch(standings: DataFrame, _: int) -> None:
        if warehouse.is_written(inputs_table):
            changed = materialize(
                _changed_inputs(warehouse, warehouse.read(inputs_table), standings)
            )
        else:
            changed = materialize(
                _look_up_standings(_read_game_sides(warehouse), standings)
            )
        # Merge snapshots first, so a replay after a failure between merges finds the same games.
        warehouse.merge(LIVE_SNAPSHOTS, as_documents(assemble(changed)), clock())
        warehouse.merge(inputs_table, changed)

    source = warehouse.stream(TEAM_STATS, trigger.files_per_batch)
    for_each_batch(
        warehouse,
        LIVE_SNAPSHOTS.name,
        source,
        process_batch,
        trigger,
        also_when_idle=True,
    )


def _read_game_sides(warehouse: Warehouse) -> DataFrame:
    return unpivot_sides(with_default_cutoff(warehouse.read(GAMES)))


def _look_up_standings(sides: DataFrame, standings: DataFrame) -> DataFrame:
    team_stats = last_per_key(standings, TEAM_STATS.key, _RECENCY_ORDER)
    row_refs = locate_rows(sides, team_stats)
    # The rows are already partitioned by team and date, so joining by date avoids another shuffle.
    return fetch_rows(
        row_refs,
        team_stats,
        PASSTHROUGH_COLUMNS.values(),
        both=["origin"],
        by="stat_date",
    )


def _changed_inputs(
    warehouse: Warehouse, existing: DataFrame, standings: DataFrame
) -> DataFrame:
    """Return snapshot inputs for newly scheduled games and games with newer rows in `standings`."""
    in_range = F.col("cutoff") > standings.select(midnight(F.min("stat_date"))).scalar()
    candidates = _look_up_standings(
        existing.filter(in_range).select(_SIDE_KEY), standings
    ).select(
        *_SIDE_KEY,
        *(F.col(lookup).alias(f"offered_{lookup}") for lookup in _LOOKUP_NAMES),
    )

    def is_superseded(lookup: str) -> Column:
        def sort_key(name: str) -> Column:
            return F.struct(
                *(F.col(name)[field].alias(field) for field in _RECENCY_ORDER)
            )

        return sort_key(f"offered_{lookup}") > sort_key(lookup)

    joined = existing.filter(in_range).join(candidates, _SIDE_KEY)
    latest_cols = {
        lookup: F.when(is_superseded(lookup), F.col(f"offered_{lookup}")).otherwise(
            F.col(lookup)
        )
        for lookup in _LOOKUP_NAMES
    }
    stale = filter_games_by_either_side(
        joined, is_superseded("recent") | is_superseded("old")
    )
    changed = stale.withColumns(latest_cols).select(existing.columns)

    sides = _read_game_sides(warehouse)
    join_keys = ["game_id", "cutoff"]
    new_games = materialize(
        sides.join(existing, _SIDE_KEY, "left_anti").select(join_keys)
    )
    if new_games.isEmpty():
        return changed
    new_sides = sides.join(new_games, join_keys, "left_semi")
    new_inputs = _look_up_standings(
        new_sides, prune_standings(warehouse.history(TEAM_STATS), new_sides)
    )
    return changed.join(new_games, join_keys, "left_anti").unionByName(new_inputs)
