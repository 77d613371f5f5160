"""DuckDB reference queries that tests compare with the end-to-end pipeline results."""

from rinkside.defaults import SEASON
from rinkside.features.sql import (
    DEFAULT_TARGETS,
    REST_DIFF,
    snapshot_json_sql,
    matchups_sql,
    per_side_sql,
)
from rinkside.ingest.sql import (
    MERGED_GAMES,
    MERGED_OUTCOMES,
    MERGED_ROSTERS,
    MERGED_TEAMS,
    merged_games_sql,
    merged_outcomes_sql,
    merged_team_stats_sql,
    merged_teams_sql,
)
from rinkside.quality.sql import QUARANTINED_ROWS

_IN_SEASON = f"season = '{SEASON.name}'"
_SEASON_REQUESTS = f"request_date BETWEEN '{SEASON.first_day}' AND '{SEASON.last_day}'"

RESUMED_SEASON = f"""
SELECT game_id, status, game_date, t.team_name AS home_team, cutoff AS as_of_ts_utc,
       {per_side_sql(points="$.points", roll_pts="$.roll_pts")}, {REST_DIFF}, home_win
FROM {matchups_sql(f"{DEFAULT_TARGETS} WHERE {_IN_SEASON}")}
JOIN games USING (game_id)
LEFT JOIN teams t ON t.team_id = home_team_id
LEFT JOIN ({merged_outcomes_sql(_IN_SEASON)}) USING (game_id)
"""

_SINGLE_LOAD_TEMPLATE = "SELECT *, 0 AS stat_id, 0 AS created_at FROM ({})"
# Expected contents of each table after a backfill, in load order.
BACKFILLED_TABLES = {
    "teams": merged_teams_sql(f"request_date = '{SEASON.team_list_day}'"),
    "games": merged_games_sql(_SEASON_REQUESTS),
    "team_stats": _SINGLE_LOAD_TEMPLATE.format(merged_team_stats_sql(_SEASON_REQUESTS)),
    "feature_snapshots": f"""
        SELECT snapshot_id, game_id, as_of_ts_utc,
               coalesce(built.feature_json, held.feature_json) AS feature_json
        FROM ({snapshot_json_sql(f"{DEFAULT_TARGETS} WHERE {_IN_SEASON}")}) built
        FULL JOIN main.feature_snapshots held USING (game_id, as_of_ts_utc)
    """,
    "outcomes": merged_outcomes_sql(_IN_SEASON),
}

BACKFILLED_SEASON = f"""
WITH teams AS MATERIALIZED ({BACKFILLED_TABLES["teams"]}),
games AS MATERIALIZED ({BACKFILLED_TABLES["games"]}),
team_stats AS MATERIALIZED ({BACKFILLED_TABLES["team_stats"]})
{RESUMED_SEASON}
"""

# CTEs that shadow the stored tables with their merged versions.
LOADED_TABLES_CTE = f"""
WITH teams AS MATERIALIZED ({MERGED_TEAMS}),
games AS MATERIALIZED ({MERGED_GAMES}),
team_stats AS MATERIALIZED ({_SINGLE_LOAD_TEMPLATE.format(merged_team_stats_sql("request_date IS NOT NULL"))}),
outcomes AS MATERIALIZED ({MERGED_OUTCOMES})
"""

QUARANTINED_AFTER_LOAD = f"""
{LOADED_TABLES_CTE},
rosters AS MATERIALIZED (SELECT *, row_number() OVER () AS roster_id FROM ({MERGED_ROSTERS}))
FROM ({QUARANTINED_ROWS})
"""

BACKFILL_PREVIEW = f"""
SELECT step, item_no::INTEGER AS item_no, item, total, greatest(total - shown, 0) AS remaining
FROM (
    SELECT 'standings' AS step,
           row_number() OVER (PARTITION BY isodow(day) <= 5 ORDER BY day) AS item_no,
           day::DATE::VARCHAR AS item, count(*) OVER () AS total, 5 AS shown
    FROM generate_series(DATE '{SEASON.first_day}', DATE '{SEASON.last_day}', INTERVAL 1 DAY) d(day)
    QUALIFY isodow(day) <= 5
    UNION ALL
    SELECT 'snapshots', row_number() OVER (ORDER BY game_date, game_id) AS item_no,
           game_id::VARCHAR, count(*) OVER (), 10
    FROM games WHERE {_IN_SEASON} QUALIFY item_no <= 10
    UNION ALL
    SELECT 'labels', row_number() OVER (ORDER BY game_date, game_id) AS item_no,
           game_id::VARCHAR, count(*) OVER (), 5
    FROM games WHERE {_IN_SEASON} AND status IN ('OFF', 'FINAL') QUALIFY item_no <= 5
)
"""
