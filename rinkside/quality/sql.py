"""DuckDB reference queries that tests compare with the data quality reports."""

from rinkside.features.sql import FLAT_MATRIX, TEAM_RESULTS, latest_loads_sql

DATA_STATUS = """
WITH sample AS (
    SELECT DISTINCT unnest(json_keys(feature_json)) AS key
    FROM (FROM feature_snapshots ORDER BY snapshot_id LIMIT 1)
)
SELECT 'team_stats' AS table_name, count(*) AS row_count, min(stat_date)::TIMESTAMP AS first_at,
       max(stat_date)::TIMESTAMP AS last_at, NULL::INTEGER AS feature_count, NULL AS sample_keys
FROM team_stats
UNION ALL
SELECT 'feature_snapshots', count(*), min(as_of_ts_utc), max(as_of_ts_utc),
       if(count(*) > 0, (SELECT count(*)::INTEGER FROM sample), NULL),
       if(count(*) > 0, (
           SELECT coalesce(array_to_string(list(key ORDER BY length(key), key)[:5], ','), '')
           FROM sample
       ), NULL)
FROM feature_snapshots
"""

CALENDAR_GAPS = """
WITH loaded AS (
    SELECT DISTINCT team_id, stat_date, year(stat_date - INTERVAL 9 MONTH) AS start_year
    FROM team_stats WHERE month(stat_date) NOT IN (7, 8, 9)
),
calendar AS (
    SELECT *, unnest(generate_series(
        make_date(start_year, 10, 1), make_date(start_year + 1, 6, 30), INTERVAL 1 DAY
    ))::DATE AS stat_date
    FROM (SELECT DISTINCT team_id, start_year FROM loaded)
),
gaps AS (
    SELECT team_id, start_year, min(stat_date) AS gap_from, count(*) AS days
    FROM (
        SELECT *, stat_date
                  - row_number() OVER (PARTITION BY team_id ORDER BY stat_date)::INTEGER AS island
        FROM calendar ANTI JOIN loaded USING (team_id, stat_date)
    ) GROUP BY team_id, start_year, island
)
SELECT team_id, concat(start_year, start_year + 1) AS season, season_days::INTEGER AS season_days,
       (season_days - coalesce(sum(days), 0))::INTEGER AS days_loaded, count(days)::INTEGER AS gaps,
       coalesce(max(days), 0)::INTEGER AS longest_gap,
       first(gap_from ORDER BY days DESC, gap_from) AS longest_gap_from
FROM (SELECT team_id, start_year, count(*) AS season_days FROM calendar GROUP BY ALL)
LEFT JOIN gaps USING (team_id, start_year)
GROUP BY team_id, start_year, season_days
"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{key}' AS key_columns, concat_ws('|', {key}) AS key_value, "
    f"count(*) AS row_count FROM {table} GROUP BY {key} HAVING count(*) > 1"
    for table, key in (
        ("teams", "team_id"),
        ("teams", "team_abbrev"),
        ("games", "game_id"),
        ("team_stats", "team_id,stat_date"),
        ("rosters", "team_id,player_id"),
        ("outcomes", "game_id"),
        ("feature_snapshots", "game_id,as_of_ts_utc"),
    )
)

_REQUIRED_COLUMNS = {
    "teams": "team_id team_name team_abbrev conference division",
    "games": "game_id season home_team_id home_team_name away_team_id away_team_name status "
    "game_type game_date",
    "team_stats": "stat_id stat_date team_id team_name team_abbrev conference division points "
    "wins losses goals_for goals_against",
    "rosters": "roster_id team_id player_id first_name last_name position_code",
    "outcomes": "game_id home_score away_score home_id away_id home_win",
    "feature_snapshots": "snapshot_id game_id as_of_ts_utc feature_json",
}
NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({column}) AS null_count FROM {table}"
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

_FOREIGN_KEYS = (
    ("games", "home_team_id", "team"),
    ("games", "away_team_id", "team"),
    ("team_stats", "team_id", "team"),
    ("rosters", "team_id", "team"),
    ("outcomes", "home_id", "team"),
    ("outcomes", "away_id", "team"),
    ("outcomes", "game_id", "game"),
    ("feature_snapshots", "game_id", "game"),
)
FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, "
    f"count(*) AS row_count FROM {table} WHERE {column} NOT IN (SELECT {parent}_id FROM {parent}s) "
    "GROUP BY ALL"
    for table, column, parent in _FOREIGN_KEYS
)

VALUE_RULE_VIOLATIONS = """
SELECT 'games' AS table_name, game_id AS row_id, 'game_type' AS rule FROM games
WHERE game_type NOT IN ('PRESEASON', 'REGULAR', 'POSTSEASON')
UNION ALL SELECT 'games', game_id, 'different_teams' FROM games WHERE home_team_id = away_team_id
UNION ALL SELECT 'games', game_id, 'length' FROM games
WHERE length(venue) > 200 OR length(season) > 20 OR length(status) > 20
   OR length(home_team_name) > 10 OR length(away_team_name) > 10
UNION ALL SELECT 'rosters', roster_id, 'dominant_hand' FROM rosters
WHERE dominant_hand NOT IN ('L', 'R')
UNION ALL SELECT 'rosters', roster_id, 'position_code' FROM rosters
WHERE position_code NOT IN ('C', 'LW', 'RW', 'D', 'G')
UNION ALL SELECT 'rosters', roster_id, 'length' FROM rosters
WHERE length(first_name) > 100 OR length(last_name) > 100
UNION ALL SELECT 'teams', team_id, 'length' FROM teams
WHERE length(team_name) > 100 OR length(team_abbrev) > 10 OR length(conference) > 50
   OR length(division) > 50
"""

_ROW_KEYS = {"team_stats": "team_id, stat_date", "rosters": "team_id, player_id"}
_UNIQUE_KEYS = {"teams": "team_abbrev", "feature_snapshots": "game_id, as_of_ts_utc"}


def _build_validation_cte(table: str) -> str:
    row_id, *_ = required_cols = _REQUIRED_COLUMNS[table].split()
    reasons = [
        f"if({column} IS NULL, 'null:{column}', NULL)" for column in required_cols
    ]
    if table in _UNIQUE_KEYS:
        min_row_id = f"min({row_id}) OVER (PARTITION BY {_UNIQUE_KEYS[table]})"
        reasons.append(f"if({row_id} > {min_row_id}, 'duplicate', NULL)")
    for column, parent in (fk[1:] for fk in _FOREIGN_KEYS if fk[0] == table):
        parent_ids = f"SELECT row_id FROM checked_{parent}s"
        reasons.append(f"if({column} NOT IN ({parent_ids}), 'missing:{column}', NULL)")
        reasons.append(
            f"if({column} IN ({parent_ids} WHERE reasons != []), 'withheld:{column}', NULL)"
        )
    return f"""
    checked_{table} AS MATERIALIZED (
        SELECT * EXCLUDE (found), list_sort(list_distinct(found)) AS reasons FROM (
            SELECT '{table}' AS table_name, {row_id} AS row_id,
                   concat_ws('|', {_ROW_KEYS.get(table, row_id)}) AS key_value,
                   [{", ".join(reasons)}] || coalesce(rules, []) AS found
            FROM {table}
            LEFT JOIN (FROM broken WHERE table_name = '{table}') b ON b.row_id = {row_id}
        )
    )"""


QUARANTINED_ROWS = f"""
WITH broken AS MATERIALIZED (
    SELECT table_name, row_id, list('value:' || rule) AS rules
    FROM ({VALUE_RULE_VIOLATIONS}) GROUP BY ALL
), {", ".join(map(_build_validation_cte, _REQUIRED_COLUMNS))}
SELECT table_name, key_value, reasons,
       count(*) FILTER (reasons = []) OVER (PARTITION BY table_name) AS published_rows
FROM ({" UNION ALL ".join(f"FROM checked_{table}" for table in _REQUIRED_COLUMNS)})
QUALIFY reasons != []
"""

LABEL_PROBLEMS = """
SELECT game_id,
       CASE WHEN g.game_id IS NULL THEN 'no_game'
            WHEN o.game_id IS NULL THEN if(status IN ('OFF', 'FINAL'), 'no_outcome', NULL)
            WHEN status NOT IN ('OFF', 'FINAL') THEN 'not_completed'
            WHEN (home_id, away_id) != (home_team_id, away_team_id) THEN 'teams_differ'
       END AS problem,
       season, status, home_win
FROM games g FULL JOIN outcomes o USING (game_id) WHERE problem IS NOT NULL
"""

STANDINGS_MISMATCHES = f"""
SELECT s.team_id, stat_date, games_played, wins, goals_for, count(scored) AS counted_games,
       count(*) FILTER (scored > conceded) AS counted_wins,
       coalesce(sum(scored), 0)::BIGINT AS counted_goals
FROM ({latest_loads_sql()}) s
LEFT JOIN ({TEAM_RESULTS}) r ON s.team_id = r.team_id
 AND game_date::DATE BETWEEN make_date(year(stat_date - INTERVAL 6 MONTH), 7, 1) AND stat_date
GROUP BY ALL
HAVING (games_played = counted_games AND wins = counted_wins AND goals_for = counted_goals)
       IS NOT TRUE
"""

SNAPSHOT_AUDIT = f"""
WITH known AS (
    SELECT snapshot_id, as_of_ts_utc >= game_date AS after_start,
           (m.home_games_played != coalesce(h.games_played, 0))::INTEGER
           + (m.away_games_played != coalesce(a.games_played, 0))::INTEGER
           + (m.home_points != coalesce(h.points, 0))::INTEGER
           + (m.away_points != coalesce(a.points, 0))::INTEGER AS differing
    FROM ({FLAT_MATRIX}) m JOIN games g USING (game_id)
    ASOF LEFT JOIN ({latest_loads_sql()}) h ON g.home_team_id = h.team_id AND as_of_ts_utc > h.since
    ASOF LEFT JOIN ({latest_loads_sql()}) a ON g.away_team_id = a.team_id AND as_of_ts_utc > a.since
)
SELECT snapshot_id, game_id, differing,
       CASE WHEN differing IS NULL THEN 'unknown_game' WHEN after_start THEN 'after_start'
            WHEN differing > 0 THEN 'stale' ELSE 'current' END AS verdict
FROM feature_snapshots LEFT JOIN known USING (snapshot_id)
"""
