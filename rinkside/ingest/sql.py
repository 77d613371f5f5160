"""DuckDB SQL reference implementations of the ingestion queries, for comparison in tests."""

from rinkside.defaults import NOW, SEASON
from rinkside.measures import FEED_FIELDS, MEASURES, RANKS, RATES, SPLIT_TOTALS, TOTALS

_NOW = f"TIMESTAMP '{NOW}'"


def _text(path: str, json_col: str = "entry") -> str:
    return f"CASE WHEN json_type({json_col}, '$.{path}') = 'VARCHAR' THEN {json_col} ->> '$.{path}' END"


def _json_integer_sql(path: str, sql_type: str = "INTEGER") -> str:
    return (
        f"CASE WHEN json_type(entry, '$.{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(entry ->> '$.{path}' AS {sql_type}) END"
    )


def _measure_sql(name: str) -> str:
    field = FEED_FIELDS[name]
    value, default = _json_integer_sql(field), "0"
    if name == "goal_diff":
        default = f"{_measure_sql('goals_for')} - {_measure_sql('goals_against')}"
    elif name == "streak_code":
        value, default = _text(field), "''"
    elif name in RATES:
        value = (
            f"CASE WHEN json_type(entry, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(entry ->> '$.{field}' AS DECIMAL(10, 6)) END"
        )
    return (
        f"(CASE WHEN json_exists(entry, '$.{field}') THEN {value} ELSE {default} END)"
    )


_DOCUMENTS = """
SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END::JSON AS parsed FROM api_responses
)
"""


def _entries_sql(endpoint: str, *array_paths: str) -> str:
    items = " || ".join(
        f"json_extract(document, '$.{path}[*]')" for path in array_paths
    )
    return f"""
    SELECT * EXCLUDE (items), unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT *, {items} AS items FROM ({_DOCUMENTS}) WHERE endpoint = '{endpoint}')
    """


_ARRIVAL_ORDER = "request_date, fetched_at, response_id, entry_no"
_NEWEST_FIRST = "fetched_at DESC, response_id DESC, entry_no DESC"
_LATEST_DAY_FIRST = f"request_date DESC, {_NEWEST_FIRST}"
_TEAM_COLUMNS = "team_name, team_abbrev, conference, division"

_STANDINGS_ENTRIES = f"""
SELECT *, team_name || team_abbrev || conference || division IS NOT NULL AS is_named,
       CASE WHEN NOT is_named OR points + wins + losses + goals_for + goals_against IS NULL
            THEN 'missing_field' WHEN team_id IS NULL THEN 'unknown_team' END AS reason
FROM (
    SELECT {_ARRIVAL_ORDER}, {_text("teamName.default")} AS team_name,
           {_text("teamAbbrev.default")} AS team_abbrev, {_text("conferenceName")} AS conference,
           {_text("divisionName")} AS division,
           {", ".join(f"{_measure_sql(name)}::{sql_type} AS {name}" for name, sql_type in MEASURES.items())}
    FROM ({_entries_sql("standings", "standings")})
) LEFT JOIN team_codes USING (team_abbrev)
"""


def _schedule_entries_sql(day_selector: str) -> str:
    return rf"""
    SELECT *,
           CASE WHEN game_id IS NULL OR type_code + home_team_id + away_team_id IS NULL
                     OR season || status || home_team_name || away_team_name || start IS NULL
                THEN 'missing_field'
                WHEN home_team_id NOT IN (SELECT team_id FROM teams)
                     OR away_team_id NOT IN (SELECT team_id FROM teams) THEN 'unknown_team'
                WHEN game_date IS NULL OR home_team_id = away_team_id THEN 'bad_value' END AS reason
    FROM (
        SELECT {_ARRIVAL_ORDER}, {_json_integer_sql("id", "BIGINT")} AS game_id,
               {_json_integer_sql("season")}::VARCHAR AS season,
               {_json_integer_sql("homeTeam.id", "BIGINT")} AS home_team_id,
               {_json_integer_sql("awayTeam.id", "BIGINT")} AS away_team_id,
               {_text("homeTeam.abbrev")} AS home_team_name,
               {_text("awayTeam.abbrev")} AS away_team_name,
               {_text("gameState")} AS status, {_json_integer_sql("gameType")} AS type_code,
               CASE type_code WHEN 1 THEN 'PRESEASON' WHEN 2 THEN 'REGULAR' ELSE 'POSTSEASON' END
                   AS game_type,
               if(json_exists(entry, '$.venue.default'), {_text("venue.default")}, '') AS venue,
               {_text("startTimeUTC")} AS start,
               CASE WHEN regexp_matches(start, 'T.*(Z|[+-]\d\d:\d\d)$')
                    THEN make_timestamp(epoch_us(TRY_CAST(start AS TIMESTAMPTZ))) END AS game_date
        FROM ({_entries_sql("schedule", f"gameWeek[{day_selector}].games")})
    )
    WHERE coalesce(home_team_id % 100, 0) < 60 AND coalesce(away_team_id % 100, 0) <= 60
    """


_SCHEDULE_ENTRIES = _schedule_entries_sql("0")

_BOXSCORE_ENTRIES = f"""
SELECT b.*, h.team_id AS home_id, a.team_id AS away_id, home_score > away_score AS home_win,
       CASE WHEN home_score + away_score IS NULL OR home_code || away_code IS NULL
            THEN 'missing_field' WHEN home_id + away_id IS NULL THEN 'unknown_team' END AS reason
FROM (
    SELECT {_ARRIVAL_ORDER}, game_id,
           {_json_integer_sql("homeTeam.score")} AS home_score, {_text("homeTeam.abbrev")} AS home_code,
           {_json_integer_sql("awayTeam.score")} AS away_score, {_text("awayTeam.abbrev")} AS away_code
    FROM (SELECT *, document AS entry, 1 AS entry_no FROM ({_DOCUMENTS}))
    WHERE endpoint = 'boxscore' AND {_text("gameState")} = 'OFF'
) b
LEFT JOIN team_codes h ON h.team_abbrev = home_code
LEFT JOIN team_codes a ON a.team_abbrev = away_code
"""

_ROSTER_ENTRIES = f"""
SELECT *,
       CASE WHEN player_id IS NULL
                 OR team_abbrev || first_name || last_name || position_code IS NULL
            THEN 'missing_field' WHEN team_id IS NULL THEN 'unknown_team'
            WHEN position_code NOT IN ('C', 'LW', 'RW', 'D', 'G') OR dominant_hand NOT IN ('L', 'R')
            THEN 'bad_value' END AS reason
FROM (
    SELECT {_ARRIVAL_ORDER}, team_abbrev, {_json_integer_sql("id", "BIGINT")} AS player_id,
           {_text("firstName.default")} AS first_name, {_text("lastName.default")} AS last_name,
           {_json_integer_sql("sweaterNumber")} AS jersey, {_json_integer_sql("heightInCentimeters")} AS height,
           {_json_integer_sql("weightInKilograms")} AS weight, {_text("shootsCatches")} AS dominant_hand,
           {_text("positionCode")} AS position_code
    FROM ({_entries_sql("roster", "forwards", "defensemen", "goalies")})
) LEFT JOIN team_codes USING (team_abbrev)
"""


def _upsert_sql(
    table: str, key: str, columns: str, accepted_sql: str, order_by: str
) -> str:
    return f"""
    WITH accepted AS (
        {accepted_sql} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    )
    SELECT a.*, if(s.{key} IS NULL, {_NOW}, s.created_at) AS created_at,
           if(s.{key} IS NULL, {_NOW}, s.updated_at) AS updated_at
    FROM (SELECT {key}, {columns} FROM accepted) a LEFT JOIN {table} s ON a.{key} = s.{key}
    UNION ALL
    SELECT * FROM {table} ANTI JOIN accepted USING ({key})
    """


def merged_teams_sql(request_filter: str) -> str:
    accepted_sql = f"FROM ({_STANDINGS_ENTRIES}) WHERE is_named AND team_id IS NOT NULL AND {request_filter}"
    return _upsert_sql(
        "main.teams", "team_id", _TEAM_COLUMNS, accepted_sql, _LATEST_DAY_FIRST
    )


def merged_games_sql(request_filter: str) -> str:
    columns = (
        "season, home_team_id, home_team_name, away_team_id, away_team_name, status, game_type, "
        "venue, game_date"
    )
    accepted_sql = (
        f"FROM ({_SCHEDULE_ENTRIES}) WHERE reason IS NULL AND {request_filter}"
    )
    return _upsert_sql(
        "main.games", "game_id", columns, accepted_sql, _LATEST_DAY_FIRST
    )


def _accepted_boxscores_sql(game_filter: str) -> str:
    return f"""
    FROM ({_BOXSCORE_ENTRIES}) WHERE reason IS NULL
    AND game_id IN (SELECT game_id FROM games WHERE status IN ('OFF', 'FINAL') AND {game_filter})
    """


def merged_outcomes_sql(game_filter: str) -> str:
    columns = "home_score, away_score, home_id, away_id, home_win"
    return _upsert_sql(
        "main.outcomes",
        "game_id",
        columns,
        _accepted_boxscores_sql(game_filter),
        _NEWEST_FIRST,
    )


LATEST_BOXSCORES = f"""
SELECT game_id, first(response_id ORDER BY {_NEWEST_FIRST}) AS response_id
{_accepted_boxscores_sql("true")} GROUP BY game_id
"""

_LATEST_LOADS = """
FROM main.team_stats
QUALIFY row_number() OVER (
    PARTITION BY team_id, stat_date ORDER BY created_at DESC, stat_id DESC
) = 1
"""


def merged_team_stats_sql(request_filter: str) -> str:
    columns = f"team_id, stat_date, {_TEAM_COLUMNS}, {', '.join(MEASURES)}"
    return f"""
    WITH accepted AS (
        SELECT *, request_date AS stat_date FROM ({_STANDINGS_ENTRIES})
        WHERE reason IS NULL AND {request_filter}
        QUALIFY row_number() OVER (PARTITION BY team_id, request_date ORDER BY {_NEWEST_FIRST}) = 1
    )
    SELECT {columns} FROM accepted
    UNION ALL
    SELECT {columns} FROM ({_LATEST_LOADS}) ANTI JOIN accepted USING (team_id, stat_date)
    """


_PACKED_COLUMNS = ", ".join(
    [
        f"team_id, stat_date, {_TEAM_COLUMNS}",
        *TOTALS,
        *(
            f"[{', '.join(columns)}] AS {split}_totals"
            for split, columns in SPLIT_TOTALS.items()
        ),
        "shootout_wins, shootout_losses",
        *(
            f"[{', '.join(columns)}] AS {scope}_ranks"
            for scope, columns in RANKS.items()
        ),
        "wildcard_sequence, waivers_sequence",
        *RATES,
        "streak_code, streak_count",
    ]
)

MERGED_TEAMS = merged_teams_sql("strftime(request_date, '%m-%d') = '10-15'")
MERGED_GAMES = merged_games_sql("request_date IS NOT NULL")
MERGED_OUTCOMES = merged_outcomes_sql("true")
MERGED_STANDINGS = f"SELECT {_PACKED_COLUMNS} FROM ({merged_team_stats_sql('request_date IS NOT NULL')})"

_PLAYER_COLUMNS = """
team_id, player_id, first_name, last_name, jersey, height, weight, dominant_hand, position_code
"""
MERGED_ROSTERS = f"""
SELECT {_PLAYER_COLUMNS} FROM rosters
QUALIFY row_number() OVER (PARTITION BY team_id, player_id ORDER BY roster_id) = 1
UNION ALL
SELECT {_PLAYER_COLUMNS} FROM ({_ROSTER_ENTRIES}) ANTI JOIN rosters USING (team_id, player_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY team_id, player_id ORDER BY fetched_at, response_id, entry_no
) = 1
"""

_ACCEPTED = "reason IS NULL AND request_date IS NOT NULL"
ANNOUNCED_ONLY_GAMES = f"""
SELECT game_id, season, home_team_id, away_team_id, status, game_type, game_date
FROM ({_schedule_entries_sql("*")})
ANTI JOIN games USING (game_id)
ANTI JOIN (FROM ({_SCHEDULE_ENTRIES}) WHERE {_ACCEPTED}) USING (game_id)
WHERE {_ACCEPTED}
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY {_LATEST_DAY_FIRST}) = 1
"""

REJECTED_ENTRIES = " UNION ALL ".join(
    [
        "SELECT response_id, 0 AS entry_no, endpoint, 'bad_body' AS reason "
        f"FROM ({_DOCUMENTS}) WHERE document IS NULL",
        *(
            f"SELECT response_id, entry_no::INTEGER, '{endpoint}', reason FROM ({entries}) "
            "WHERE reason IS NOT NULL"
            for endpoint, entries in (
                ("standings", _STANDINGS_ENTRIES),
                ("schedule", _SCHEDULE_ENTRIES),
                ("boxscore", _BOXSCORE_ENTRIES),
                ("roster", _ROSTER_ENTRIES),
            )
        ),
    ]
)

FIELD_COVERAGE = f"""
SELECT field, count(entry) FILTER (json_type(entry, '$.' || field) IS NULL) AS absent,
       count(entry) FILTER (json_type(entry, '$.' || field) = 'NULL') AS explicit_null,
       count(entry) FILTER (json_type(entry, '$.' || field) != 'NULL') AS present
FROM (SELECT unnest({list(FEED_FIELDS.values())}) AS field)
LEFT JOIN (SELECT entry FROM ({_entries_sql("standings", "standings")})) ON json_type(entry) = 'OBJECT'
GROUP BY field
"""

COMPACTED_STANDINGS = f"""
SELECT original.stat_id, {_PACKED_COLUMNS}, original.created_at, loads
FROM ({_LATEST_LOADS})
JOIN (
    SELECT team_id, stat_date, first(stat_id ORDER BY created_at, stat_id) AS stat_id,
           min(created_at) AS created_at, count(*) AS loads
    FROM team_stats GROUP BY ALL
) original USING (team_id, stat_date)
"""

_CACHE_KEY = "left(sha256(request_path || '?' || coalesce(request_params, '{}')), 24) AS cache_key"
CACHE_INDEX = f"""
SELECT {_CACHE_KEY}, request_path, count(DISTINCT response_id) AS fetches,
       first(response_id ORDER BY fetched_at, response_id) FILTER (document IS NOT NULL)
           AS cached_response_id,
       min(fetched_at) FILTER (document IS NOT NULL) AS cached_at
FROM ({_DOCUMENTS}) GROUP BY ALL
"""

MISSING_REQUESTS = f"""
SELECT {_CACHE_KEY}, * FROM (
    SELECT endpoint, '/v1/' || endpoint || '/' || day::DATE AS request_path,
           '{{"league": ' || league_id || '}}' AS request_params
    FROM (SELECT DISTINCT league_id FROM team_codes WHERE league_id IS NOT NULL),
         generate_series(DATE '{SEASON.first_day}', DATE '{SEASON.last_day}', INTERVAL 1 DAY)
             d(day),
         (VALUES ('standings'), ('schedule')) e(endpoint)
    UNION ALL
    SELECT 'boxscore', '/v1/gamecenter/' || game_id || '/boxscore', '{{}}'
    FROM games WHERE season = '{SEASON.name}' AND status IN ('OFF', 'FINAL')
) needed
WHERE NOT EXISTS (
    FROM ({_DOCUMENTS}) r
    WHERE document IS NOT NULL AND r.request_path = needed.request_path
      AND coalesce(r.request_params, '{{}}') = needed.request_params
)
"""
