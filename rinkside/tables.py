"""Table definitions: schemas, primary keys, partitioning and upsert rules."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from rinkside.measures import MEASURES

GAME_TYPES = ("PRESEASON", "REGULAR", "POSTSEASON")
COMPLETED_STATUSES = ("OFF", "FINAL")
POSITIONS = ("C", "LW", "RW", "D", "G")
HANDS = ("L", "R")

# Partition column for tables partitioned by season.
GAME_SEASON = "game_season"
TEAM_BUCKETS = 16
# Audit and lineage columns, which record when and from where a row was loaded.
STAMPS = ("created_at", "updated_at", "origin")


class Division(NamedTuple):
    """A partition column and the SQL expression that derives it from the primary key."""

    name: str
    sql: str


def partition_by_month(column: str) -> Division:
    return Division("month", f"left(CAST({column} AS string), 7)")


BY_TEAM = Division(
    "team_bucket", f"CAST(pmod(xxhash64(team_id), {TEAM_BUCKETS}) AS string)"
)


@dataclass(frozen=True)
class Table:
    """A table's declared schema and merge rules. All timestamps are timezone-naive UTC.

    key: primary key columns, which are never null.
    version: version columns. If set on a stored row, only a higher version replaces that row.
    kept: columns preserved on update. Also used to order stored rows with duplicate keys.
    serial: surrogate key column, assigned on insert.
    insert_only: keep the first row for each key and never update it.
    by_season: partition by the season of the row's game at write time.
    divided_by: partition spec, nested under the season partition if both apply.
    followed: also append rows changed by a merge to a change feed directory for streaming reads.
    must_exist: raise an error if the table is missing instead of treating it as empty.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    kept: tuple[str, ...] = ()
    serial: str | None = None
    insert_only: bool = False
    by_season: bool = False
    divided_by: Division | None = None
    followed: bool = False
    must_exist: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def values(self) -> list[str]:
        """All columns except the audit, lineage and surrogate key columns."""
        return [name for name in self.columns if name not in (*STAMPS, self.serial)]

    @property
    def partition_columns(self) -> list[str]:
        return [GAME_SEASON] * self.by_season + (
            [self.divided_by.name] if self.divided_by else []
        )


_AUDIT = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}
_TEAM_NAMES = dict.fromkeys(
    ("team_name", "team_abbrev", "conference", "division"), "string"
)
# The row's source feed entry, or null for rows that predate the loaders. Storing it prevents
# a late-arriving older fetch from overwriting a newer one.
_ORIGIN = {
    "origin": "struct<request_date:date,fetched_at:timestamp_ntz,response_id:bigint,entry_no:int>"
}

API_RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "endpoint": "string",
        "league_id": "bigint",
        "request_date": "date",
        "game_id": "bigint",
        "team_abbrev": "string",
        "request_path": "string",
        "request_params": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    key=("response_id",),
    must_exist=True,
)
TEAM_CODES = Table(
    "team_codes",
    {"team_abbrev": "string", "team_id": "bigint", "league_id": "bigint"},
    key=("team_abbrev",),
    must_exist=True,
)
TEAMS = Table(
    "teams",
    {"team_id": "bigint", **_TEAM_NAMES, **_AUDIT, **_ORIGIN},
    key=("team_id",),
    version=("origin",),
    kept=tuple(_AUDIT),
)
GAMES = Table(
    "games",
    {
        "game_id": "bigint",
        "season": "string",
        "home_team_id": "bigint",
        "home_team_name": "string",
        "away_team_id": "bigint",
        "away_team_name": "string",
        "status": "string",
        "game_type": "string",
        "venue": "string",
        "game_date": "timestamp_ntz",
        **_AUDIT,
        **_ORIGIN,
    },
    key=("game_id",),
    version=("origin",),
    kept=tuple(_AUDIT),
    by_season=True,
)
TEAM_STATS = Table(
    "team_stats",
    {
        "stat_id": "bigint",
        "stat_date": "date",
        "team_id": "bigint",
        **_TEAM_NAMES,
        **MEASURES,
        **_AUDIT,
        **_ORIGIN,
    },
    key=("team_id", "stat_date"),
    version=("origin",),
    kept=("created_at", "stat_id"),
    serial="stat_id",
    divided_by=partition_by_month("stat_date"),
    followed=True,
)
ROSTERS = Table(
    "rosters",
    {
        "roster_id": "bigint",
        "team_id": "bigint",
        "player_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "jersey": "int",
        "height": "int",
        "weight": "int",
        "dominant_hand": "string",
        "position_code": "string",
        **_AUDIT,
        **_ORIGIN,
    },
    key=("team_id", "player_id"),
    version=("roster_id", "origin"),
    serial="roster_id",
    insert_only=True,
    divided_by=BY_TEAM,
)
OUTCOMES = Table(
    "outcomes",
    {
        "game_id": "bigint",
        "home_score": "int",
        "away_score": "int",
        "home_id": "bigint",
        "away_id": "bigint",
        "home_win": "boolean",
        **_AUDIT,
        **_ORIGIN,
    },
    key=("game_id",),
    version=("origin",),
    kept=tuple(_AUDIT),
    by_season=True,
    followed=True,
)
FEATURE_SNAPSHOTS = Table(
    "feature_snapshots",
    {
        "snapshot_id": "bigint",
        "game_id": "bigint",
        "as_of_ts_utc": "timestamp_ntz",
        "feature_json": "string",
        "created_at": "timestamp_ntz",
    },
    key=("game_id", "as_of_ts_utc"),
    kept=("snapshot_id",),
    serial="snapshot_id",
    by_season=True,
    divided_by=partition_by_month("as_of_ts_utc"),
    followed=True,
)
SNAPSHOT_REQUESTS = Table(
    "snapshot_requests",
    {
        "request_id": "bigint",
        "game_id": "bigint",
        "cutoff_ts": "timestamp_ntz",
        "requested_at": "timestamp_ntz",
    },
    key=("request_id",),
    must_exist=True,
)
PREDICTIONS = Table(
    "predictions",
    {
        "prediction_id": "bigint",
        "game_id": "bigint",
        "model_id": "bigint",
        "predicted_at": "timestamp_ntz",
        "home_win_probability": "double",
    },
    key=("prediction_id",),
)
REPLAYED_PREDICTIONS = Table(
    "replayed_predictions",
    PREDICTIONS.columns,
    key=("model_id", "game_id", "predicted_at"),
    serial="prediction_id",
    insert_only=True,
    divided_by=partition_by_month("predicted_at"),
)
FORECASTS = Table(
    "forecasts",
    {
        "model_id": "bigint",
        "game_id": "bigint",
        "as_of_ts_utc": "timestamp_ntz",
        "predicted_at": "timestamp_ntz",
        "home_win_probability": "double",
    },
    key=("model_id", "game_id", "as_of_ts_utc"),
    divided_by=partition_by_month("as_of_ts_utc"),
    followed=True,
)

PARAMETER_TYPES = {
    "colsample_bytree": "double",
    "gamma": "double",
    "learning_rate": "double",
    "max_depth": "int",
    "min_child_weight": "double",
    "n_estimators": "int",
    "reg_alpha": "double",
    "reg_lambda": "double",
    "subsample": "double",
}
FIT_SCORES = tuple(
    f"{split}_{metric}"
    for split in ("test", "train")
    for metric in ("neg_log_loss", "roc_auc", "accuracy")
)
TUNING_SCORES = Table(
    "tuning_scores",
    {
        "score_id": "bigint",
        "run_id": "bigint",
        **PARAMETER_TYPES,
        "fold": "int",
        **dict.fromkeys(FIT_SCORES, "double"),
        "finished_at": "timestamp_ntz",
    },
    key=("score_id",),
    must_exist=True,
)
MODEL_RUNS = Table(
    "model_runs",
    {
        "model_id": "bigint",
        "model_kind": "string",
        "trained_at": "timestamp_ntz",
        "config_json": "string",
        "intercept": "double",
        "features": (
            "array<struct<name:string,center:double,spread:double,weight:double,gain:double>>"
        ),
        "cal_a": "double",
        "cal_b": "double",
    },
    key=("model_id",),
)
