"""Load standings documents into the daily `team_stats` table and the `teams` table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.functions.documents import RAW_ITEMS, parse_object
from rinkside.ingest.entries import (
    any_null,
    parse_entries,
    explode_entries,
    store_entries,
    validation_columns,
    with_team_id,
)
from rinkside.measures import (
    FEED_FIELDS,
    MEASURES,
    RANKS,
    REQUIRED_MEASURES,
    SPLIT_TOTALS,
)
from rinkside.operators.merge import last_per_key
from rinkside.season import TEAM_LIST_DAY
from rinkside.sources.warehouse import ChangeCallback, Warehouse
from rinkside.tables import TEAM_CODES, TEAM_STATS, TEAMS

DOCUMENT_SCHEMA = {"standings": RAW_ITEMS}
TEAM_ENTRY_SCHEMA = {
    "teamAbbrev": {"default": "string"},
    "teamName": {"default": "string"},
    "conferenceName": "string",
    "divisionName": "string",
}
STANDINGS_ENTRY_SCHEMA = {
    **TEAM_ENTRY_SCHEMA,
    **{FEED_FIELDS[name]: sql_type for name, sql_type in MEASURES.items()},
}

# The compacted standings table, which adds a load count to each row.
COMPACTED_TEAM_STATS = replace(
    TEAM_STATS, columns={**TEAM_STATS.columns, "loads": "bigint"}
)

_TEAM_COLUMNS = {
    "team_name": "entry.teamName.default",
    "team_abbrev": "entry.teamAbbrev.default",
    "conference": "entry.conferenceName",
    "division": "entry.divisionName",
}


def _explode_standings(responses: DataFrame) -> DataFrame:
    return explode_entries(
        responses, "standings", DOCUMENT_SCHEMA, F.col("document.standings")
    )


def _with_team(entries: DataFrame, team_codes: DataFrame) -> DataFrame:
    flattened_df = entries.withColumns(
        {name: F.col(path) for name, path in _TEAM_COLUMNS.items()}
    )
    return with_team_id(flattened_df, team_codes, "team_abbrev", "team_id")


def _measure_sql(measure: str) -> str:
    """Build the SQL for a measure, falling back to its default only if the JSON key is absent."""
    if measure == "goal_diff":
        default = f"try_subtract({_measure_sql('goals_for')}, {_measure_sql('goals_against')})"
    elif measure == "streak_code":
        default = "''"
    else:
        default = f"CAST(0 AS {MEASURES[measure]})"
    field = FEED_FIELDS[measure]
    return f"coalesce(entry.{field}, if(array_contains(sent_keys, '{field}'), NULL, {default}))"


def validate_standings(responses: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Return validated `team_stats` entries, dated by the request regardless of the body's date."""
    entries = parse_entries(_explode_standings(responses), STANDINGS_ENTRY_SCHEMA)
    measures_df = entries.withColumn("sent_keys", F.json_object_keys("raw")).selectExpr(
        "*", *(f"{_measure_sql(name)} AS {name}" for name in MEASURES)
    )
    return _with_team(measures_df, team_codes).select(
        F.col("request_date").alias("stat_date"),
        "team_id",
        *_TEAM_COLUMNS,
        *MEASURES,
        *validation_columns(
            any_null(*_TEAM_COLUMNS, *REQUIRED_MEASURES),
            any_null("team_id"),
            by_request_date=True,
        ),
    )


def validate_teams(responses: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Return validated `teams` entries."""
    return _with_team(
        parse_entries(_explode_standings(responses), TEAM_ENTRY_SCHEMA), team_codes
    ).select(
        "team_id",
        *_TEAM_COLUMNS,
        *validation_columns(
            any_null(*_TEAM_COLUMNS), any_null("team_id"), by_request_date=True
        ),
    )


def merge_standings(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime,
    announce: ChangeCallback | None = None,
) -> None:
    """Upsert `team_stats` by team and day from standings responses that have a request date."""
    dated_responses = responses.filter(F.col("request_date").isNotNull())
    validated_df = validate_standings(dated_responses, warehouse.read(TEAM_CODES))
    store_entries(warehouse, TEAM_STATS, validated_df, now, announce)


def is_team_list() -> Column:
    """Match standings responses for October 15, by which date every team has started playing."""
    month, day = TEAM_LIST_DAY
    is_team_list_day = (F.month("request_date") == month) & (
        F.day("request_date") == day
    )
    return (F.col("endpoint") == "standings") & is_team_list_day


def merge_teams(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime,
    announce: ChangeCallback | None = None,
) -> None:
    """Upsert `teams` from each season's team list."""
    validated_df = validate_teams(
        responses.filter(is_team_list()), warehouse.read(TEAM_CODES)
    )
    store_entries(warehouse, TEAMS, validated_df, now, announce)


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Replace each standings `body` with `is_valid`, an `entries` count and `total_points`."""
    raw_entries = F.coalesce("document.standings", F.array())

    def add_points(total: Column, raw: Column) -> Column:
        return total + F.coalesce(
            parse_object(raw, STANDINGS_ENTRY_SCHEMA)["points"], F.lit(0)
        )

    return documents.withColumn(
        "document", parse_object(F.col("body"), DOCUMENT_SCHEMA)
    ).select(
        *(name for name in documents.columns if name != "body"),
        F.col("document").isNotNull().alias("is_valid"),
        F.size(raw_entries).cast("bigint").alias("entries"),
        F.aggregate(raw_entries, F.lit(0).cast("bigint"), add_points).alias(
            "total_points"
        ),
    )


def compute_field_coverage(responses: DataFrame) -> DataFrame:
    """Count the entries in which each measure field of the feed is absent, null or present.

    Each entry is encoded as one character per field before responses are deduplicated, to avoid
    shuffling response bodies.
    """
    fields = list(FEED_FIELDS.values())
    parsed_fields = F.from_json(
        "raw", ", ".join(f"{field} variant" for field in fields)
    )

    def encode_presence(value: Column) -> Column:
        return (
            F.when(value.isNull(), "a")
            .when(F.is_variant_null(value), "n")
            .otherwise("p")
        )

    presence_codes = F.transform(
        F.array(*(f"sent.{field}" for field in fields)), encode_presence
    )
    pattern_counts = (
        _explode_standings(responses)
        .filter((F.col("entry_no") > 0) & F.col("raw").startswith("{"))
        .withColumn("sent", parsed_fields)
        .select(
            "response_id", "entry_no", F.array_join(presence_codes, "").alias("pattern")
        )
        .distinct()
        .groupBy("pattern")
        .agg(F.count("*").alias("entries"))
    )
    # A zero-count placeholder ensures that every field gets a row even if the input is empty.
    placeholder_df = responses.sparkSession.sql("SELECT '' AS pattern, 0L AS entries")
    presence_code = F.substring("pattern", F.col("index") + 1, F.lit(1))
    return (
        pattern_counts.union(placeholder_df)
        .select("*", F.posexplode(F.lit(fields)).alias("index", "field"))
        .groupBy("field")
        .agg(
            *(
                F.sum(
                    F.when(presence_code == code, F.col("entries")).otherwise(0)
                ).alias(name)
                for code, name in (
                    ("a", "absent"),
                    ("n", "explicit_null"),
                    ("p", "present"),
                )
            )
        )
    )


def compact_loads(team_stats: DataFrame) -> DataFrame:
    """Deduplicate by team and day, keeping the latest values, first identity and a `loads` count."""
    key_cols = TEAM_STATS.key
    identity_cols = TEAM_STATS.kept
    first_loads = team_stats.groupBy(*key_cols).agg(
        F.min(F.struct(*identity_cols)).alias("first"), F.count("*").alias("loads")
    )
    latest_loads = last_per_key(team_stats, key_cols, identity_cols).drop(
        *identity_cols
    )
    return latest_loads.join(
        first_loads.select(*key_cols, "first.*", "loads"), list(key_cols)
    )


def pack_standings(
    team_stats: DataFrame, before: tuple = (), after: tuple = ()
) -> DataFrame:
    """Format standings for display, packing each group of totals or ranks into an array column."""
    column_groups = {
        **{f"{split}_totals": columns for split, columns in SPLIT_TOTALS.items()},
        **{f"{scope}_ranks": columns for scope, columns in RANKS.items()},
    }
    array_exprs = {
        column: f"array({', '.join(columns)}) AS {name}"
        for name, columns in column_groups.items()
        for column in columns
    }
    measure_exprs = dict.fromkeys(array_exprs.get(name, name) for name in MEASURES)
    return team_stats.selectExpr(
        *before, *TEAM_STATS.key, *_TEAM_COLUMNS, *measure_exprs, *after
    )
