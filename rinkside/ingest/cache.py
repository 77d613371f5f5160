"""Index landed responses as a write-once cache and find cache misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.functions.dates import season_days
from rinkside.functions.documents import is_json_object
from rinkside.ingest.outcomes import completed_games
from rinkside.season import Season

KEY_DIGITS = 24
NO_PARAMETERS = "{}"


def _request_params() -> Column:
    return F.coalesce("request_params", F.lit(NO_PARAMETERS))


def cache_key() -> Column:
    """Return the truncated SHA-256 hash of a row's `request_path` and `request_params`."""
    request = F.concat("request_path", F.lit("?"), _request_params())
    return F.substring(F.sha2(request, 256), 1, KEY_DIGITS).alias("cache_key")


def index_responses(responses: DataFrame) -> DataFrame:
    """Return each cache key's fetch count and cached response (the earliest valid JSON object)."""
    fetches = responses.select(
        cache_key(),
        "request_path",
        "fetched_at",
        "response_id",
        is_json_object(F.col("body")).alias("readable"),
    ).distinct()
    first_valid = F.min(
        F.when(F.col("readable"), F.struct("fetched_at", "response_id"))
    )
    return fetches.groupBy("cache_key").agg(
        F.min("request_path").alias("request_path"),
        F.count("*").alias("fetches"),
        first_valid["response_id"].alias("cached_response_id"),
        first_valid["fetched_at"].alias("cached_at"),
    )


def build_season_requests(
    team_codes: DataFrame, games: DataFrame, season: Season
) -> DataFrame:
    """Build backfill requests for daily league standings and schedules, and final box scores."""
    daily_requests = (
        team_codes.select("league_id")
        .dropna()
        .distinct()
        .withColumn("day", F.explode(season_days(season)))
        .withColumn("endpoint", F.explode(F.lit(["standings", "schedule"])))
        .select(
            "endpoint",
            F.concat_ws("/", F.lit("/v1"), "endpoint", "day").alias("request_path"),
            F.format_string('{"league": %d}', "league_id").alias("request_params"),
        )
    )
    boxscore_requests = completed_games(
        games.filter(F.col("season") == season.name)
    ).select(
        F.lit("boxscore").alias("endpoint"),
        F.format_string("/v1/gamecenter/%d/boxscore", "game_id").alias("request_path"),
        F.lit(NO_PARAMETERS).alias("request_params"),
    )
    return daily_requests.unionByName(boxscore_requests)


def find_cache_misses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests that have no valid JSON object response, with their cache keys."""
    cached_requests = (
        responses.filter(is_json_object(F.col("body")))
        .select("request_path", _request_params().alias("request_params"))
        .distinct()
    )
    return requests.join(cached_requests, cached_requests.columns, "left_anti").select(
        cache_key(), "endpoint", "request_path", "request_params"
    )
