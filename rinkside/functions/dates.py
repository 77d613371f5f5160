"""Date and time expressions using UTC `timestamp_ntz`, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkside.season import LAST_DAY, Season

CUTOFF_HOUR = 12

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_EPOCH = datetime(1970, 1, 1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return dt if dt.tzinfo is None else dt.astimezone(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC `timestamp_ntz` literal."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def midnight(day: Column) -> Column:
    return day.cast("date").cast("timestamp_ntz")


def default_cutoff(game_start: Column) -> Column:
    """Return the default point-in-time feature cutoff: noon on the day before the game."""
    day_before = F.date_sub(game_start.cast("date"), 1)
    return midnight(day_before) + F.expr(f"INTERVAL {CUTOFF_HOUR} HOURS")


def next_cutoff_day(timestamp: Column) -> Column:
    """Return the first date whose noon cutoff is strictly after `timestamp`."""
    return (timestamp + F.expr(f"INTERVAL {24 - CUTOFF_HOUR} HOURS")).cast("date")


def iso_utc(timestamp: Column) -> Column:
    """Format a UTC timestamp as an ISO-8601 string, e.g. 2024-01-05T12:00:00+00:00."""
    return F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string ending in Z or an offset to UTC; return null for other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    instant = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(_EPOCH)
    )


def season_start_year(day: Column) -> Column:
    """Return the start year of the season containing `day`. Seasons roll over on July 1."""
    last_month, _ = LAST_DAY
    return F.year(day) - (F.month(day) <= last_month).cast("int")


def season_days(season: Season) -> Column:
    """Return an array of all dates in a season."""
    return F.sequence(F.lit(season.first_day), F.lit(season.last_day))
