"""As-of joins against daily and bitemporal history tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.functions.dates import midnight, timestamp_literal


@dataclass(frozen=True)
class AsOfLookup:
    """Visibility rules for an as-of lookup. A history row takes effect at the start of its day.

    inclusive: also match a row that takes effect exactly at the probe timestamp.
    lag_days: shift the lookup this many days back from the probe timestamp.
    max_age_days: return null instead of a row that is older than this.
    """

    inclusive: bool = False
    lag_days: int = 0
    max_age_days: int | None = None

    @property
    def midnight_lag_days(self) -> int:
        """The lag in days to the latest visible day for a probe at exactly midnight."""
        return self.lag_days if self.inclusive else self.lag_days + 1


def as_of_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    *,
    by: str,
    at: str,
    day: str,
    order: Sequence[str],
    lookups: Mapping[str, AsOfLookup],
) -> DataFrame:
    """Add one struct column per lookup with the latest visible history row for each probe's key.

    `by` is the join key and `at` is the probe timestamp. History rows become visible on their
    `day`, and `order` determines which is latest. The struct contains all non-key history columns
    and is null if no row is visible.

    Both sides are first aggregated to one row per key and day, so the forward-fill window is
    bounded by the number of days regardless of key skew. The results are joined back on key and
    day, which distributes a hot key's probes across its days.
    """
    row = F.struct(
        *order, *(name for name in history_df.columns if name not in (by, *order))
    )
    probe_df = probe_df.withColumn("_day", F.unix_date(F.col(at).cast("date")))
    history_days_df = history_df.select(
        by, F.unix_date(day).alias("_day"), row.alias("_row")
    )
    probe_days_df = probe_df.select(by, "_day", F.lit(True).alias("_asked"))
    daily_df = (
        history_days_df.filter(F.col("_day").isNotNull())
        .unionByName(probe_days_df, allowMissingColumns=True)
        .groupBy(by, "_day")
        .agg(F.max("_row").alias("_row"), F.max("_asked").alias("_asked"))
    )

    window = Window.partitionBy(by).orderBy("_day")
    lags = {
        lag
        for lookup in lookups.values()
        for lag in (lookup.lag_days, lookup.midnight_lag_days)
    }
    lag_cols = {
        f"_lag_{lag}": F.max("_row").over(
            window.rangeBetween(Window.unboundedPreceding, -lag)
        )
        for lag in sorted(lags)
    }
    filled_df = (
        daily_df.withColumns(lag_cols).filter("_asked").select(by, "_day", *lag_cols)
    )

    lookup_cols = {
        name: _select_visible_row(lookup, F.col(at), day)
        for name, lookup in lookups.items()
    }
    # Force a sort-merge join: this side grows with the probes, and Spark badly underestimates it.
    joined_df = probe_df.join(filled_df.hint("merge"), [by, "_day"], "left")
    return joined_df.withColumns(lookup_cols).drop("_day", *lag_cols)


def _select_visible_row(lookup: AsOfLookup, at: Column, day: str) -> Column:
    row = F.when(
        at == midnight(at), F.col(f"_lag_{lookup.midnight_lag_days}")
    ).otherwise(F.col(f"_lag_{lookup.lag_days}"))
    if lookup.max_age_days is None:
        return row
    expires_at = midnight(F.date_add(row[day], lookup.lag_days + lookup.max_age_days))
    return F.when(at <= expires_at, row)


class Ticks(NamedTuple):
    """A sequence of `number` evenly spaced timestamps."""

    first: datetime
    step: timedelta
    number: int


def bitemporal_join(
    events_df: DataFrame,
    history_df: DataFrame,
    *,
    by: str,
    at: str,
    valid_from: str,
    known_from: str,
    ticks: Ticks,
) -> DataFrame:
    """Join each event to its effective history row as known at each `tick` before the event.

    Each event has a unique key `by` and a timestamp `at`. Among that key's rows with `valid_from`
    before the event and `known_from` before the tick, the one with the latest `valid_from` is
    selected; the remaining columns break ties. Comparisons are strict, null timestamps never match,
    and ticks without a match produce no row.

    History is first aggregated to one row per key and first visible tick, so the forward-fill
    window is bounded by the number of ticks regardless of key skew.
    """
    start = timestamp_literal(ticks.first)
    step = F.lit(ticks.step)
    known_at = F.col(known_from)
    tick_idx = F.when(known_at < start, 0).otherwise(
        F.call_function("div", known_at - start, step) + 1
    )
    row = F.struct(
        valid_from,
        *(name for name in history_df.columns if name not in (by, valid_from)),
    )
    updates_df = (
        history_df.join(events_df.filter(F.col(at) > start), by)
        .filter((F.col(valid_from) < F.col(at)) & (tick_idx < ticks.number))
        .groupBy(*events_df.columns, tick_idx.alias("_seen_at"))
        .agg(F.max(row).alias("_row"))
    )
    window = Window.partitionBy(by).orderBy("_seen_at")
    next_update_idx = F.lead("_seen_at", default=ticks.number).over(window)
    intervals_df = updates_df.withColumns(
        {"_row": F.max("_row").over(window), "_until": next_update_idx}
    )
    return (
        intervals_df.withColumn(
            "_number", F.explode(F.sequence("_seen_at", F.col("_until") - 1))
        )
        .select(
            *events_df.columns,
            (start + step * F.col("_number")).alias("tick"),
            "_row.*",
        )
        .filter(F.col("tick") < F.col(at))
    )
