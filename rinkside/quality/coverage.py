"""Coverage reports: row counts, date ranges and calendar gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.functions.dates import season_start_year
from rinkside.functions.documents import is_json_object
from rinkside.season import FIRST_DAY, LAST_DAY
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS, TEAM_STATS, Table

SAMPLE_KEYS = 5
# The theta sketch is exact up to 2^14 distinct hashes, with a standard error of 0.8% beyond that.
SKETCH_BITS = 14


def summarize_data_status(warehouse: Warehouse) -> DataFrame:
    """Return standings and snapshot row counts and time ranges, plus the first snapshot's keys."""

    def summarize_table(table: Table, time_col: str) -> DataFrame:
        return warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(time_col).cast("timestamp_ntz").alias("first_at"),
            F.max(time_col).cast("timestamp_ntz").alias("last_at"),
        )

    snapshots_df = warehouse.read(FEATURE_SNAPSHOTS)
    first_snapshot_df = snapshots_df.filter(
        F.col("snapshot_id") == snapshots_df.agg(F.min("snapshot_id")).scalar()
    )
    feature_json = F.col("feature_json")
    keys = F.when(
        is_json_object(feature_json), F.array_distinct(F.json_object_keys(feature_json))
    )
    keys_by_length = F.sort_array(
        F.transform(
            keys, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))
        )
    )
    key_summary = F.struct(
        F.array_size(keys).alias("feature_count"),
        F.array_join(F.slice(keys_by_length["key"], 1, SAMPLE_KEYS), ",").alias(
            "sample_keys"
        ),
    )
    snapshot_summary_df = summarize_table(FEATURE_SNAPSHOTS, "as_of_ts_utc").select(
        "*", F.inline(F.array(first_snapshot_df.select(key_summary).scalar()))
    )
    return summarize_table(TEAM_STATS, "stat_date").unionByName(
        snapshot_summary_df, allowMissingColumns=True
    )


def find_calendar_gaps(team_stats_df: DataFrame) -> DataFrame:
    """Summarize the loaded days and date gaps in the standings for each team and season."""
    year = F.col("start_year")
    first_day = F.make_date(year, *map(F.lit, FIRST_DAY))
    last_day = F.make_date(year + 1, *map(F.lit, LAST_DAY))
    day = F.col("stat_date")
    loaded_days_df = (
        team_stats_df.select("team_id", "stat_date")
        .distinct()
        .withColumn("start_year", season_start_year(day))
        .filter(day.between(first_day, last_day))
    )

    season_window = Window.partitionBy("team_id", "start_year").orderBy(day)
    next_loaded_day = F.coalesce(
        F.lead(day).over(season_window), F.date_add(last_day, 1)
    )
    season_gaps_df = (
        loaded_days_df.withColumn("gap_after", F.datediff(next_loaded_day, day) - 1)
        .groupBy("team_id", "start_year")
        .agg(
            F.count("*").cast("int").alias("days_loaded"),
            F.datediff(F.min(day), first_day).alias("opening_gap"),
            F.count_if(F.col("gap_after") > 0).alias("later_gaps"),
            F.max("gap_after").alias("later_gap"),
            F.min_by(F.date_add(day, 1), F.struct(-F.col("gap_after"), day)).alias(
                "later_from"
            ),
        )
    )
    opening_gap = F.col("opening_gap")
    longest_gap = F.greatest(opening_gap, F.col("later_gap"))
    longest_gap_start = F.when(opening_gap == longest_gap, first_day).otherwise(
        F.col("later_from")
    )
    return season_gaps_df.select(
        "team_id",
        F.format_string("%d%d", year, year + 1).alias("season"),
        (F.datediff(last_day, first_day) + 1).alias("season_days"),
        "days_loaded",
        (F.col("later_gaps") + (opening_gap > 0).cast("int")).cast("int").alias("gaps"),
        longest_gap.alias("longest_gap"),
        F.when(longest_gap > 0, longest_gap_start).alias("longest_gap_from"),
    )


def monthly_coverage(team_stats_df: DataFrame) -> DataFrame:
    """Return each month's exact row count and approximate distinct team and team-day counts."""

    def approx_distinct(*columns: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return team_stats_df.groupBy(
        F.trunc("stat_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        approx_distinct("team_id").alias("teams"),
        approx_distinct("team_id", "stat_date").alias("team_days"),
    )
