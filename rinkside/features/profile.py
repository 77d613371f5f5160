"""Feature store profiling to detect schema changes and feature drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES, SNAPSHOT_KEYS, build_catalogue_df
from rinkside.features.matrix import with_feature_array
from rinkside.functions.documents import top_level_keys

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 200


def profile_layouts(snapshots_df: DataFrame) -> DataFrame:
    """Summarize each distinct set of top-level keys: usage and differences from the current schema."""
    sorted_keys = F.array_sort(F.array_distinct("written_keys")).alias("keys")
    expected_keys = F.lit(list(SNAPSHOT_KEYS))
    return (
        snapshots_df.groupBy(
            top_level_keys(F.col("feature_json")).alias("written_keys")
        )
        .agg(
            F.count("*").alias("snapshots"),
            F.min("as_of_ts_utc").alias("first_as_of"),
            F.max("as_of_ts_utc").alias("last_as_of"),
        )
        .groupBy(sorted_keys)
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.min("first_as_of").alias("first_as_of"),
            F.max("last_as_of").alias("last_as_of"),
        )
        .select(
            F.array_join("keys", ",").alias("layout"),
            F.size("keys").alias("key_count"),
            F.size(F.array_except(expected_keys, "keys")).alias("missing_keys"),
            F.size(F.array_except("keys", expected_keys)).alias("extra_keys"),
            "snapshots",
            "first_as_of",
            "last_as_of",
        )
    )


def compute_feature_drift(examples_df: DataFrame, is_training: Column) -> DataFrame:
    """Compute each feature's training mean and scale, and its standardized validation mean shift."""
    values_df = with_feature_array(
        examples_df.select(is_training.alias("is_training"), "feature_json")
    )
    values_df = values_df.select(
        "is_training", F.posexplode("features").alias("feature_index", "value")
    )
    train_value = F.when(F.col("is_training"), F.col("value"))
    scale = F.when(F.min(train_value) == F.max(train_value), 1.0).otherwise(
        F.stddev_pop(train_value)
    )
    moments_df = values_df.groupBy("feature_index").agg(
        F.avg(train_value).alias("train_mean"),
        scale.alias("train_scale"),
        F.avg(F.when(~F.col("is_training"), F.col("value"))).alias("val_mean"),
    )
    shift = F.try_divide(F.col("val_mean") - F.col("train_mean"), F.col("train_scale"))
    return (
        build_catalogue_df(examples_df.sparkSession)
        .join(moments_df, "feature_index", "left")
        .select("feature", "feature_group", "train_mean", "train_scale", "val_mean")
        .withColumn("shift", shift)
    )


def compute_season_quantiles(snapshots_df: DataFrame, games_df: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles per season and feature.

    Each task keeps one sketch per season and feature, and only the sketches are merged by season.
    """
    season_snapshots_df = snapshots_df.join(games_df, "game_id").select(
        "season", "feature_json"
    )
    quantile_levels = ", ".join(map(str, QUANTILES.values()))
    summary_exprs = (
        f"struct('{name}' AS feature, min(features[{index}]) AS min_value, "
        f"max(features[{index}]) AS max_value, "
        f"approx_percentile(features[{index}], array({quantile_levels}), {QUANTILE_ACCURACY}) AS quantiles)"
        for index, name in enumerate(FEATURE_NAMES)
    )
    return (
        with_feature_array(season_snapshots_df)
        .groupBy("season")
        .agg(
            F.count("*").alias("snapshots"),
            F.expr(f"array({', '.join(summary_exprs)})").alias("all"),
        )
        .select("season", "snapshots", F.inline("all"))
        .select(
            "season",
            "feature",
            "snapshots",
            "min_value",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            "max_value",
        )
    )
