"""Gain-based feature importance for tree models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES, build_catalogue_df
from rinkside.models.boosted import BoostedModel
from rinkside.session import create_local_df

TOP_FEATURES = 20
BOTTOM_FEATURES = 10


def _rank_importances(gains_df: DataFrame) -> DataFrame:
    """Rank each model's features by `gain`. Expects one row per `model_id` and `feature`."""
    model_window = Window.partitionBy("model_id")
    total_gain = F.sum("gain").over(model_window)
    importance = F.when(total_gain > 0, F.col("gain") / total_gain).otherwise(
        F.col("gain")
    )
    rank = F.row_number().over(model_window.orderBy(F.desc("gain"), "feature"))
    band = (
        F.when(F.col("place") <= TOP_FEATURES, "top")
        .when(F.col("place") > len(FEATURE_NAMES) - BOTTOM_FEATURES, "bottom")
        .otherwise("middle")
    )
    group_window = Window.partitionBy("model_id", "feature_group")
    return (
        gains_df.join(build_catalogue_df(gains_df.sparkSession), "feature")
        .withColumns({"importance": importance, "place": rank})
        .select(
            "model_id",
            "feature",
            "feature_group",
            "importance",
            F.sum("importance").over(group_window).alias("group_importance"),
            "place",
            band.alias("band"),
        )
    )


def get_saved_importances(model_runs: DataFrame) -> DataFrame:
    """Return each saved tree model's normalized gain per current feature and feature group."""

    def add_gain(acc: Column, saved_feature: Column) -> Column:
        gain = F.when(saved_feature["name"] == F.col("feature"), saved_feature["gain"])
        return acc + F.coalesce(gain, F.lit(0.0))

    gain = F.aggregate(F.coalesce("features", F.array()), F.lit(0.0), add_gain)
    return _rank_importances(
        model_runs.filter(F.col("model_kind") != "logistic")
        .withColumn("feature", F.explode(F.lit(list(FEATURE_NAMES))))
        .select("model_id", "feature", gain.alias("gain"))
    )


def get_fitted_importances(
    spark: SparkSession, model: BoostedModel | None
) -> DataFrame:
    """Return a fitted model's normalized gain per feature, or no rows if `model` is None."""
    gains = zip(FEATURE_NAMES, model.gains(), strict=True) if model else ()
    gains_df = create_local_df(spark, gains, "feature string, gain double").withColumn(
        "model_id", F.lit(0)
    )
    return _rank_importances(gains_df).drop("model_id", "group_importance")
