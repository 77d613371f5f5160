"""Accuracy, log loss and AUC per group of scored rows.

Scored rows have a `home_win` label and a `home_win_probability` in [0, 1].
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.functions.probability import is_correct, log_loss
from rinkside.session import materialize

PROBABILITY = "home_win_probability"
BANDS = 1 << 14


def _band() -> Column:
    return F.floor(F.col(PROBABILITY) * BANDS).alias("_band")


def with_quantile_bands(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Range-partition by group and probability, and add the partition ID as `_band`."""
    return df.repartitionByRange(*by, PROBABILITY).withColumn(
        "_band", F.spark_partition_id()
    )


def _class_counts() -> list[Column]:
    label = F.col("home_win")
    return [F.count_if(label).alias("_wins"), F.count_if(~label).alias("_losses")]


def _losses_below(by: Sequence[str], order_by: str) -> Column:
    running_total = F.sum("_losses").over(Window.partitionBy(*by).orderBy(order_by))
    return (running_total - F.col("_losses")).cast("double")


def _aggregate_bands(
    bands_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate bands per group, given the concordant pair count within each band in `_pairs`."""
    cross_band_pairs = F.col("_wins") * _losses_below(by, "_band")
    return (
        bands_df.withColumn("_across", cross_band_pairs)
        .groupBy(*by)
        .agg(
            F.sum(F.col("_wins") + F.col("_losses")).alias("games"),
            F.sum("_wins").alias("home_wins"),
            _auc_from_pairs(F.col("_pairs") + F.col("_across")).alias("auc"),
            *extra_aggs,
        )
        .filter(F.col("games") > 0)
    )


def _auc_from_pairs(concordant_pairs: Column) -> Column:
    return F.try_divide(
        F.sum(concordant_pairs), F.sum("_wins").cast("double") * F.sum("_losses")
    )


def evaluate(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `games`, `home_wins`, `accuracy`, `log_loss`, `auc`, `always_home_accuracy` per group.

    The AUC is exact, counts ties as half, and is null if only one class is present. Rows are first
    counted per distinct probability, and the counts are split into quantile bands. Pairs are counted
    within bands and across band totals, so no task sorts a whole group, even with skewed scores.
    """
    probability = F.col(PROBABILITY)
    label = F.col("home_win")
    counts_df = scored_df.groupBy(*by, PROBABILITY).agg(
        *_class_counts(),
        F.count_if(is_correct(probability, label)).alias("_right"),
        F.sum(log_loss(probability, label)).alias("_loss"),
    )
    pairs_per_win = _losses_below([*by, "_band"], PROBABILITY) + F.col("_losses") / 2
    bands_df = (
        with_quantile_bands(counts_df, by)
        .withColumn("_pairs", F.col("_wins") * pairs_per_win)
        .groupBy(*by, "_band")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("_wins", "_losses", "_right", "_loss", "_pairs")
            )
        )
    )
    return metrics_from_bands(bands_df, by)


def metrics_from_bands(bands_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics from each `_band`'s `_wins`, `_losses`, `_right`, `_loss` and `_pairs`."""
    totals_df = _aggregate_bands(
        bands_df, by, F.sum("_right").alias("_right"), F.sum("_loss").alias("_loss")
    )
    return totals_df.select(
        *by,
        "games",
        "home_wins",
        (F.col("_right") / F.col("games")).alias("accuracy"),
        (F.col("_loss") / F.col("games")).alias("log_loss"),
        "auc",
        (F.col("home_wins") / F.col("games")).alias("always_home_accuracy"),
    )


def estimate_auc(
    scored_df: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Return `games`, `home_wins` and an `auc` accurate to within `tolerance` per group.

    Only a fixed-size histogram per group is shuffled, and pairs within one band count as ties.
    Those pairs bound the error; groups whose bound exceeds the tolerance are evaluated exactly.
    """
    bands_df = (
        scored_df.groupBy(*by, _band())
        .agg(*_class_counts())
        .withColumn("_pairs", F.col("_wins") * (F.col("_losses") / 2))
    )
    error_bound = _auc_from_pairs(F.col("_pairs")).alias("_error")
    estimates_df = materialize(_aggregate_bands(bands_df, by, error_bound))
    exceeds_tolerance = F.coalesce(F.col("_error") > tolerance, F.lit(False))
    columns = [*by, "games", "home_wins", "auc"]
    recompute_df = estimates_df.filter(exceeds_tolerance).select(*by)
    if recompute_df.isEmpty():
        return estimates_df.select(columns)
    exact_df = evaluate(scored_df.join(recompute_df, list(by), "left_semi"), by)
    return (
        estimates_df.filter(~exceeds_tolerance)
        .select(columns)
        .union(exact_df.select(columns))
    )
