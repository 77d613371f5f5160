"""Scoring with logistic models, newly fitted or saved in `model_runs`.

For scoring, standardization is folded into a `bias` and 97 `slopes` on the unscaled features. This
aligns the coefficients with the current feature catalogue once per model rather than once per row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.functions.probability import sigmoid
from rinkside.operators.metrics import PROBABILITY

# A folded model is under 1 KB, so a batch of this size sends a few megabytes to each task.
MODELS_PER_PASS = 4096


def linear_probability() -> Column:
    """Build the probability expression from the `features`, `bias` and `slopes` columns."""
    terms = F.zip_with("features", "slopes", lambda value, slope: value * slope)
    return sigmoid(F.aggregate(terms, F.col("bias"), lambda acc, term: acc + term))


def folded_literal(bias: float, slopes: Sequence[float]) -> list[Column]:
    """Return a folded model's `bias` and `slopes` as literal columns."""
    values = ", ".join(f"double('{float(slope)!r}')" for slope in slopes)
    return [
        F.lit(float(bias)).alias("bias"),
        F.expr(f"array({values})").alias("slopes"),
    ]


def fold_saved_models(model_runs: DataFrame) -> DataFrame:
    """Return the saved logistic models as `model_id`, `trained_at`, `bias` and `slopes`.

    Saved features that are no longer extracted take the value 0, and features absent from the model
    are ignored. A null intercept, weight or center defaults to 0, and a null or zero `spread` to 1.
    """
    zero = F.lit(0.0)
    saved_features = F.coalesce("features", F.array())

    def compute_slope(term: Column) -> Column:
        scale = F.when(term["spread"] != 0, term["spread"]).otherwise(1)
        return F.coalesce(term["weight"], zero) / scale

    def get_feature_slope(name: Column) -> Column:
        matching = F.filter(saved_features, lambda term: term["name"] == name)
        return F.aggregate(matching, zero, lambda acc, term: acc + compute_slope(term))

    bias = F.aggregate(
        saved_features,
        F.coalesce("intercept", zero),
        lambda acc, term: acc - compute_slope(term) * F.coalesce(term["center"], zero),
    )
    return model_runs.filter(F.col("model_kind") == "logistic").select(
        "model_id",
        "trained_at",
        bias.alias("bias"),
        F.transform(F.lit(list(FEATURE_NAMES)), get_feature_slope).alias("slopes"),
    )


@dataclass(frozen=True)
class FoldedModel:
    model_id: int
    bias: float
    slopes: Sequence[float]

    def score(self, examples: DataFrame) -> DataFrame:
        """Add `model_id` and each row's `home_win_probability`."""
        model_id = F.lit(self.model_id).cast("bigint").alias("model_id")
        input_df = examples.select(
            "*", model_id, *folded_literal(self.bias, self.slopes)
        )
        return input_df.withColumn(PROBABILITY, linear_probability()).drop(
            "bias", "slopes"
        )


def get_latest_saved_model(model_runs: DataFrame) -> FoldedModel | None:
    """Return the most recently trained logistic model, or None if there is none."""
    sorted_df = fold_saved_models(model_runs).orderBy(
        F.desc("trained_at"), F.desc("model_id")
    )
    latest = sorted_df.drop("trained_at").first()
    return None if latest is None else FoldedModel(*latest)


def score_with_models(
    features_df: DataFrame, models_df: DataFrame, models_per_pass: int = MODELS_PER_PASS
) -> DataFrame:
    """Return one row per input row and folded model, with `model_id` and `probability`.

    The input is not shuffled. The models are counted and sent to the tasks in batches of bounded
    size, with one pass over the input per batch.
    """
    num_batches = max(1, -(-models_df.count() // models_per_pass))

    def score_batch(batch_id: int) -> DataFrame:
        batch_df = models_df.filter(
            F.pmod(F.xxhash64("model_id"), F.lit(num_batches)) == batch_id
        )
        model_array = batch_df.agg(
            F.collect_list(F.struct("model_id", "bias", "slopes"))
        ).scalar()
        return (
            features_df.withColumn("pack", model_array)
            .select(*features_df.columns, F.inline("pack"))
            .withColumn("probability", linear_probability())
            .drop("features", "bias", "slopes")
        )

    return reduce(DataFrame.union, map(score_batch, range(num_batches)))
