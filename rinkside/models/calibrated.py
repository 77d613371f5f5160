"""Boosted trees with probabilities calibrated on held-out examples."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.functions.probability import calibrate, clip
from rinkside.models.boosted import fit_boosted_each
from rinkside.models.examples import SEED, Model, count_labels
from rinkside.models.params import BoostingParams
from rinkside.models.splits import CALIBRATION_FOLDS, with_stratified_fold
from rinkside.operators.metrics import PROBABILITY
from rinkside.operators.sigmoid import fit_sigmoids

CALIBRATED_PARAMS = BoostingParams(learning_rate=0.1)


@dataclass(frozen=True)
class CalibratedMember:
    model: Model
    cal_a: float
    cal_b: float


@dataclass(frozen=True)
class CalibratedModel:
    """An ensemble that averages its members' calibrated probabilities."""

    members: tuple[CalibratedMember, ...]

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted probability, scoring with all members in a single pass."""
        scored_df, total = examples, F.lit(0.0)
        col_names = [f"_member_{i}" for i in range(len(self.members))]
        for col_name, member in zip(col_names, self.members, strict=True):
            scored_df = member.model.score(scored_df).withColumnRenamed(
                PROBABILITY, col_name
            )
            total += calibrate(F.col(col_name), member.cal_a, member.cal_b)
        return scored_df.withColumn(PROBABILITY, clip(total / len(self.members))).drop(
            *col_names
        )


def fit_calibrated(
    examples: DataFrame, params: BoostingParams = CALIBRATED_PARAMS
) -> CalibratedModel | None:
    """For each of three stratified folds, fit trees on the others and a sigmoid on that fold.

    Return None unless every fold can contain both classes.
    """
    return fit_calibrated_each([examples], params)[0]


def fit_calibrated_each(
    training_sets: Sequence[DataFrame], params: BoostingParams
) -> list[CalibratedModel | None]:
    """Fit one calibrated model per training set, sharing the boosting passes."""
    fold_dfs = {
        i: with_stratified_fold(examples, seed=SEED).withColumn("_set", F.lit(i))
        for i, examples in enumerate(training_sets)
        if count_labels(examples).rarer >= CALIBRATION_FOLDS
    }
    if not fold_dfs:
        return [None] * len(training_sets)
    member_keys = list(product(fold_dfs, range(CALIBRATION_FOLDS)))
    fold = F.col("fold")
    fitted = fit_boosted_each(
        [fold_dfs[i].filter(fold != k) for i, k in member_keys], params
    )
    models = dict(zip(member_keys, fitted, strict=True))
    held_out_dfs = (
        models[i, k].score(fold_dfs[i].filter(fold == k)) for i, k in member_keys
    )
    sigmoids_df = fit_sigmoids(reduce(DataFrame.union, held_out_dfs), ["_set", "fold"])

    members_by_set = [[] for _ in training_sets]
    for i, k, *sigmoid in sorted(
        sigmoids_df.select("_set", "fold", "cal_a", "cal_b").collect()
    ):
        members_by_set[i].append(CalibratedMember(models[i, k], *sigmoid))
    return [
        CalibratedModel(tuple(members)) if members else None
        for members in members_by_set
    ]
