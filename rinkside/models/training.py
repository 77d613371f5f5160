"""Training jobs: fit on the training set, score the validation set, and log the metrics."""

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_GROUPS, FEATURE_NAMES
from rinkside.models.boosted import BoostedModel, Fit, boost, fit_boosted
from rinkside.models.calibrated import CALIBRATED_PARAMS, fit_calibrated
from rinkside.models.examples import Model, count_labels, score
from rinkside.models.importance import get_fitted_importances
from rinkside.models.linear import linear_probability
from rinkside.models.logistic import fit_feature_sets, fit_logistic, rank_coefficients
from rinkside.models.params import DEFAULT_PARAMS, BoostingParams
from rinkside.operators.metrics import PROBABILITY, evaluate
from rinkside.reporting import log_summary
from rinkside.session import create_local_df, materialize

TOP_COEFFICIENTS = 10
# Stop boosting after this many consecutive rounds without improvement in validation AUC.
EARLY_STOPPING_ROUNDS = 100

_CURVE_SCHEMA = (
    "boost_round int, train_games bigint, val_games bigint, train_log_loss double, "
    "train_auc double, val_log_loss double, val_auc double, is_best boolean"
)
_ABLATION_SCHEMA = "dropped_group string, feature_count int, log_loss double, auc double, log_loss_change double"


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its scored validation set; None and empty if there were too few labels."""

    model: Model | None
    validation: DataFrame


def evaluate_model(
    title: str, model: Model | None, val_df: DataFrame
) -> TrainingResult:
    """Score the validation set and log the model's metrics alongside the baselines."""
    scored_df = materialize(score(model, val_df))
    metrics_df = (
        evaluate(scored_df)
        .drop("home_wins")
        .withColumn("coin_toss_accuracy", F.lit(0.5))
    )
    log_summary(f"{title}: validation scores and baselines", metrics_df)
    return TrainingResult(model, scored_df)


def train_logistic(train_df: DataFrame, val_df: DataFrame) -> TrainingResult:
    """Fit the logistic baseline and log its largest coefficients."""
    model = fit_logistic(train_df)
    ranked_df = rank_coefficients(train_df.sparkSession, model)
    log_summary(
        "Largest coefficients", ranked_df.filter(F.col("place") <= TOP_COEFFICIENTS)
    )
    return evaluate_model("Logistic baseline", model, val_df)


def train_boosted(
    train_df: DataFrame,
    val_df: DataFrame,
    params: BoostingParams = DEFAULT_PARAMS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> TrainingResult:
    """Train boosted trees with early stopping on validation AUC and keep the best round's model."""
    model = fit_best_round(train_df, val_df, params, patience)
    if model is not None:
        importances_df = get_fitted_importances(train_df.sparkSession, model)
        extremes_df = importances_df.filter(F.col("band") != "middle")
        log_summary(
            "Most and least important features", extremes_df, order_by=["place"]
        )
    return evaluate_model("Boosted trees", model, val_df)


def fit_best_round(
    train_df: DataFrame,
    val_df: DataFrame,
    params: BoostingParams,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> BoostedModel | None:
    """Fit a boosted model and truncate it to the best round.

    If the validation set is missing a class, AUC is undefined and all trees are kept.
    """
    if count_labels(val_df).rarer == 0:
        return fit_boosted(train_df, params)
    model, best_round = boost_with_early_stopping(train_df, val_df, params, patience)
    return None if model is None else model.first(best_round)


def boost_with_early_stopping(
    train_df: DataFrame, val_df: DataFrame, params: BoostingParams, patience: int
) -> tuple[BoostedModel | None, int]:
    """Return the untruncated model and the first round with the best validation AUC.

    New trees are evaluated in one batch, and only once `patience` could have been exhausted.
    """
    aucs, best_round = [], 1
    with closing(boost([train_df], [Fit(0, params)])) as rounds:
        for (model,) in rounds:
            if model is None:
                break
            if model.trees >= max(min(best_round + patience, params.n_estimators), 1):
                metrics_df = model.evaluate_stages(
                    val_df, range(len(aucs) + 1, model.trees + 1)
                )
                curve = metrics_df.select("trees", "auc").collect()
                aucs += [auc for _, auc in sorted(curve)]
                best_round = find_best_stage(aucs, patience)
                if model.trees >= best_round + patience:
                    break
    return model, best_round


def train_calibrated(
    train_df: DataFrame, val_df: DataFrame, params: BoostingParams = CALIBRATED_PARAMS
) -> TrainingResult:
    """Fit the three calibrated ensembles."""
    return evaluate_model("Calibrated trees", fit_calibrated(train_df, params), val_df)


def find_best_stage(
    scores: Sequence[float], patience: int = EARLY_STOPPING_ROUNDS
) -> int | None:
    """Return the first stage (1-based) with the best score seen before early stopping."""
    best_stage = None
    for stage, value in enumerate(scores, start=1):
        if best_stage is None or value > scores[best_stage - 1]:
            best_stage = stage
        elif stage - best_stage >= patience:
            break
    return best_stage


def compute_learning_curve(
    train_df: DataFrame, val_df: DataFrame, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute training and validation log loss and AUC after each boosting round.

    The result is empty unless both sets contain both classes.
    """
    model = fit_boosted(train_df, params) if count_labels(val_df).rarer else None
    if model is None:
        return create_local_df(train_df.sparkSession, [], _CURVE_SCHEMA)

    def evaluate_split(df: DataFrame, split: str) -> DataFrame:
        return model.evaluate_stages(df, range(1, model.trees + 1)).select(
            F.col("trees").alias("boost_round"),
            *(
                F.col(metric).alias(f"{split}_{metric}")
                for metric in ("games", "log_loss", "auc")
            ),
        )

    curves_df = materialize(
        evaluate_split(train_df, "train").join(
            evaluate_split(val_df, "val"), "boost_round"
        )
    )
    best_round = curves_df.orderBy(F.desc("val_auc"), "boost_round").first()[
        "boost_round"
    ]
    return curves_df.select(
        "boost_round",
        "train_games",
        "val_games",
        *(
            f"{split}_{metric}"
            for split in ("train", "val")
            for metric in ("log_loss", "auc")
        ),
        (F.col("boost_round") == best_round).alias("is_best"),
    )


def ablate_groups(train_df: DataFrame, val_df: DataFrame) -> DataFrame:
    """Evaluate the logistic baseline with all features and with each feature group dropped.

    Metrics are computed on the validation set. A positive `log_loss_change` means that the dropped
    group improves the model. The result is empty unless both sets contain both classes.
    """
    feature_sets = {
        group: [name for name in FEATURE_NAMES if name not in dropped]
        for group, dropped in {"none": (), **FEATURE_GROUPS}.items()
    }
    has_both_classes = count_labels(val_df).rarer > 0
    models = (
        fit_feature_sets(train_df, list(feature_sets.values()))
        if has_both_classes
        else []
    )
    if not models:
        return create_local_df(train_df.sparkSession, [], _ABLATION_SCHEMA)

    variants = (
        F.struct(
            F.lit(group).alias("dropped_group"),
            F.lit(len(feature_names)).alias("feature_count"),
            *model.folded(),
        )
        for (group, feature_names), model in zip(
            feature_sets.items(), models, strict=True
        )
    )
    variants_df = val_df.select("*", F.inline(F.array(*variants)))
    group_cols = ["dropped_group", "feature_count"]
    metrics_df = materialize(
        evaluate(variants_df.withColumn(PROBABILITY, linear_probability()), group_cols)
    )
    baseline_loss = (
        metrics_df.filter(F.col("dropped_group") == "none").select("log_loss").scalar()
    )
    return metrics_df.select(*group_cols, "log_loss", "auc").withColumn(
        "log_loss_change", F.col("log_loss") - baseline_loss
    )
