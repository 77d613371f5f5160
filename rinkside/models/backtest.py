"""Out-of-time backtests: each model is tested only on examples later than its training data."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.models.boosted import fit_boosted_each
from rinkside.models.calibrated import (
    CALIBRATED_PARAMS,
    fit_calibrated,
    fit_calibrated_each,
)
from rinkside.models.examples import Model, score
from rinkside.models.params import DEFAULT_PARAMS, BoostingParams
from rinkside.models.splits import (
    Split,
    expanding_folds,
    with_time_position,
    rolling_splits,
)
from rinkside.operators.metrics import evaluate
from rinkside.reporting import log_summary
from rinkside.session import run_concurrently, materialize
from rinkside.tracking.performance import scores_by_month, by_season

_SPLIT_KEY = ("split", "train_games")
_TEST_SCORES = ("games AS test_games", "accuracy", "log_loss", "auc")


def _score_splits(
    indexed: DataFrame,
    splits: Sequence[Split],
    fit_models: Callable[[list[DataFrame]], Sequence[Model | None]],
) -> DataFrame:
    """Fit one model per split in a single batch, then score each split's train and test examples.

    The output includes `split`, `train_games` and `role`. Splits that cannot be fitted are omitted.
    """

    def score_split(split: Split, model: Model | None) -> DataFrame:
        split_cols = {
            "split": F.lit(split.number),
            "train_games": F.lit(split.boundary - split.start).cast("bigint"),
            "role": split.role,
        }
        return score(
            model, indexed.filter(split.trains | split.tests).withColumns(split_cols)
        )

    scored = map(
        score_split,
        splits,
        fit_models([indexed.filter(split.trains) for split in splits]),
    )
    return reduce(DataFrame.union, scored, score_split(Split(0, 0, 0, 0), None))


def score_validation(
    training: DataFrame,
    validation: DataFrame,
    params: BoostingParams = CALIBRATED_PARAMS,
) -> DataFrame:
    """Fit one calibrated model and score the validation set, for grouping by season or month."""
    return score(fit_calibrated(training, params), validation)


def rolling(
    examples: DataFrame, params: BoostingParams = CALIBRATED_PARAMS
) -> DataFrame:
    """Evaluate the calibrated model on each rolling split with a full (one-fifth) test window."""
    indexed, num_rows = with_time_position(examples)
    splits = [
        split
        for split in rolling_splits(num_rows, overlapping=True)
        if split.end <= num_rows
    ]
    scored = _score_splits(indexed, splits, partial(fit_calibrated_each, params=params))
    metrics = evaluate(scored.filter("role = 'test'"), _SPLIT_KEY)
    return metrics.selectExpr(*_SPLIT_KEY, *_TEST_SCORES)


def walk_forward(
    examples: DataFrame, params: BoostingParams = CALIBRATED_PARAMS
) -> DataFrame:
    """Evaluate the calibrated model on five consecutive periods, refitting before each one."""
    indexed, num_rows = with_time_position(examples)
    splits = rolling_splits(num_rows, overlapping=False)
    scored = _score_splits(indexed, splits, partial(fit_calibrated_each, params=params))
    test_predictions = materialize(scored.filter("role = 'test'"))
    periods = test_predictions.groupBy("split").agg(
        F.min("game_date").alias("test_from"), F.max("game_date").alias("test_to")
    )
    games_expr, *metric_cols = _TEST_SCORES
    return (
        evaluate(test_predictions, _SPLIT_KEY)
        .join(periods, "split")
        .selectExpr(*_SPLIT_KEY, games_expr, "test_from", "test_to", *metric_cols)
    )


def cross_validate(
    examples: DataFrame, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return test metrics and training loss for boosted trees on five expanding-window folds."""
    indexed, num_rows = with_time_position(examples)
    folds = expanding_folds(num_rows)
    scored = _score_splits(indexed, folds, partial(fit_boosted_each, params=params))
    metrics = materialize(evaluate(scored, [*_SPLIT_KEY, "role"]))
    train_loss = metrics.filter("role = 'train'").selectExpr(
        "split", "log_loss AS train_log_loss"
    )
    return (
        metrics.filter("role = 'test'")
        .join(train_loss, "split")
        .selectExpr("split AS fold", "train_games", *_TEST_SCORES, "train_log_loss")
    )


def run_all(
    training: DataFrame,
    validation: DataFrame,
    params: BoostingParams = CALIBRATED_PARAMS,
) -> DataFrame:
    """Run and log the season, month and rolling backtests, returning one summary row for each."""
    scored, rolling_metrics = run_concurrently(
        training.sparkSession,
        [
            lambda: materialize(score_validation(training, validation, params)),
            lambda: rolling(training.unionByName(validation), params),
        ],
    )
    backtests = {
        "season": by_season(scored),
        "month": scores_by_month(scored),
        "rolling": rolling_metrics.withColumnRenamed("test_games", "games"),
    }

    def summarize(name: str, result: DataFrame) -> DataFrame:
        result = materialize(result)
        log_summary(f"Backtest: {name}", result, order_by=result.columns[:1])
        return result.select(
            F.lit(name).alias("backtest"),
            F.count("*").alias("result_rows"),
            F.coalesce(F.sum("games"), F.lit(0)).alias("games"),
            F.avg("accuracy").alias("mean_accuracy"),
        )

    return reduce(DataFrame.union, (summarize(*item) for item in backtests.items()))
