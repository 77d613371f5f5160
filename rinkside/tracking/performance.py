"""Performance reports on effective predictions (one row per model and game, with the outcome)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.functions.probability import confidence, is_correct, log_loss
from rinkside.operators.metrics import PROBABILITY, evaluate
from rinkside.session import materialize

RECENT_DAYS = 30
TOP_PREDICTIONS = 20
CONFIDENCE_BINS = 10
# A month is reported only if its game count exceeds this threshold.
MIN_MONTH_GAMES = 50

METRIC_COLUMNS = ("games", "accuracy", "log_loss", "auc")


def _is_correct() -> Column:
    return is_correct(F.col(PROBABILITY), F.col("home_win"))


def _loss() -> Column:
    return log_loss(F.col(PROBABILITY), F.col("home_win"))


def by_season(predictions: DataFrame, *keys: str) -> DataFrame:
    return evaluate(predictions, [*keys, "season"]).select(
        *keys, "season", *METRIC_COLUMNS
    )


def scores_by_month(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute metrics per calendar month across all years, omitting months with too few games."""
    metrics = evaluate(
        predictions.withColumn("game_month", F.month("game_date")),
        [*keys, "game_month"],
    )
    return metrics.filter(F.col("games") > MIN_MONTH_GAMES).select(
        *keys, "game_month", *METRIC_COLUMNS
    )


def with_mean_accuracy(period_metrics: DataFrame) -> DataFrame:
    """Add `mean_accuracy`, each model's unweighted mean accuracy across periods."""
    model_window = Window.partitionBy("model_id")
    return period_metrics.withColumn(
        "mean_accuracy", F.avg("accuracy").over(model_window)
    )


def accuracy_by_confidence(predictions: DataFrame) -> DataFrame:
    """Compute expected and actual accuracy per model in ten equal-width confidence bins."""
    probability = F.col(PROBABILITY)
    bin_number = F.floor(CONFIDENCE_BINS * confidence(probability)).cast("int")
    return predictions.groupBy(
        "model_id",
        F.least(bin_number, F.lit(CONFIDENCE_BINS - 1)).alias("confidence_bin"),
    ).agg(
        F.count("*").alias("games"),
        F.avg(confidence(probability)).alias("mean_confidence"),
        F.avg(F.greatest(probability, 1 - probability)).alias("expected_accuracy"),
        F.avg(_is_correct().cast("int")).alias("accuracy"),
    )


def most_confident(predictions: DataFrame, top: int = TOP_PREDICTIONS) -> DataFrame:
    """Return each model's `top` most confident predictions.

    Each map task shuffles only its local top rows per model.
    """
    confidence_col = confidence(F.col(PROBABILITY))
    rank_window = Window.partitionBy("model_id").orderBy(
        confidence_col.desc(), "game_id"
    )
    return predictions.select(
        "model_id",
        F.row_number().over(rank_window).alias("place"),
        "game_id",
        F.col("home_team_name").alias("home_team"),
        F.col("away_team_name").alias("away_team"),
        PROBABILITY,
        confidence_col.alias("prediction_confidence"),
        "home_win",
        _is_correct().alias("correct"),
    ).filter(F.col("place") <= top)


def daily_scores(predictions: DataFrame) -> DataFrame:
    """Compute `games` and `correct` counts and mean `log_loss` per model and `game_day`."""
    return predictions.groupBy(
        "model_id", F.col("game_date").cast("date").alias("game_day")
    ).agg(
        F.count("*").alias("games"),
        F.count_if(_is_correct()).alias("correct"),
        F.avg(_loss()).alias("log_loss"),
    )


def trailing_scores(predictions: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Compute rolling metrics per model over the `days` calendar days ending on each game day."""
    window = (
        Window.partitionBy("model_id")
        .orderBy(F.unix_date("game_day"))
        .rangeBetween(1 - days, 0)
    )
    game_count = F.sum("games").over(window)
    return daily_scores(predictions).select(
        "model_id",
        "game_day",
        game_count.alias("games"),
        (F.sum("correct").over(window) / game_count).alias("accuracy"),
        (F.sum(F.col("log_loss") * F.col("games")).over(window) / game_count).alias(
            "log_loss"
        ),
    )


def compare_model_pairs(predictions: DataFrame) -> DataFrame:
    """Compare each pair of models on the games that both predicted.

    Only individual predictions are shuffled: the self-join generates a game's pairs in the same
    task that aggregates them by model pair. Adaptive query execution can split skewed games.
    """
    scores = materialize(
        predictions.select("game_id", "model_id", _is_correct(), _loss())
    )
    scores_a, scores_b = (
        scores.toDF("game_id", f"model_{s}", f"right_{s}", f"loss_{s}") for s in "ab"
    )
    correct_a = F.col("right_a")
    correct_b = F.col("right_b")
    return (
        scores_a.join(scores_b.hint("merge"), "game_id")
        .filter("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if(correct_a & correct_b).alias("both_right"),
            F.count_if(correct_a & ~correct_b).alias("only_a_right"),
            F.count_if(~correct_a & correct_b).alias("only_b_right"),
            F.avg("loss_a").alias("log_loss_a"),
            F.avg("loss_b").alias("log_loss_b"),
        )
    )
