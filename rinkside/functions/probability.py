"""Column expressions for predicted home win probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 2.0**-52


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def calibrate(
    probability: Column, cal_a: Column | float, cal_b: Column | float
) -> Column:
    """Apply a fitted sigmoid calibration (Platt scaling) to a probability."""
    return 1 / (1 + F.exp(cal_a * probability + cal_b))


def clip(probability: Column) -> Column:
    """Clip a probability to lie strictly between 0 and 1."""
    return F.least(F.greatest(probability, F.lit(EPSILON)), F.lit(1 - EPSILON))


def confidence(probability: Column) -> Column:
    """Return a confidence score from 0 (probability 0.5) to 1 (probability 0 or 1)."""
    return 2 * F.abs(probability - 0.5)


def is_correct(probability: Column, home_win: Column) -> Column:
    """Return whether the prediction matches the outcome; exactly 0.5 predicts an away win."""
    return (probability > 0.5) == home_win


def log_loss(probability: Column, home_win: Column) -> Column:
    """Return the negative log-likelihood of the actual outcome, clipped to stay finite."""
    return -F.log(clip(F.when(home_win, probability).otherwise(1 - probability)))


def forecast_columns(probability: Column) -> list[Column]:
    """Return the forecast output columns: home and away win probabilities and confidence."""
    return [
        probability.alias("home_win_probability"),
        (1 - probability).alias("away_win_probability"),
        confidence(probability).alias("prediction_confidence"),
    ]
