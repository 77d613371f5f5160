"""Sigmoid calibration (Platt, 1999), fitted for all groups of scored rows at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.functions.probability import sigmoid
from rinkside.session import materialize

MAX_PASSES = 100
# A fit has converged when a full Newton step would lower its mean loss by less than this.
TOLERANCE = 1e-13
# Optimizer state is about 150 bytes per group.
MAX_BROADCAST_GROUPS = 100_000

# The mean loss, gradient and Hessian at the candidate parameters.
_SUMS = ("loss", "g_slope", "g_bias", "h_slope", "h_mixed", "h_bias")


def fit_sigmoids(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit `cal_a` and `cal_b` in 1 / (1 + exp(cal_a * p + cal_b)) for each group.

    The input needs `home_win` and `home_win_probability` (p). With W home wins and L other games,
    the targets are smoothed to (W + 1) / (W + 2) and 1 / (L + 2) to keep the optimum finite.
    `objective` is the minimum mean log loss against them. Groups with `constant` p get `cal_a` 0.

    Each Newton iteration runs a single aggregation over all unconverged groups.
    """
    home_win = F.col("home_win")
    points_df = materialize(
        scored_df.groupBy(*group_cols, F.col("home_win_probability").alias("p")).agg(
            F.count("*").alias("rows"), F.count_if(home_win).alias("wins")
        )
    )
    fits_df = materialize(_initialize_fits(points_df, group_cols))
    agg_exprs = _candidate_aggregates()
    next_state = _next_state()
    for _ in range(MAX_PASSES):
        active_df = fits_df.filter("NOT state.done")
        active_count = active_df.count()
        if active_count == 0:
            return _extract_calibrations(fits_df, group_cols)
        if active_count <= MAX_BROADCAST_GROUPS:
            active_df = F.broadcast(active_df)
        evaluated_df = (
            points_df.join(active_df, list(group_cols))
            .groupBy(*fits_df.columns)
            .agg(*agg_exprs)
        )
        updated_df = evaluated_df.withColumn("state", next_state).select(
            *fits_df.columns
        )
        fits_df = materialize(updated_df.unionByName(fits_df.filter("state.done")))
    raise RuntimeError(f"sigmoid calibration did not converge in {MAX_PASSES} passes")


def _optimizer_state(slope, bias, loss, slope_step, bias_step, converged) -> Column:
    """Build the state struct: best parameters so far (on standardized p), loss and next step."""
    names = ("slope", "bias", "loss", "slope_step", "bias_step", "done")
    values = (slope, bias, loss, slope_step, bias_step, converged)
    return F.struct(
        *(F.lit(value).alias(name) for name, value in zip(names, values, strict=True))
    )


def _initialize_fits(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    games = F.sum("rows")
    home_wins = F.sum("wins")
    p_range = F.max("p") - F.min("p")
    prior_log_odds = F.log((home_wins + 1) / (games - home_wins + 1))
    return points_df.groupBy(*group_cols).agg(
        games.alias("games"),
        home_wins.alias("home_wins"),
        (p_range == 0).alias("constant"),
        (F.sum(F.col("p") * F.col("rows")) / games).alias("center"),
        F.when(p_range == 0, 1.0).otherwise(p_range).alias("spread"),
        _optimizer_state(0.0, prior_log_odds, float("inf"), 0.0, 0.0, False).alias(
            "state"
        ),
    )


def _candidate_params() -> tuple[Column, Column]:
    """Return the slope and bias after applying the group's pending step."""
    state = F.col("state")
    return state["slope"] + state["slope_step"], state["bias"] + state["bias_step"]


def _candidate_aggregates() -> list[Column]:
    games, home_wins, rows, wins = map(F.col, ("games", "home_wins", "rows", "wins"))
    targets = wins * ((home_wins + 1) / (home_wins + 2)) + (rows - wins) / (
        games - home_wins + 2
    )
    x = F.when(F.col("constant"), 0.0).otherwise(
        (F.col("p") - F.col("center")) / F.col("spread")
    )
    slope, bias = _candidate_params()
    logit = slope * x + bias
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    loss = rows * softplus - targets * logit
    residual = rows * sigmoid(logit) - targets
    curvature = rows * sigmoid(logit) * sigmoid(-logit)
    terms = (loss, residual * x, residual, curvature * x * x, curvature * x, curvature)
    return [
        F.sum(term / games).alias(name) for name, term in zip(_SUMS, terms, strict=True)
    ]


def _next_state() -> Column:
    """Accept the step and compute the next Newton step, or halve it if the loss increased."""
    loss, g_slope, g_bias, h_slope, h_mixed, h_bias = map(F.col, _SUMS)
    slope_step = F.coalesce(
        F.try_divide(
            h_mixed * g_bias - h_bias * g_slope, h_slope * h_bias - h_mixed * h_mixed
        ),
        F.lit(0.0),
    )
    bias_step = -(g_bias + h_mixed * slope_step) / h_bias
    expected_gain = -(g_slope * slope_step + g_bias * bias_step) / 2
    accepted_state = _optimizer_state(
        *_candidate_params(), loss, slope_step, bias_step, expected_gain < TOLERANCE
    )

    state = F.col("state")
    backtracked_state = state.withField(
        "slope_step", state["slope_step"] / 2
    ).withField("bias_step", state["bias_step"] / 2)
    return F.when(loss <= state["loss"] + TOLERANCE, accepted_state).otherwise(
        backtracked_state
    )


def _extract_calibrations(fits_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    slope, bias = _candidate_params()
    unscaled_slope = slope / F.col("spread")
    return fits_df.select(
        *group_cols,
        "games",
        "home_wins",
        "constant",
        (0 - unscaled_slope).alias("cal_a"),
        (unscaled_slope * F.col("center") - bias).alias("cal_b"),
        F.col("state.loss").alias("objective"),
    )
