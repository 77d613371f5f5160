"""Logistic regression baseline with standardized features and an L2 penalty.

The standings features are nearly collinear, so first-order solvers need hundreds of passes over
the examples. With 97 features the Hessian is small, and Newton's method converges in about six
passes. Each pass is one Spark aggregation, shared by all the feature sets being fitted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.models.examples import count_labels
from rinkside.models.linear import folded_literal, linear_probability
from rinkside.operators.metrics import PROBABILITY
from rinkside.session import create_local_df

MAX_PASSES = 1000
# A fit has converged when a full Newton step would lower its objective by less than this fraction.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients on `(feature - center) / spread`, with all arrays in catalogue order."""

    center: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def folded(self) -> list[Column]:
        slopes = self.coefficients / self.spread
        return folded_literal(self.intercept - slopes @ self.center, slopes)

    def score(self, examples: DataFrame) -> DataFrame:
        input_df = examples.select("*", *self.folded())
        return input_df.withColumn(PROBABILITY, linear_probability()).drop(
            "bias", "slopes"
        )


def rank_coefficients(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return each feature's scaling and coefficient, ranked by absolute coefficient.

    The result is empty if `model` is None.
    """
    rows = []
    if model is not None:
        ranked_indices = np.lexsort((FEATURE_NAMES, -np.abs(model.coefficients)))
        feature_stats = np.column_stack(
            [model.center, model.spread, model.coefficients]
        ).tolist()
        for rank, index in enumerate(ranked_indices, start=1):
            rows.append(
                (FEATURE_NAMES[index], *feature_stats[index], model.intercept, rank)
            )
    return create_local_df(
        spark,
        rows,
        "feature string, center double, spread double, coefficient double, intercept double, "
        "place int",
    )


@dataclass
class _FitState:
    """The state of a fit in progress. `weights` holds the 97 coefficients, then the intercept."""

    free: np.ndarray
    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(len(FEATURE_NAMES) + 1)
    )
    step: np.ndarray = field(default_factory=lambda: np.zeros(len(FEATURE_NAMES) + 1))
    objective: float = np.inf
    done: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.weights + self.step

    def advance(self, hessian: np.ndarray, gradient: np.ndarray, loss: float) -> None:
        """Accept the trial weights and compute the next Newton step.

        If the objective worsens beyond the tolerance, backtrack by halving the step instead.
        """
        penalty_mask = np.append(np.ones(len(FEATURE_NAMES)), 0.0)
        objective = loss + (penalty_mask * self.trial**2).sum() / 2
        if not objective <= self.objective * (1 + TOLERANCE):
            self.step = self.step / 2
            return
        self.weights, self.objective = self.trial, objective
        gradient = gradient + penalty_mask * self.weights
        penalized_hessian = (hessian + np.diag(penalty_mask))[
            np.ix_(self.free, self.free)
        ]
        self.step = np.zeros_like(self.weights)
        self.step[self.free] = -np.linalg.solve(penalized_hessian, gradient[self.free])
        self.done = -(gradient @ self.step) / 2 < TOLERANCE * objective


def fit_logistic(examples: DataFrame) -> LogisticModel | None:
    """Minimize the total log loss plus half the sum of squared coefficients.

    Return None unless both classes are present.
    """
    models = fit_feature_sets(examples, [FEATURE_NAMES])
    return models[0] if models else None


def fit_feature_sets(
    examples: DataFrame, feature_sets: Sequence[Sequence[str]]
) -> list[LogisticModel]:
    """Fit one model per feature set, fixing the coefficients of all other features at 0.

    Return an empty list unless both classes are present.
    """
    if count_labels(examples).rarer == 0:
        return []
    summarizer = Summarizer.metrics("mean", "variance", "min", "max", "count")
    (summary,) = examples.select(
        summarizer.summary(array_to_vector("features"))
    ).first()
    center = summary["mean"].toArray()
    num_rows = summary["count"]
    has_variance = summary["min"].toArray() < summary["max"].toArray()
    scale = np.where(
        has_variance,
        np.sqrt(summary["variance"].toArray() * (num_rows - 1) / num_rows),
        1.0,
    )

    fits = [
        _FitState(np.append(has_variance & np.isin(FEATURE_NAMES, names), True))
        for names in feature_sets
    ]
    for _ in range(MAX_PASSES):
        active = [fit for fit in fits if not fit.done]
        if not active:
            return [
                LogisticModel(center, scale, f.trial[:-1], float(f.trial[-1]))
                for f in fits
            ]
        loss_terms = _aggregate_loss_terms(
            examples, center, scale, np.array([fit.trial for fit in active])
        )
        for fit, terms in zip(active, loss_terms, strict=True):
            fit.advance(hessian=terms[:-2], gradient=terms[-2], loss=terms[-1, 0])
    raise RuntimeError(f"the logistic fit did not converge in {MAX_PASSES} passes")


def _aggregate_loss_terms(
    examples: DataFrame,
    center: np.ndarray,
    scale: np.ndarray,
    trial_weights: np.ndarray,
) -> np.ndarray:
    """Return one matrix per trial, stacking the log loss's Hessian, gradient and value as rows."""
    num_trials, num_weights = trial_weights.shape
    shape = (num_trials, num_weights + 2, num_weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            values = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), num_weights - 1)
            )
            inputs = np.column_stack([(values - center) / scale, np.ones(len(batch))])
            labels = batch["home_win"].to_numpy(zero_copy_only=False)
            for terms, logits in zip(sums, trial_weights @ inputs.T, strict=True):
                softplus = np.logaddexp(0, logits)
                probabilities = np.exp(logits - softplus)
                terms[:-2] += (
                    inputs.T * (probabilities * (1 - probabilities))
                ) @ inputs
                terms[-2] += (probabilities - labels) @ inputs
                terms[-1, 0] += (softplus - labels * logits).sum()
        flat = sums.reshape(-1, num_weights)
        yield pa.record_batch({"line": np.arange(len(flat)), "sums": list(flat)})

    totals = (
        examples.select("features", "home_win")
        .mapInArrow(sum_partition, "line bigint, sums array<double>")
        .groupBy("line")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
        .collect()
    )
    sums_by_row = dict(totals)
    return np.array(
        [sums_by_row[i].toArray() for i in range(len(sums_by_row))]
    ).reshape(shape)
