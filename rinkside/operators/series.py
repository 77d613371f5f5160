"""Exact metrics for many prediction series on the same examples, such as a model's stages.

One row per example and series would multiply the row count by hundreds. Instead, each task counts
outcomes per distinct probability in each series and splits the sorted counts into bands, which are
shuffled as arrays. Pairs are counted within bands and across band totals, as in `evaluate`.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkside.functions.probability import EPSILON
from rinkside.operators.metrics import metrics_from_bands
from rinkside.session import ship_package

# Target number of examples per band in each series.
BAND_ROWS = 500_000
# Examples sampled per band to estimate the quantile boundaries. This only affects load balancing.
DRAWN_PER_BAND = 50
# Minimum prediction batch size; a task's last batch may be smaller.
CHUNK_ROWS = 30_000
# Target number of predictions merged per task.
TASK_FORECASTS = 4_000_000

_TIE = np.dtype([("probability", "f8"), ("wins", "i4"), ("losses", "i4")])
_BAND_SCHEMA = (
    "series bigint, _band bigint, _wins bigint, _losses bigint, _right bigint, "
    "_loss double, _pairs double"
)

# Takes a batch of examples and yields (series ID, probabilities, labels) for each series.
Forecaster = Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def evaluate_series(df: DataFrame, predict_fn: Forecaster, series: int) -> DataFrame:
    """Compute the `evaluate` metrics per series; `series` is how many `predict_fn` produces."""
    spark = df.sparkSession
    df = df.dropna(subset="home_win")
    ship_package(spark)
    num_rows = df.count()
    count_fn = partial(
        _count_outcomes, predict_fn, _compute_band_boundaries(df, num_rows, predict_fn)
    )
    counts_df = df.mapInArrow(count_fn, "series bigint, _band bigint, ties binary")
    num_tasks = max(
        math.ceil(num_rows * series / TASK_FORECASTS),
        spark.sparkContext.defaultParallelism,
    )
    grouped = counts_df.repartition(num_tasks, "series", "_band").groupBy(
        "series", "_band"
    )
    return metrics_from_bands(
        grouped.applyInArrow(_aggregate_band, _BAND_SCHEMA), ["series"]
    )


def _compute_band_boundaries(
    df: DataFrame, num_rows: int, predict_fn: Forecaster
) -> dict[int, np.ndarray]:
    """Estimate the probability boundaries between each series' bands from a sample."""
    num_bands = math.ceil(num_rows / BAND_ROWS)
    samples = defaultdict(list)
    if num_bands < 2:
        return {}
    sample_table = df.sample(
        min(num_bands * DRAWN_PER_BAND / num_rows, 1.0), 0
    ).toArrow()
    for chunk in _coalesce_batches(iter(sample_table.to_batches())):
        for series_id, probabilities, _ in predict_fn(chunk):
            if len(probabilities):
                samples[series_id].append(probabilities)
    quantiles = np.arange(1, num_bands) / num_bands
    return {
        series_id: np.quantile(np.concatenate(arrays), quantiles)
        for series_id, arrays in samples.items()
    }


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= CHUNK_ROWS:
            chunk, buffer = pa.concat_batches(buffer), []
            yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


def _count_outcomes(
    predict_fn: Forecaster,
    boundaries: Mapping[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches(batches):
        for series_id, probabilities, labels in predict_fn(chunk):
            if len(probabilities):
                counts = _count_by_probability(probabilities, labels, ~labels)
                counts = np.rec.fromarrays(counts, _TIE).view(np.ndarray)
                parts = np.split(
                    counts,
                    counts["probability"].searchsorted(boundaries.get(series_id, [])),
                )
                bands = {
                    band: part.tobytes() for band, part in enumerate(parts) if len(part)
                }
                columns = [[series_id] * len(bands), list(bands), list(bands.values())]
                yield pa.record_batch(columns, names=["series", "_band", "ties"])


def _count_by_probability(
    probabilities: np.ndarray, wins: np.ndarray, losses: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct probabilities in ascending order, with their total wins and losses."""
    sort_idx = np.argsort(probabilities)
    sorted_probs = probabilities[sort_idx]
    run_starts = np.flatnonzero(np.diff(sorted_probs, prepend=-1))
    totals = (
        np.add.reduceat(counts[sort_idx], run_starts, dtype=np.int64)
        for counts in (wins, losses)
    )
    return sorted_probs[run_starts], *totals


def _aggregate_band(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
    counts = np.frombuffer(b"".join(partials["ties"].to_pylist()), _TIE)
    probability, wins, losses = _count_by_probability(
        *(counts[name] for name in _TIE.names)
    )
    log_loss_if_won, log_loss_if_lost = -np.log(
        np.clip([probability, 1 - probability], EPSILON, 1 - EPSILON)
    )
    totals = {
        "series": key[0].as_py(),
        "_band": key[1].as_py(),
        "_wins": wins.sum(),
        "_losses": losses.sum(),
        "_right": np.where(probability > 0.5, wins, losses).sum(),
        "_loss": (wins * log_loss_if_won + losses * log_loss_if_lost).sum(),
        "_pairs": (wins * (losses.cumsum() - losses / 2)).sum(),
    }
    return pa.Table.from_pylist([totals])
