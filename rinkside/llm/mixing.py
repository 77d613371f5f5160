"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Targets are set per column, such as source, language and topic. Spark sums the tokens in each cell
(a combination of those columns' values). Cell weights are raked to each column's targets in turn
until they converge, and documents are then sampled using their cell's weight. Small cell tables
are raked in memory and large ones with distributed joins. Both give the same result, so column
cardinality is not limited.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.llm.frames import join_lookup, aggregate_by_key, uniform
from rinkside.session import broadcast_if_small, create_local_df, materialize

KEEP_SHARE = 0.5
MAX_LOCAL_CELLS = 500_000
MAX_SWEEPS = 1000
MAX_WEIGHT = 1e9
TOLERANCE = 1e-7

Target = Mapping[Any, float] | DataFrame
Targets = Mapping[str, Target]
# Each cell's levels and `probability`, and the maximum target error as a share of the mixture.
RakingResult = tuple[DataFrame, float]

log = logging.getLogger(__name__)


def compute_tempered_targets(
    df: DataFrame, columns: Sequence[str], exponent: float = 0.5
) -> dict[str, DataFrame]:
    """Compute target shares proportional to each value's total `tokens` raised to `exponent`.

    An exponent of 1 preserves the distribution and 0 makes it uniform. Returns a DataFrame of
    `value` and `share` per column, with one row for every value that has tokens.
    """
    targets = {}
    for column in columns:
        sizes_df = df.groupBy(F.col(column).alias("value")).agg(
            F.sum(_token_count()).alias("size")
        )
        weights_df = sizes_df.filter("size > 0").select(
            "value", F.pow("size", exponent).alias("power")
        )
        # Sum as decimals so that the result does not depend on row order.
        total = weights_df.agg(
            F.sum(F.col("power").cast("decimal(38,12)")).cast("double")
        ).scalar()
        targets[column] = weights_df.select(
            "value", (F.col("power") / total).alias("share")
        )
    return targets


def sample_mixture(
    df: DataFrame,
    targets: Targets,
    keep_share: float = KEEP_SHARE,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling `probability`, a `sampled` flag and `target_miss` to each row.

    In expectation, the sample contains `keep_share` of all `tokens`, distributed according to
    `targets`. Each column's target gives a share per value, as a mapping or a DataFrame of `value`
    and `share`. Null is treated as a regular value. Values missing from a mapping split the
    remaining share, while values missing from a DataFrame get none.

    Sampling is without replacement: a value with too few tokens is kept in full, and the shortfall
    is redistributed to the others. If targets conflict, the last column takes precedence.
    `target_miss` is the maximum target error in the final iteration, as a share of the mixture.
    It is the same in every row, and at most `TOLERANCE` if all targets are met.

    Sampling hashes `seed` and the `keys` columns, so it is deterministic and duplicate rows get the
    same result. Null or negative `tokens` count as 0, and the input may be empty. All rows and
    columns are preserved, except that the three added columns replace any of the same name.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "give at least one target, and a keep_share above 0 and at most 1"
        )
    levels = {
        f"level_{i}": _encode_level(column, targets[column])
        for i, column in enumerate(targets)
    }
    by_cell = df.groupBy(*(level.alias(name) for name, level in levels.items()))
    cells_df = by_cell.agg(F.sum(_token_count()).cast("double").alias("tokens"))
    for name, column in zip(levels, targets, strict=True):
        shares_df = _get_target_shares(df, column, targets[column]).filter("share > 0")
        cells_df = cells_df.join(shares_df.toDF(name, f"{name}_share"), name, "left")
    cells_df = materialize(cells_df.fillna(0))
    if cells_df.count() <= MAX_LOCAL_CELLS:
        lookup_df, max_error = _rake_in_memory(cells_df, list(levels), keep_share)
    else:
        lookup_df, max_error = _rake_distributed(cells_df, list(levels), keep_share)
    if max_error > TOLERANCE:
        log.warning(
            "the targets cannot all be met; one is off by %.2g of the mix", max_error
        )

    draw = uniform(F.lit(seed), *(F.col("row")[key] for key in keys))
    new_columns = {
        "probability": F.col("probability"),
        "sampled": draw < F.col("probability"),
    }
    return join_lookup(
        df,
        levels,
        broadcast_if_small(lookup_df),
        **new_columns,
        target_miss=F.lit(max_error),
    )


def rake(
    levels: np.ndarray,
    tokens: np.ndarray,
    shares: Sequence[np.ndarray],
    keep_share: float,
) -> tuple[np.ndarray, float]:
    """Return each cell's sampling probability and the maximum target error.

    A probability is the product of one factor per column, capped at 1. Cell `i` has `tokens[i]`
    tokens and level `levels[c, i]` in column `c`. `shares[c]` gives the target share of sampled
    tokens for each level of that column.
    """
    capacities = [
        np.bincount(codes, tokens, len(s))
        for codes, s in zip(levels, shares, strict=True)
    ]
    is_eligible = np.all(
        [s[codes] > 0 for codes, s in zip(levels, shares, strict=True)], axis=0
    )
    budget = min(keep_share * tokens.sum(), tokens[is_eligible].sum())
    quotas = [
        _allocate_budget(s, capacity, budget) for s, capacity in zip(shares, capacities)
    ]

    weights = keep_share * is_eligible
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for codes, quota in zip(levels, quotas, strict=True):
            marginal = np.bincount(codes, tokens * np.minimum(weights, 1), len(quota))
            max_error = max(max_error, np.abs(marginal - quota).max())
            factors = np.divide(
                quota, marginal, out=np.ones(len(quota)), where=marginal > 0
            )
            weights = (
                np.clip(weights * factors[codes], 1 / MAX_WEIGHT, MAX_WEIGHT)
                * is_eligible
            )
        if max_error <= TOLERANCE * budget:
            break
    return np.minimum(weights, 1), float(max_error / (budget or 1))


def _allocate_budget(
    shares: np.ndarray, capacity: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the token budget in proportion to `shares`, capping each level at its capacity."""
    is_capped = np.zeros(len(shares), bool)
    while True:
        remaining = budget - capacity[is_capped].sum()
        uncapped_share = shares[~is_capped].sum()
        quota = np.where(
            is_capped, capacity, remaining * shares / (uncapped_share or 1)
        )
        if not (quota > capacity).any():
            return quota
        is_capped |= quota > capacity


def _rake_in_memory(
    cells_df: DataFrame, names: list[str], keep_share: float
) -> RakingResult:
    """Rake a small cell table on the driver to avoid running a Spark job per step."""
    table = cells_df.toArrow().sort_by([(name, "ascending") for name in names])
    levels = []
    shares = []
    probabilities = np.empty(0)
    max_error = 0.0
    for name in names:
        _, first_indices, codes = np.unique(
            table[name].to_numpy(), return_index=True, return_inverse=True
        )
        levels.append(codes)
        shares.append(table[f"{name}_share"].to_numpy()[first_indices])
    if len(table):
        probabilities, max_error = rake(
            np.array(levels), table["tokens"].to_numpy(), shares, keep_share
        )
    lookup_table = table.select(names).append_column(
        "probability", pa.array(probabilities)
    )
    return cells_df.sparkSession.createDataFrame(lookup_table), max_error


def _rake_distributed(
    cells_df: DataFrame, names: list[str], keep_share: float
) -> RakingResult:
    """Rake a cell table of any size in Spark, using the same algorithm as `rake`."""
    tokens, weight = F.col("tokens"), F.col("weight")
    is_eligible = reduce(and_, (F.col(f"{name}_share") > 0 for name in names)).cast(
        "double"
    )
    total_tokens, eligible_tokens = cells_df.agg(
        F.sum(tokens), F.sum(tokens * is_eligible)
    ).first()
    budget = min(keep_share * total_tokens, eligible_tokens)
    quota_dfs = [_allocate_budget_distributed(cells_df, name, budget) for name in names]
    cells_df = cells_df.select(
        *names, tokens, (keep_share * is_eligible).alias("weight")
    )
    for name, quota_df in zip(names, quota_dfs, strict=True):
        cells_df = cells_df.join(quota_df, name)

    probability = F.least(weight, F.lit(1.0))
    marginal = F.col("drawn")
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for name in names:
            sums_df = aggregate_by_key(
                cells_df, name, F.sum(tokens * probability).alias("drawn")
            )
            quota = F.col(f"{name}_goal")
            scaled = weight * F.when(marginal > 0, quota / marginal).otherwise(1.0)
            clipped = F.least(
                F.greatest(scaled, F.lit(1 / MAX_WEIGHT)), F.lit(MAX_WEIGHT)
            )
            # A materialized cache has exact size statistics; each join would square an estimate.
            joined_df = cells_df.join(sums_df, name).cache()
            max_error = max(
                max_error, joined_df.agg(F.max(F.abs(marginal - quota))).first()[0]
            )
            new_weight = F.when(weight > 0, clipped).otherwise(0.0)
            cells_df = materialize(
                joined_df.withColumn("weight", new_weight).drop("drawn")
            )
            joined_df.unpersist()
        if max_error <= TOLERANCE * budget:
            break
    return cells_df.select(*names, probability.alias("probability")), max_error / (
        budget or 1
    )


def _allocate_budget_distributed(
    cells_df: DataFrame, name: str, budget: float
) -> DataFrame:
    """Return each level's token quota as a DataFrame, matching `_allocate_budget`."""
    share, capacity = F.col("share"), F.col("supply")
    aggregates = F.max(f"{name}_share").alias("share"), F.sum("tokens").alias("supply")
    levels_df = materialize(aggregate_by_key(cells_df, name, *aggregates))
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = rate * share > capacity
        n_capped, capped_tokens, uncapped_share = levels_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, share)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_share:
            return levels_df.select(
                name, F.least(rate * share, capacity).alias(f"{name}_goal")
            )
        rate = max(rate, (budget - (capped_tokens or 0)) / uncapped_share)
        prev_n_capped = n_capped


def _token_count() -> Column:
    return F.greatest(F.col("tokens").cast("bigint"), F.lit(0))


def _encode_level(column: str, target: Target) -> Column:
    """Encode a value as its hash or, for a mapping target, its index (unlisted values last)."""
    if isinstance(target, DataFrame):
        return F.xxhash64(column)
    index_exprs = (
        F.when(F.col(column).eqNullSafe(value), i) for i, value in enumerate(target)
    )
    return F.coalesce(*index_exprs, F.lit(len(target)))


def _get_target_shares(df: DataFrame, column: str, target: Target) -> DataFrame:
    """Return the target `share` for each encoded `level` of a column."""
    if isinstance(target, DataFrame):
        value = F.col("value").cast(df.select(column).schema[0].dataType)
        return target.groupBy(F.xxhash64(value).alias("level")).agg(
            F.sum("share").alias("share")
        )
    remaining_share = 1 - sum(target.values())
    shares = map(
        float, [*target.values(), remaining_share if remaining_share > TOLERANCE else 0]
    )
    return create_local_df(
        df.sparkSession, enumerate(shares), "level int, share double"
    )
