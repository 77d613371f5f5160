"""Generate similarity join candidates with Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each repetition starts with all texts in one bucket. A bucket samples `1 / threshold` tokens on
average and, for each one, is split into groups of texts that share it. A pair at the threshold is
therefore expected to share one bucket at every depth, while less similar pairs are quickly
separated. Buckets are split until they are small enough for brute force, and repetitions are added
until the target recall is reached.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.llm.arrays import as_matrix, merge_labels, run_offsets
from rinkside.llm.batches import Batches, Columns, map_partitions, rebatch_by_key
from rinkside.llm.frames import aggregate_by_key, uniform
from rinkside.llm.shingles import NUM_PERMUTATIONS
from rinkside.session import materialize

EXPECTED_DEPTH = 8
TOKEN_BYTES = 4
# Fraction of the false negative budget allocated to sketch-based filtering.
SKETCH_ERROR_SHARE = 0.1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding pairs at or above `threshold` with probability at least `recall`."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 512

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.least_agreement
        ):
            raise ValueError(
                f"no recall of {self.recall} can be had at {self.threshold}"
            )

    @cached_property
    def agreement_odds(self) -> np.ndarray:
        """Binomial distribution of the number of matching samples for a pair at the threshold."""
        matches = np.arange(NUM_PERMUTATIONS + 1)
        coefficients = np.array(
            [math.comb(NUM_PERMUTATIONS, n) for n in matches], float
        )
        return (
            coefficients
            * self.threshold**matches
            * (1 - self.threshold) ** (NUM_PERMUTATIONS - matches)
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching samples for two texts to be a candidate pair."""
        error_budget = SKETCH_ERROR_SHARE * (1 - self.recall)
        return int(np.searchsorted(np.cumsum(self.agreement_odds), error_budget))

    def recall_after(self, depths: list[int]) -> float:
        """Return a lower bound on recall at the threshold after repetitions of the given depths."""
        match_rate = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_missed = np.ones(NUM_PERMUTATIONS + 1)
        for depth in depths:
            p_separated = np.zeros(NUM_PERMUTATIONS + 1)
            for _ in range(depth):
                p_branch_miss = 1 - match_rate * (1 - p_separated)
                p_separated = p_branch_miss**branches * (
                    1 - p_extra_branch + p_extra_branch * p_branch_miss
                )
            p_missed *= p_separated
        return float(
            (self.agreement_odds * (1 - p_missed))[self.least_agreement :].sum()
        )


def find_cells(texts: DataFrame, config: SearchConfig) -> DataFrame:
    """Return rows of `text_id` and `leader` such that similar texts share a leader.

    `texts` has a unique `text_id`, its sampled `tokens`, and a `sketch` with one byte per token.
    Each cell (a group of candidates) is stored as one row per text, never one per pair.
    """
    cell_dfs, depths = [], []
    while config.recall_after(depths) < config.recall:
        assumed_depth = [max(depths, default=EXPECTED_DEPTH)]
        num_repetitions = next(
            n
            for n in count()
            if config.recall_after(depths + assumed_depth * n) > config.recall
        )
        cells, depth = _run_repetitions(
            texts, range(len(depths), len(depths) + num_repetitions), config
        )
        cell_dfs.append(cells)
        depths += [depth] * num_repetitions
        log.info(
            "%d runs, depth %d: recall %.5f",
            len(depths),
            depth,
            config.recall_after(depths),
        )
    return reduce(DataFrame.union, cell_dfs).distinct()


def _run_repetitions(
    texts: DataFrame, repetitions: range, config: SearchConfig
) -> tuple[DataFrame, int]:
    """Run the repetitions together and return their cells and the maximum bucket depth."""
    roots = texts.withColumn(
        "path", F.explode(F.sequence(F.lit(repetitions[0]), F.lit(repetitions[-1])))
    )
    first_level = _split_buckets(roots, "tokens", TOKEN_BYTES, config).select(
        "path", "text_id"
    )
    # Most texts are in singleton buckets after one split, so drop those before joining sketches.
    buckets = _drop_singleton_buckets(first_level, F.lit(False)).join(
        texts.select("text_id", "sketch"), "text_id"
    )
    is_small = F.col("size") <= config.bucket_limit

    levels = []
    while True:
        levels.append(materialize(buckets))
        buckets_to_split = levels[-1].filter(~is_small & ~F.col("dense"))
        if buckets_to_split.isEmpty():
            break
        children = _split_buckets(buckets_to_split, "sketch", 1, config).select(
            "path", "text_id", "sketch"
        )
        buckets = _drop_singleton_buckets(
            materialize(children), _is_dense_bucket(config)
        )

    all_buckets = reduce(DataFrame.unionByName, levels)
    small_buckets = all_buckets.filter(is_small).select("path", "text_id", "sketch")
    brute_force_cells = map_partitions(
        small_buckets.repartition("path").sortWithinPartitions("path", "text_id"),
        lambda batches: _brute_force(batches, config.least_agreement),
        "text_id bigint, leader bigint",
    )
    dense_cells = all_buckets.filter(~is_small & F.col("dense")).select(
        "text_id", "leader"
    )
    return brute_force_cells.union(dense_cells), len(levels)


def _split_buckets(
    buckets: DataFrame, tokens_col: str, token_bytes: int, config: SearchConfig
) -> DataFrame:
    """Emit one row per text and sampled token, with `path` identifying the child bucket."""
    num_branches = F.floor(1 / config.threshold + uniform("path"))
    token_index = F.pmod(F.xxhash64("path", "branch"), F.lit(NUM_PERMUTATIONS)).cast(
        "int"
    )
    token = F.substring(tokens_col, token_index * token_bytes + 1, token_bytes)
    branched = buckets.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), num_branches))
    )
    return branched.withColumn("path", F.xxhash64("path", "branch", token))


def _drop_singleton_buckets(members: DataFrame, is_dense: Column) -> DataFrame:
    """Drop single-member buckets and add each bucket's `size`, `leader` and `dense` flag."""
    aggs = (
        F.count("*").alias("size"),
        F.min("text_id").alias("leader"),
        is_dense.alias("dense"),
    )
    return members.join(
        aggregate_by_key(members, "path", *aggs).filter("size > 1"), "path"
    )


def _is_dense_bucket(config: SearchConfig) -> Column:
    """Check whether a bucket is oversized and two random members have similar sketches.

    Splitting would barely shrink such a bucket, so it becomes a single cell. The expected number
    of pairs compared then equals the number of similar pairs in the bucket.
    """
    sample_key = F.xxhash64("path", "text_id")
    left = F.min_by("sketch", sample_key)
    right = F.max_by("sketch", sample_key)
    matches = F.filter(
        F.sequence(F.lit(1), F.lit(NUM_PERMUTATIONS)),
        lambda position: F.substring(left, position, 1)
        == F.substring(right, position, 1),
    )
    return (F.count("*") > config.bucket_limit) & (
        F.size(matches) >= config.least_agreement
    )


def _brute_force(batches: Batches, min_matches: int) -> Iterator[Columns]:
    """Compare all pairs of sketches in each bucket and merge similar texts into cells."""
    for batch in rebatch_by_key(batches, "path"):
        ids = batch["text_id"].to_numpy()
        sketches = as_matrix(batch["sketch"], np.uint8)
        offsets = run_offsets(batch["path"].to_numpy())
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        rows = np.arange(len(batch))
        labels = np.arange(len(batch))
        for distance in range(1, np.diff(offsets).max()):
            rows = rows[rows + distance < bucket_ends[rows]]
            matches = (sketches[rows] == sketches[rows + distance]).sum(
                axis=1, dtype=np.uint8
            )
            similar_rows = rows[matches >= min_matches]
            merge_labels(labels, similar_rows, similar_rows + distance)
        has_match = np.bincount(labels)[labels] > 1
        yield ids[has_match], ids[labels[has_match]]
