"""Per-term BM25 upper bounds and MaxScore shard pruning.

A query's `floor` is a strict lower bound on its k-th best score. Its most common terms are
non-essential as long as their cumulative upper bound does not exceed the floor: no document can
reach the top k on those terms alone. Only shards that contain one of the remaining, essential terms
need to be searched (Turtle and Flood, 1995), and only if their own bounds sum to more than the floor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Term scores are rounded up to a multiple of this so that sums are order-independent.
SCORE_UNIT = 2.0**-32


def compute_term_max_scores(
    index: DataFrame, k1: float, b: float, mean_length: float
) -> DataFrame:
    """Return the posting list `size` and unweighted score bound `peak` per `shard` and `term`."""
    posting_stats = F.inline(
        F.arrays_zip("terms", "list_sizes", "most_uses", "least_spacings")
    )
    damping = k1 * (
        (1 - b) / F.col("most_uses") + b * F.col("least_spacings") / mean_length
    )
    max_scores = index.select("shard", posting_stats).select(
        "shard", "terms", "list_sizes", (k1 + 1) / (1 + damping)
    )
    return max_scores.toDF("shard", "term", "size", "peak")


def with_essential_terms(query_terms: DataFrame) -> DataFrame:
    """Flag essential terms as `is_key`, given their `weight`, `floor`, global `peak` and `holders`.

    Also adds two per-query columns: `minor_bound`, the total bound of the non-essential terms, and
    `key_lists`, the number of essential-term posting lists across all shards, which is an upper
    bound on the number of shards to search.
    """
    query_window = Window.partitionBy("query_id")
    is_essential = F.sum(_score_upper_bound()).over(
        query_window.orderBy(F.desc("holders"), "term")
    ) > F.col("floor")
    return query_terms.withColumn("is_key", is_essential).select(
        "*",
        F.sum(F.when(F.col("is_key"), 0).otherwise(_score_upper_bound()))
        .over(query_window)
        .alias("minor_bound"),
        F.sum(F.col("holders") * F.col("is_key").cast("int"))
        .over(query_window)
        .alias("key_lists"),
    )


def find_candidate_shards(query_terms: DataFrame, max_scores: DataFrame) -> DataFrame:
    """Return the `query_id` and `shard` pairs where a document could score above the floor."""
    essential_terms = query_terms.filter("is_key").drop("peak")
    grouped = essential_terms.join(max_scores, "term").groupBy(
        "query_id", "shard", "floor", "minor_bound"
    )
    shard_bounds = grouped.agg(F.sum(_score_upper_bound()).alias("key_bound"))
    return shard_bounds.filter("key_bound + minor_bound > floor").select(
        "query_id", "shard"
    )


def _score_upper_bound() -> Column:
    """Bound a term's score, adding one unit for rounding up and one for floating-point error."""
    return F.col("weight") * F.col("peak") + 2 * SCORE_UNIT
