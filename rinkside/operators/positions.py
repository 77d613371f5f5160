"""Row numbers and ranks over groups too large for one task."""

from collections import Counter
from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.session import create_local_df, materialize


def with_position(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based `position` and the `group_size` per `by` group; `order_by` must be unique.

    Intended for a few very large groups. Rows are range-partitioned and numbered within each
    partition, and only one count per partition and group is collected to compute the offsets. The
    partitions are checkpointed so that both reads stay consistent if an executor is lost.
    """
    sorted_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range", *by).agg(F.count("*"), F.min("_serial")).collect()
    )
    group_sizes, offsets = Counter(), {}
    for partition_id, *group, count, first_row_id in sorted(
        partition_stats, key=itemgetter(0)
    ):
        offsets[partition_id, tuple(group)] = group_sizes[tuple(group)] - first_row_id
        group_sizes[tuple(group)] += count

    offsets_df = create_local_df(
        df.sparkSession,
        (
            (partition_id, *group, offset, group_sizes[group])
            for (partition_id, group), offset in offsets.items()
        ),
        f"{sorted_df.select('_range', *by).schema.toDDL()}, _shift bigint, group_size bigint",
    )
    return (
        sorted_df.join(offsets_df, ["_range", *by])
        .withColumn("position", F.col("_serial") + F.col("_shift"))
        .drop("_range", "_serial", "_shift")
    )


def with_rank(
    df: DataFrame, score: Column, by: Sequence[str], band_width: float
) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a higher (finite) `score`.

    Rows are counted per distinct score, and the counts are summed within bands of `band_width`
    and then across bands, so no task sorts a whole group.
    """
    df = df.withColumn("_score", score)
    counts_df = (
        df.groupBy(*by, "_score")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", F.floor(F.col("_score") / band_width))
    )

    def count_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(F.desc(order_by))
        return F.sum("_rows").over(window) - F.col("_rows")

    bands_df = (
        counts_df.groupBy(*by, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(*by, "_band", count_preceding(by, "_band").alias("_ahead"))
    )
    ranks_df = counts_df.join(bands_df, [*by, "_band"]).select(
        *by,
        "_score",
        (1 + F.col("_ahead") + count_preceding([*by, "_band"], "_score")).alias("rank"),
    )
    return df.join(ranks_df, [*by, "_score"]).drop("_score")
