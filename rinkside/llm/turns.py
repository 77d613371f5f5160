"""Order and number the turns of arbitrarily long conversations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from rinkside.llm.frames import sanitize_text
from rinkside.session import broadcast_if_small, materialize

SEGMENT_TURNS = 1024
TURN_ORDER = ("turn", "role", "text")


class NumberedTurns(NamedTuple):
    """Numbered turns, split into single-segment conversations and longer ones (if any)."""

    short: DataFrame
    long: DataFrame | None

    def together(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)


def number_turns(turns: DataFrame, segment_size: int = SEGMENT_TURNS) -> NumberedTurns:
    """Return `conv_id`, `turn`, `role` and `text` with a zero-based `position` and `segment`.

    Rows are ordered by `turn` (nulls first), then by role and text. A null role or text becomes an
    empty string, duplicate rows each get their own position, rows with a null `conv_id` are dropped,
    and other columns are ignored. Long conversations are range-partitioned to avoid a skewed sort.
    """
    df = turns.select(
        *(F.col(name).cast("bigint").alias(name) for name in ("conv_id", "turn")),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    ).dropna(subset="conv_id")
    sizes = df.groupBy("conv_id").count()
    long_ids = materialize(sizes.filter(F.col("count") > segment_size).drop("count"))
    long_df = None
    if not long_ids.isEmpty():
        long_ids = broadcast_if_small(long_ids)
        long_df = _number_by_range(
            df.join(long_ids, "conv_id", "left_semi"), segment_size
        )
        df = df.join(long_ids, "conv_id", "left_anti")

    row_num = F.row_number().over(Window.partitionBy("conv_id").orderBy(*TURN_ORDER))
    position_cols = {
        "segment": F.lit(0).cast("bigint"),
        "position": (row_num - 1).cast("bigint"),
    }
    return NumberedTurns(df.withColumns(position_cols), long_df)


def _number_by_range(df: DataFrame, segment_size: int) -> DataFrame:
    """Number rows across range partitions.

    Range partitioning cannot split duplicates, so they are collapsed into one row with a count
    and expanded again afterwards.
    """
    counted = df.groupBy("conv_id", *TURN_ORDER).agg(F.count("*").alias("copies"))
    partitioned = counted.repartitionByRange("conv_id", *TURN_ORDER)
    partitioned = materialize(partitioned.withColumn("band", F.spark_partition_id()))
    first = "copies_before"
    last = "(copies_before + copies - 1)"
    segments = f"sequence({first} DIV {segment_size}, {last} DIV {segment_size})"
    start = f"segment * {segment_size}"
    end = f"(segment + 1) * {segment_size} - 1"
    positions = f"sequence(greatest({first}, {start}), least({last}, {end}))"
    return (
        with_running_sums(partitioned, TURN_ORDER, ["copies"])
        .selectExpr("*", f"explode({segments}) AS segment")
        .repartition("conv_id", "segment")
        .selectExpr(*df.columns, "segment", f"explode({positions}) AS position")
    )


def with_running_sums(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_before` and `<column>_after`: sums of a conversation's earlier and later rows.

    The input needs a `band` column that is non-decreasing in `order_by` order. Sums are computed
    within each band and then across band totals, so no task holds all of a long conversation.
    The input is scanned twice.
    """

    def running_sums(forward: WindowSpec, reverse: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{suffix}": F.sum(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            for suffix, window in (("before", forward), ("after", reverse))
            for name in columns
        }

    conv_window = Window.partitionBy("conv_id")
    band_window = Window.partitionBy("conv_id", "band")
    across_bands = running_sums(
        conv_window.orderBy("band"), conv_window.orderBy(F.desc("band"))
    )
    within_band = running_sums(
        band_window.orderBy(*order_by), band_window.orderBy(*map(F.desc, order_by))
    )
    band_offsets = (
        df.groupBy("conv_id", "band")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "conv_id",
            "band",
            *(total.alias(name) for name, total in across_bands.items()),
        )
        .dropna(how="all", subset=list(across_bands))
    )
    return df.join(band_offsets, ["conv_id", "band"], "left").withColumns(
        {
            name: F.zeroifnull(name) + F.zeroifnull(total)
            for name, total in within_band.items()
        }
    )
