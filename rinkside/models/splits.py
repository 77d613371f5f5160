"""Split examples into folds and test periods, chronologically or at random.

All splits are independent of input row order and partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.features.datasets import EXAMPLE_KEY
from rinkside.models.examples import SEED, count_labels
from rinkside.operators.positions import with_position

TIME_ORDER = ("game_date", *EXAMPLE_KEY)
TIME_FOLDS = 5
ROLLING_SPLITS = 5
CALIBRATION_FOLDS = 3
# A test period or holdout contains 1 / HELD_OUT_PARTS of the examples.
HELD_OUT_PARTS = 5


@dataclass(frozen=True)
class Split:
    """A split by row position: train on [`start`, `boundary`) and test on [`boundary`, `end`)."""

    number: int
    start: int
    boundary: int
    end: int

    @property
    def trains(self) -> Column:
        return F.col("position").between(self.start, self.boundary - 1)

    @property
    def tests(self) -> Column:
        return F.col("position").between(self.boundary, self.end - 1)

    @property
    def role(self) -> Column:
        return F.when(self.trains, "train").when(self.tests, "test")


def with_time_position(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return the examples with a chronological `position` index, along with the row count."""
    indexed = with_position(examples, TIME_ORDER).drop("group_size")
    return indexed, indexed.count()


def expanding_folds(row_count: int, num_folds: int = TIME_FOLDS) -> list[Split]:
    """Build expanding-window folds with equal-sized test periods ending at the last row."""
    test_size = row_count // (num_folds + 1)
    boundaries = (
        range(row_count - num_folds * test_size, row_count, test_size)
        if test_size
        else ()
    )
    return [
        Split(fold, 0, boundary, boundary + test_size)
        for fold, boundary in enumerate(boundaries)
    ]


def rolling_splits(row_count: int, *, overlapping: bool) -> list[Split]:
    """Build five sliding-window splits, each training on 80% of the rows.

    With `overlapping`, each test period spans 20% of the rows, so later ones extend past the last
    row. Otherwise, each split is tested only on the rows that the next training window adds.
    """
    holdout_size = row_count // HELD_OUT_PARTS
    step = holdout_size // ROLLING_SPLITS
    test_size = holdout_size if overlapping else step
    boundaries = [
        row_count - holdout_size + index * step for index in range(ROLLING_SPLITS)
    ]
    return [
        Split(index + 1, index * step, boundary, boundary + test_size)
        for index, boundary in enumerate(boundaries)
        if test_size
    ]


def with_roles(
    indexed: DataFrame, splits: Sequence[Split], split_column: str
) -> DataFrame:
    """Return one row per example in each split, with `role` and the split number `split_column`."""
    roles = F.array(*(F.struct(F.lit(split.number), split.role) for split in splits))
    named_roles = roles.cast(f"array<struct<{split_column}:int,role:string>>")
    return indexed.select("*", F.inline(named_roles)).filter(F.col("role").isNotNull())


def describe_rolling_splits(examples: DataFrame) -> DataFrame:
    """Return each overlapping split's start dates, counts and whether its test is `complete`."""
    indexed, row_count = with_time_position(examples)
    is_test = F.col("role") == "test"
    first_test_game = F.min(F.when(is_test, F.struct("game_date", "game_id")))
    return (
        with_roles(indexed, rolling_splits(row_count, overlapping=True), "split")
        .groupBy("split")
        .agg(
            F.count_if(~is_test).alias("train_games"),
            F.count_if(is_test).alias("test_games"),
            (F.count_if(is_test) == row_count // HELD_OUT_PARTS).alias("complete"),
            F.min("game_date").alias("train_from"),
            first_test_game["game_date"].alias("test_from"),
            first_test_game["game_id"].alias("first_test_game_id"),
            F.count_if(is_test & F.col("home_win")).alias("test_home_wins"),
        )
    )


def _with_label_position(examples: DataFrame, seed: int | None) -> DataFrame:
    """Add `position` within each class: chronological, or shuffled by game if `seed` is set."""
    if seed is None:
        return with_position(examples, TIME_ORDER, by=["home_win"])
    hashed = examples.withColumn("_lot", F.xxhash64(F.lit(seed), "game_id"))
    return with_position(hashed, ["_lot", *EXAMPLE_KEY], by=["home_win"]).drop("_lot")


def with_stratified_fold(
    examples: DataFrame, num_folds: int = CALIBRATION_FOLDS, seed: int | None = None
) -> DataFrame:
    """Add `label_index` and `fold`, splitting each class into near-equal folds, larger ones first.

    Folds are assigned in chronological order, or shuffled if `seed` is set.
    """
    base_size = f"(group_size DIV {num_folds})"
    remainder = f"(group_size % {num_folds})"
    fold = F.expr(
        f"if(position < {remainder} * ({base_size} + 1), position DIV ({base_size} + 1), "
        f"(position - {remainder}) DIV {base_size})"
    )
    return (
        _with_label_position(examples, seed)
        .withColumn("fold", fold.cast("int"))
        .withColumnRenamed("position", "label_index")
        .drop("group_size")
    )


def with_stratified_holdout(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `subset`: `calibration` for a stratified random 20% sample and `base` for the rest."""
    shuffled = _with_label_position(examples, seed)
    counts = count_labels(shuffled)
    holdout_size = -(-counts.rows // HELD_OUT_PARTS)
    wins = (
        (2 * counts.wins * holdout_size + counts.rows) // (2 * counts.rows)
        if holdout_size
        else 0
    )
    class_quota = F.when(F.col("home_win"), wins).otherwise(holdout_size - wins)
    return shuffled.withColumns(
        {
            "subset": F.when(F.col("position") < class_quota, "calibration").otherwise(
                "base"
            ),
            "calibration_size": F.lit(holdout_size).cast("bigint"),
        }
    ).drop("position", "group_size")
