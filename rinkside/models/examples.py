"""Labelled examples in the input schema shared by all models.

An example has its snapshot's key, its game's `season` and `game_date`, the label `home_win`,
and `features`, an array of the 97 features in catalogue order.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.datasets import EXAMPLE_KEY, get_labelled_games, starts_before
from rinkside.features.matrix import with_feature_array
from rinkside.operators.metrics import PROBABILITY
from rinkside.session import materialize, spread
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS

SEED = 42


class Model(Protocol):
    def score(self, examples: DataFrame) -> DataFrame:
        """Add each row's `home_win_probability`."""


@dataclass(frozen=True)
class LabelCounts:
    wins: int
    losses: int

    @property
    def rows(self) -> int:
        return self.wins + self.losses

    @property
    def rarer(self) -> int:
        return min(self.wins, self.losses)


def count_labels(examples: DataFrame) -> LabelCounts:
    home_win = F.col("home_win")
    return LabelCounts(
        *examples.agg(F.count_if(home_win), F.count_if(~home_win)).first()
    )


def load_examples(warehouse: Warehouse, before: datetime | None = None) -> DataFrame:
    """Load, parse and checkpoint examples, optionally only for games starting `before` a cutoff.

    With a cutoff, the join runs first: parsing the later snapshots costs more than shuffling them.
    """
    snapshots = warehouse.read(FEATURE_SNAPSHOTS)
    games = get_labelled_games(warehouse)
    if before is None:
        return build_examples(snapshots, games)
    prior_games_df = games.filter(starts_before(before)).drop("labelled_at")
    json_df = snapshots.select(*EXAMPLE_KEY, "feature_json")
    # Use a shuffle hash join to avoid sorting rows with long JSON strings.
    joined_df = json_df.join(prior_games_df.hint("shuffle_hash"), "game_id")
    game_cols = prior_games_df.drop("game_id").columns
    return materialize(
        with_feature_array(joined_df).select(*EXAMPLE_KEY, "features", *game_cols)
    )


def build_examples(snapshots: DataFrame, games: DataFrame) -> DataFrame:
    """Build examples for the given labelled games, parsing snapshots before the join's shuffle."""
    parsed_df = with_feature_array(
        spread(snapshots.select(*EXAMPLE_KEY, "feature_json"))
    )
    return materialize(parsed_df.join(games.drop("labelled_at"), "game_id"))


def split_in_time(
    examples: DataFrame, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and validation sets at `train_before`."""
    is_training = starts_before(train_before)
    return examples.filter(is_training), examples.filter(~is_training)


def score(model: Model | None, examples: DataFrame) -> DataFrame:
    """Replace `features` with the predicted probability. Return no rows if `model` is None."""
    if model is None:
        scored_df = examples.limit(0).withColumn(
            PROBABILITY, F.lit(None).cast("double")
        )
    else:
        scored_df = model.score(examples)
    return scored_df.drop("features")
