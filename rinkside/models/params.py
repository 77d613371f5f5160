"""Boosted tree hyperparameters: defaults, search grids and saved configs."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.functions.documents import parse_object, cast_field
from rinkside.reporting import log
from rinkside.sources.folders import exists
from rinkside.tables import PARAMETER_TYPES

Grid = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the boosted trees, with untuned defaults.

    colsample_bytree, subsample: the fractions of features and examples to sample.
    gamma: the minimum gain required to split a node.
    min_child_weight: the minimum Hessian sum in a leaf.
    n_estimators, max_depth, learning_rate: the tree count, maximum depth and shrinkage.
    reg_alpha, reg_lambda: the L1 and L2 penalties on leaf values.
    """

    colsample_bytree: float = 1.0
    gamma: float = 0.0
    learning_rate: float = 0.05
    max_depth: int = 6
    min_child_weight: float = 1.0
    n_estimators: int = 100
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    subsample: float = 1.0


DEFAULT_PARAMS = BoostingParams()
# Used by the published model unless overridden by saved grid search results.
TUNED_PARAMS = BoostingParams(
    colsample_bytree=0.7,
    gamma=0.2,
    max_depth=7,
    min_child_weight=3.0,
    n_estimators=200,
    reg_alpha=0.5,
    reg_lambda=2.0,
)

# Full search grid: 768 combinations.
FULL_GRID: Grid = {
    "n_estimators": (100, 200),
    "max_depth": (7, 9),
    "learning_rate": (0.01, 0.05),
    "subsample": (0.7, 0.9, 1.0),
    "colsample_bytree": (0.7, 1.0),
    "min_child_weight": (1.0, 3.0),
    "gamma": (0.1, 0.2),
    "reg_alpha": (0.1, 0.5),
    "reg_lambda": (1.0, 2.0),
}
# Ensemble size only: nine combinations, evaluated with three fits per fold.
SIZE_GRID: Grid = {"n_estimators": (25, 50, 100), "max_depth": (2, 3, 4)}
# Subsampling and regularization, on small ensembles of shallow trees: 16 combinations.
REGULARIZATION_GRID: Grid = {
    "n_estimators": (30,),
    "max_depth": (3,),
    "learning_rate": (0.1,),
    "subsample": (0.7, 1.0),
    "colsample_bytree": (0.7, 1.0),
    "reg_alpha": (0.1, 2.0),
    "reg_lambda": (1.0, 20.0),
}


def expand_grid(grid: Grid) -> list[BoostingParams]:
    """Return every distinct combination in the grid, using defaults for omitted parameters."""
    combinations = dict.fromkeys(product(*grid.values()))
    return [
        BoostingParams(**dict(zip(grid, values, strict=True)))
        for values in combinations
    ]


def resolve_params(configs: DataFrame) -> DataFrame:
    """Replace `config_json` with a `tuned` flag and one column per hyperparameter.

    Values come from the config's `best_params`; missing or non-numeric ones fall back to defaults.
    """
    config = parse_object(F.col("config_json"), {"best_params": "map<string,variant>"})
    param_columns = (
        F.coalesce(
            cast_field(f"best['{name}']", "double").try_cast(PARAMETER_TYPES[name]),
            F.lit(default),
        ).alias(name)
        for name, default in asdict(DEFAULT_PARAMS).items()
    )
    is_tuned = F.coalesce(F.size("best") > 0, F.lit(False)).alias("tuned")
    return (
        configs.withColumn("best", config["best_params"])
        .select("*", is_tuned, *param_columns)
        .drop("config_json", "best")
    )


def read_params(
    spark: SparkSession, path: str | None, defaults: BoostingParams = DEFAULT_PARAMS
) -> BoostingParams:
    """Read tuned hyperparameters from the config at `path`, falling back to `defaults`."""
    if path is None:
        return defaults
    config = None
    if exists(spark, path):
        config = resolve_params(
            spark.read.text(path, wholetext=True).toDF("config_json")
        ).first()
    if config is None or not config["tuned"]:
        log.warning("No tuned parameters at %s; using the defaults", path)
        return defaults
    return BoostingParams(**{name: config[name] for name in PARAMETER_TYPES})
