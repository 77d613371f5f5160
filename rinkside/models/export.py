"""Export the tuned model as a node table that any consumer can use to score by tree traversal."""

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.models.examples import count_labels
from rinkside.models.nodes import NODE_COLUMNS, TabledTrees, build_node_table
from rinkside.models.params import TUNED_PARAMS, BoostingParams
from rinkside.models.training import (
    EARLY_STOPPING_ROUNDS,
    TrainingResult,
    boost_with_early_stopping,
    evaluate_model,
)
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import PARAMETER_TYPES, Table

# Every row repeats the parameters and feature list, which Parquet compresses to a negligible size.
TUNED_MODEL = Table(
    "tuned_model",
    {
        **NODE_COLUMNS,
        "best_round": "int",
        "params": f"struct<{','.join(map(':'.join, PARAMETER_TYPES.items()))}>",
        "feature_list": "array<string>",
    },
    key=("boost_round", "node_id"),
)


def export_model(
    warehouse: Warehouse,
    train_df: DataFrame,
    validation_df: DataFrame,
    params: BoostingParams = TUNED_PARAMS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> TrainingResult:
    """Train with early stopping, write all trees to `tuned_model` and evaluate the exported model.

    Nothing is written unless the training and validation sets each contain both classes.
    """
    if not (count_labels(train_df).rarer and count_labels(validation_df).rarer):
        return evaluate_model("Exported model", None, validation_df)
    model, best_round = boost_with_early_stopping(
        train_df, validation_df, params, patience
    )
    metadata_cols = {
        "best_round": F.lit(best_round),
        "params": F.struct(*map(F.lit, astuple(params))).cast(
            TUNED_MODEL.columns["params"]
        ),
        "feature_list": F.lit(list(FEATURE_NAMES)),
    }
    warehouse.write(
        TUNED_MODEL, build_node_table(warehouse.spark, model).withColumns(metadata_cols)
    )
    return evaluate_model(
        "Exported model", load_exported_model(warehouse), validation_df
    )


def load_exported_model(warehouse: Warehouse) -> TabledTrees:
    """Load the exported trees up to and including the best round."""
    return TabledTrees(warehouse.read(TUNED_MODEL).filter("boost_round <= best_round"))
