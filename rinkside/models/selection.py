"""Register one model of each kind and select the best among the new and saved models."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.functions.dates import timestamp_literal
from rinkside.models.calibrated import CALIBRATED_PARAMS, fit_calibrated
from rinkside.models.examples import count_labels
from rinkside.models.linear import fold_saved_models, score_with_models
from rinkside.models.logistic import fit_logistic
from rinkside.models.params import DEFAULT_PARAMS, BoostingParams
from rinkside.models.splits import CALIBRATION_FOLDS
from rinkside.models.store import Recipe, load_model, register_models
from rinkside.models.training import fit_best_round
from rinkside.operators.metrics import PROBABILITY, evaluate
from rinkside.reporting import log_summary
from rinkside.session import create_local_df, materialize
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import MODEL_RUNS, Table

# Log losses equal to this many decimals are tied; further digits depend on summation order.
LOSS_DECIMALS = 12
MODEL_CONTESTS = Table(
    "model_contests",
    {
        "held_at": "timestamp_ntz",
        **{
            name: MODEL_RUNS.columns[name]
            for name in ("model_id", "model_kind", "trained_at")
        },
        "is_new": "boolean",
        "games": "bigint",
        **dict.fromkeys(
            ("accuracy", "log_loss", "auc", "always_home_accuracy"), "double"
        ),
        "is_best": "boolean",
    },
    key=("held_at", "model_id"),
)


def train_and_select(
    warehouse: Warehouse,
    training: DataFrame,
    validation: DataFrame,
    now: datetime,
    boosted_params: BoostingParams = DEFAULT_PARAMS,
    calibrated_params: BoostingParams = CALIBRATED_PARAMS,
) -> DataFrame:
    """Register logistic, boosted and calibrated models and compare them on the validation set.

    Saved logistic models are compared too; other saved kinds may only have metadata available.
    Returns the metrics, which are also stored in `model_contests`. The same examples and parameters
    yield the same three model IDs. Does nothing unless there are enough examples for all three.
    """
    if count_labels(training).rarer < CALIBRATION_FOLDS or validation.isEmpty():
        return create_local_df(warehouse.spark, [], MODEL_CONTESTS.schema)
    specs = (
        Recipe(fit_logistic, [training]),
        Recipe(fit_best_round, [training, validation], boosted_params),
        Recipe(fit_calibrated, [training], calibrated_params),
    )
    new_ids = register_models(warehouse, specs, now, id_holders=[MODEL_RUNS])
    metrics = evaluate(
        _score_with_saved_models(warehouse, new_ids[1:], validation), ["model_id"]
    )
    metrics = materialize(
        metrics.withColumn("log_loss", F.round("log_loss", LOSS_DECIMALS))
    )
    best = metrics.orderBy("log_loss", "model_id").first()
    selection_columns = {
        "held_at": timestamp_literal(now),
        "is_new": F.col("model_id").isin(new_ids),
        "is_best": F.col("model_id") == best.model_id,
    }
    comparison = metrics.join(warehouse.read(MODEL_RUNS), "model_id").withColumns(
        selection_columns
    )
    warehouse.merge(MODEL_CONTESTS, comparison)

    results = warehouse.read(MODEL_CONTESTS).filter(
        F.col("held_at") == timestamp_literal(now)
    )
    log_summary("Models on validation", results, ["log_loss", "model_id"])
    return results


def get_best_model_id(warehouse: Warehouse) -> int:
    """Return the best model's ID in the latest comparison. Raise `LookupError` if none has run."""
    best = (
        warehouse.read(MODEL_CONTESTS)
        .filter("is_best")
        .orderBy(F.desc("held_at"))
        .first()
    )
    if best is None:
        raise LookupError("no models have been compared yet")
    return best.model_id


def _score_with_saved_models(
    warehouse: Warehouse, tree_model_ids: list[int], examples: DataFrame
) -> DataFrame:
    """Score the examples with every saved logistic model and the given saved tree models."""
    logistic_scored = score_with_models(
        examples, fold_saved_models(warehouse.read(MODEL_RUNS))
    )
    scored = [logistic_scored.withColumnRenamed("probability", PROBABILITY)]
    for model_id in tree_model_ids:
        model = load_model(warehouse, model_id)
        scored.append(model.score(examples).withColumn("model_id", F.lit(model_id)))
    return reduce(
        DataFrame.union,
        (df.select("model_id", "home_win", PROBABILITY) for df in scored),
    )
