"""Model registry: save and load fitted models by ID.

Every model has a row in `model_runs`, which stores logistic models in full and the hyperparameters
and feature gains of tree models. The trees are stored in `model_nodes`, partitioned by model.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES
from rinkside.features.datasets import EXAMPLE_KEY
from rinkside.functions.dates import timestamp_literal
from rinkside.models.boosted import BoostedModel
from rinkside.models.calibrated import CalibratedMember, CalibratedModel
from rinkside.models.examples import Model
from rinkside.models.linear import fold_saved_models
from rinkside.models.logistic import LogisticModel
from rinkside.models.nodes import NODE_COLUMNS, TabledTrees, build_node_table
from rinkside.models.params import BoostingParams
from rinkside.session import run_concurrently, create_local_df
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FORECASTS, MODEL_RUNS, PREDICTIONS, Division, Table

# Calibrated models have several members, each with a sigmoid; boosted models have one member.
_MEMBER_COLUMNS = {"member": "int", "cal_a": "double", "cal_b": "double"}
MODEL_NODES = Table(
    "model_nodes",
    {"model_id": "bigint", **_MEMBER_COLUMNS, **NODE_COLUMNS},
    key=("model_id", "member", "boost_round", "node_id"),
    divided_by=Division("of_model", "CAST(model_id AS string)"),
)
# Include the prediction logs so a new model never reuses an ID that appears only there.
MODEL_ID_TABLES = (MODEL_RUNS, PREDICTIONS, FORECASTS)


class Recipe(NamedTuple):
    """A fit function and the datasets and hyperparameters to call it with."""

    fit: Callable[..., Model | None]
    example_sets: Sequence[DataFrame]
    params: BoostingParams | None = None

    def fitted(self) -> Model | None:
        extra_args = () if self.params is None else (self.params,)
        return self.fit(*self.example_sets, *extra_args)


def register_model(
    warehouse: Warehouse,
    fit_fn: Callable[..., Model | None],
    example_sets: Sequence[DataFrame],
    now: datetime,
    params: BoostingParams | None = None,
    id_holders: Sequence[Table] = MODEL_ID_TABLES,
) -> int | None:
    """Fit and save a model, returning its ID, or None if `fit_fn` returns no model.

    Training is deterministic, so a model is identified by a fingerprint of its inputs. If that
    fingerprint is already registered, the existing ID is returned without fitting or saving.
    """
    return register_models(
        warehouse, [Recipe(fit_fn, example_sets, params)], now, id_holders
    )[0]


def register_models(
    warehouse: Warehouse,
    specs: Sequence[Recipe],
    now: datetime,
    id_holders: Sequence[Table] = MODEL_ID_TABLES,
) -> list[int | None]:
    """Fit models concurrently and return the same IDs as sequential `register_model` calls.

    Each fit runs hundreds of short Spark jobs, and other fits can use the idle cores between them.
    """
    example_sets = {examples for spec in specs for examples in spec.example_sets}
    checksums = {examples: _checksum(examples) for examples in example_sets}

    def compute_fingerprint(spec: Recipe) -> str:
        spec_checksums = map(checksums.get, spec.example_sets)
        inputs = (spec.fit.__name__, spec.params, FEATURE_NAMES, *spec_checksums)
        return sha256(repr(inputs).encode()).hexdigest()

    fingerprints = list(map(compute_fingerprint, specs))
    ids = {
        fingerprint: _find_id_by_fingerprint(warehouse, fingerprint)
        for fingerprint in fingerprints
    }
    pending = {key: spec for key, spec in zip(fingerprints, specs) if ids[key] is None}
    fit_fns = [spec.fitted for spec in pending.values()]
    models = (
        run_concurrently(warehouse.spark, fit_fns)
        if len(fit_fns) > 1
        else [fn() for fn in fit_fns]
    )
    for (fingerprint, (*_, params)), model in zip(pending.items(), models, strict=True):
        if model is not None:
            ids[fingerprint] = save_model(
                warehouse, model, now, params, fingerprint, id_holders
            )
    return [ids[fingerprint] for fingerprint in fingerprints]


def save_model(
    warehouse: Warehouse,
    model: Model,
    now: datetime,
    params: BoostingParams | None = None,
    fingerprint: str | None = None,
    id_holders: Sequence[Table] = MODEL_ID_TABLES,
) -> int:
    """Save a fitted model and return its ID, one above the maximum in the `id_holders` tables."""
    ids = reduce(
        DataFrame.union,
        (warehouse.read(table).select("model_id") for table in id_holders),
    )
    model_id = 1 + (ids.agg(F.max("model_id")).first()[0] or 0)
    if isinstance(model, LogisticModel):
        kind, intercept = "logistic", model.intercept
        terms = zip(
            FEATURE_NAMES, model.center, model.spread, model.coefficients, strict=True
        )
        features = [(*term, None) for term in terms]
    else:
        is_boosted = isinstance(model, BoostedModel)
        kind = "boosted" if is_boosted else "calibrated"
        intercept = None
        members = [CalibratedMember(model, None, None)] if is_boosted else model.members
        gains = np.sum([member.model.gains() for member in members], axis=0)
        features = [
            (name, None, None, None, gain) for name, gain in zip(FEATURE_NAMES, gains)
        ]
        _save_trees(warehouse, model_id, members)

    config = {
        "best_params": asdict(params) if params else None,
        "fingerprint": fingerprint,
    }
    run = (model_id, kind, None, json.dumps(config), intercept, features, None, None)
    run_df = create_local_df(warehouse.spark, [run], MODEL_RUNS.schema)
    warehouse.merge(MODEL_RUNS, run_df.withColumn("trained_at", timestamp_literal(now)))
    return model_id


def load_model(warehouse: Warehouse, model_id: int) -> Model:
    """Load a saved model. Raise `LookupError` if it is not registered or its trees are missing."""
    run_df = warehouse.read(MODEL_RUNS).filter(F.col("model_id") == model_id)
    if logistic_row := fold_saved_models(run_df).first():
        slopes = np.array(logistic_row.slopes)
        return LogisticModel(
            np.zeros_like(slopes), np.ones_like(slopes), slopes, logistic_row.bias
        )

    nodes = warehouse.read_partitions(MODEL_NODES, [(str(model_id),)])
    members = tuple(
        CalibratedMember(
            TabledTrees(nodes.filter(F.col("member") == index)), *sigmoid_params
        )
        for index, *sigmoid_params in sorted(
            nodes.select(*_MEMBER_COLUMNS).distinct().collect()
        )
    )
    if not members or run_df.isEmpty():
        raise LookupError(f"no model is saved under the id {model_id}")
    return members[0].model if members[0].cal_a is None else CalibratedModel(members)


def _find_id_by_fingerprint(warehouse: Warehouse, fingerprint: str) -> int | None:
    matches_fingerprint = (
        F.get_json_object("config_json", "$.fingerprint") == fingerprint
    )
    run = (
        warehouse.read(MODEL_RUNS)
        .filter(matches_fingerprint)
        .select("model_id")
        .first()
    )
    return run.model_id if run else None


def _checksum(examples: DataFrame) -> tuple:
    row_hash = F.xxhash64(*EXAMPLE_KEY, "features", "home_win").cast("decimal(20)")
    return tuple(examples.agg(F.count("*"), F.sum(row_hash)).first())


def _save_trees(
    warehouse: Warehouse, model_id: int, members: Sequence[CalibratedMember]
) -> None:
    def build_member_nodes(index: int, member: CalibratedMember) -> DataFrame:
        metadata = zip(
            MODEL_NODES.columns.items(), (model_id, index, member.cal_a, member.cal_b)
        )
        return build_node_table(warehouse.spark, member.model).withColumns(
            {
                name: F.lit(value).cast(data_type)
                for (name, data_type), value in metadata
            }
        )

    nodes = reduce(
        DataFrame.union, (build_member_nodes(*item) for item in enumerate(members))
    )
    warehouse.write(MODEL_NODES, nodes, [(str(model_id),)])
