"""Forecasts for upcoming games from the production model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.features.datasets import EXAMPLE_KEY, get_upcoming_snapshots
from rinkside.features.matrix import with_feature_array
from rinkside.functions.dates import timestamp_literal
from rinkside.functions.probability import forecast_columns
from rinkside.models.boosted import fit_boosted
from rinkside.models.examples import load_examples, score
from rinkside.models.params import DEFAULT_PARAMS, BoostingParams
from rinkside.models.store import load_model, register_model
from rinkside.operators.metrics import PROBABILITY
from rinkside.reporting import log_summary
from rinkside.session import materialize
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FORECASTS

REPORTED_GAMES = 8


def forecast_upcoming(
    warehouse: Warehouse,
    now: datetime,
    params: BoostingParams = DEFAULT_PARAMS,
    saved_model_id: int | None = None,
) -> DataFrame:
    """Train on all labelled games, score upcoming snapshots and upsert into `forecasts`.

    The model is registered under its own ID. Training is skipped if there are no upcoming games,
    `saved_model_id` is given, or the examples match an earlier run. A new forecast replaces any
    existing one for the same model and snapshot.
    """
    upcoming_df = get_upcoming_snapshots(warehouse, now)
    model_id = saved_model_id
    if model_id is None and not upcoming_df.isEmpty():
        model_id = register_model(
            warehouse, fit_boosted, [load_examples(warehouse)], now, params
        )
    model = None if model_id is None else load_model(warehouse, model_id)
    forecasts_df = materialize(
        score(model, with_feature_array(upcoming_df)).select(
            *EXAMPLE_KEY,
            "game_date",
            F.col("home_team_name").alias("home_team"),
            F.col("away_team_name").alias("away_team"),
            *forecast_columns(F.col(PROBABILITY)),
        )
    )
    audit_cols = {
        "model_id": F.lit(model_id).cast("bigint"),
        "predicted_at": timestamp_literal(now),
    }
    warehouse.merge(FORECASTS, forecasts_df.withColumns(audit_cols))
    log_summary(
        "Next games",
        forecasts_df.orderBy("game_date", *EXAMPLE_KEY).limit(REPORTED_GAMES),
    )
    return forecasts_df
