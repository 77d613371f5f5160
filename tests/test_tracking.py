import numpy as np
import pytest

from rinkside.tracking import queries, sql
from rinkside.tracking.log import get_effective_predictions
from tests.comparing import run_sql
from tests.league import game, write_input_tables, outcome, prediction, values


def test_effective_prediction_is_latest_valid_one_before_game_start(warehouse_with):
    predictions = [
        prediction(1, 1, 0.1, "2025-01-08"),
        prediction(1, 1, 0.9, "2025-01-09"),
        prediction(1, 1, 0.3, "2025-01-09"),
        *(prediction(1, 1, p, "2025-01-10") for p in (None, float("nan"), 1.5, -0.1)),
        prediction(1, 1, 0.4, "2025-01-10 19:00"),
        prediction(1, 2, 0.5, "2025-01-08"),
        prediction(2, 1, 1.0, "2025-01-08"),
    ]
    warehouse = warehouse_with(
        games=[game(1, "2025-01-10 19:00"), game(2, "2025-01-10 19:00")],
        outcomes=[outcome(1, 2, 1)],
        predictions=predictions + predictions,
    )
    effective_df = get_effective_predictions(warehouse)
    assert values(effective_df, "model_id", "game_id", "home_win_probability") == [
        (1, 1, 0.3),
        (2, 1, 1.0),
    ]


def test_monthly_metrics_require_more_than_fifty_games(spark, data_dir):
    start_dates = ["2023-01-05"] * 25 + ["2024-01-05"] * 26 + ["2024-02-05"] * 50
    write_input_tables(
        data_dir,
        games=[game(id_, start) for id_, start in enumerate(start_dates)],
        outcomes=[outcome(id_, 1, 0) for id_ in range(len(start_dates))],
        predictions=[
            prediction(1, id_, 0.6, "2022-01-01") for id_ in range(len(start_dates))
        ],
    )
    metrics_df = queries.metrics_by_month(spark, data_dir)
    assert values(metrics_df, "game_month", "games", "accuracy", "auc") == [
        (1, 51, 1.0, None)
    ]


def test_approx_season_auc_is_within_tolerance(spark, test_data):
    data_dir = test_data / "sf0.01"
    _, exact = run_sql(
        f"SELECT model_id, season, games, auc FROM ({sql.SCORES_BY_SEASON})", data_dir
    )
    estimates = (
        queries.approx_model_auc(spark, str(data_dir)).drop("home_wins").collect()
    )
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        {row[:3]: row[3] for row in exact}, abs=queries.AUC_TOLERANCE
    )


def test_sigmoid_calibration_converges_for_every_eligible_model(spark, test_data):
    data_dir = test_data / "sf0.01"
    _, model_predictions = run_sql(
        f"SELECT model_id, list([p, home_win::DOUBLE]) FROM ({sql.EFFECTIVE_PREDICTIONS_SQL}) GROUP BY ALL "
        "HAVING count(DISTINCT p) > 1 AND count(DISTINCT home_win) > 1",
        data_dir,
    )
    fits = {
        f.model_id: f
        for f in queries.fit_sigmoid_calibration(spark, str(data_dir)).collect()
    }
    assert fits.keys() == dict(model_predictions).keys()
    for model_id, rows in model_predictions:
        (p, labels), fit = np.array(rows).T, fits[model_id]
        assert (fit.games, fit.home_wins) == (len(p), labels.sum())
        target = np.where(
            labels,
            (labels.sum() + 1) / (labels.sum() + 2),
            1 / (len(p) - labels.sum() + 2),
        )
        residual = 1 / (1 + np.exp(fit.cal_a * p + fit.cal_b)) - target
        assert [residual.mean(), (residual * p).mean()] == pytest.approx(
            [0, 0], abs=1e-10
        )
