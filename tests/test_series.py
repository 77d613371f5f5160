"""Tests for evaluating multiple forecast series at once on synthetic examples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkside.models.boosted import fit_boosted
from rinkside.operators import series
from rinkside.operators.metrics import PROBABILITY, evaluate
from tests.league import values
from tests.test_boosting import BASE_PARAMS, make_synthetic_examples

METRIC_COLUMNS = (
    "games",
    "home_wins",
    "accuracy",
    "log_loss",
    "auc",
    "always_home_accuracy",
)


@pytest.mark.parametrize("band_rows", [10**6, 300], ids=["one band", "many bands"])
def test_series_metrics_match_row_level_evaluation(spark, monkeypatch, band_rows):
    monkeypatch.setattr(series, "BAND_ROWS", band_rows)
    probability_exprs = [
        "id % 5 / 4",
        "0.5D + id * 1e-12",
        "0.5D",
        "pmod(xxhash64(id), 999) / 998",
    ]
    columns = (
        f"{expr} AS p{series_id}" for series_id, expr in enumerate(probability_exprs)
    )
    df = spark.range(0, 3000, 1, 3).selectExpr("hash(id) % 3 = 0 AS home_win", *columns)

    def forecast(batch):
        labels = batch["home_win"].to_numpy(zero_copy_only=False)
        return (
            (series_id, batch[f"p{series_id}"].to_numpy(), labels)
            for series_id in range(4)
        )

    actual = values(series.evaluate_series(df, forecast, 4), "series", *METRIC_COLUMNS)
    assert [series_id for series_id, *_ in actual] == [0, 1, 2, 3]
    for series_id, *metrics in actual:
        (expected,) = values(
            evaluate(df.withColumn(PROBABILITY, F.col(f"p{series_id}"))),
            *METRIC_COLUMNS,
        )
        assert metrics == pytest.approx(expected, abs=1e-11)
    assert series.evaluate_series(df.limit(0), forecast, 4).collect() == []


def test_evaluate_stages_matches_row_level_evaluation_without_explode(spark, capsys):
    examples = make_synthetic_examples(spark, 600, levels=12)
    model = fit_boosted(examples, BASE_PARAMS)
    actual = model.evaluate_stages(examples, [0, 1, 3])
    expected = evaluate(model.score_in_stages(examples, [0, 1, 3]), ["trees"])
    actual.explain()
    assert "explode" not in capsys.readouterr().out
    actual, expected = (
        np.array(values(df, "trees", *METRIC_COLUMNS)) for df in (actual, expected)
    )
    assert actual == pytest.approx(expected, abs=1e-12)
