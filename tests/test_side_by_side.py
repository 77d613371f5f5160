"""Registering several models at once."""

from threading import Barrier

from rinkside.models import selection
from rinkside.models.params import BoostingParams
from tests.league import at, values
from tests.test_boosting import make_synthetic_examples

STUMP_PARAMS = BoostingParams(n_estimators=1, max_depth=1)


def test_the_three_kinds_are_fitted_side_by_side_and_numbered_in_order(
    spark, warehouse_with, monkeypatch
):
    all_begun = Barrier(3, timeout=60)

    def after_all_have_begun(fit):
        def waiting(*given):
            all_begun.wait()
            return fit(*given)

        waiting.__name__ = fit.__name__
        return waiting

    for name in ("fit_logistic", "fit_best_round", "fit_calibrated"):
        monkeypatch.setattr(
            selection, name, after_all_have_begun(getattr(selection, name))
        )
    examples = make_synthetic_examples(spark, 300, levels=12)
    halves = examples.filter("game_id < 200"), examples.filter("game_id >= 200")
    contest = selection.train_and_select(
        warehouse_with(), *halves, at("2025-02-01"), STUMP_PARAMS, STUMP_PARAMS
    )
    expected = [(1, "logistic"), (2, "boosted"), (3, "calibrated")]
    assert values(contest, "model_id", "model_kind") == expected
