"""Run jobs from the command line against a persistent output directory."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.defaults import TRAIN_BEFORE
from rinkside.features.datasets import write_modeling_split
from rinkside.features.snapshots import refresh_changed, serve_requests
from rinkside.features.upgrade import upgrade_store
from rinkside.ingest.rosters import merge_rosters
from rinkside.models import backtest, training, tuning
from rinkside.models.calibrated import CALIBRATED_PARAMS
from rinkside.models.examples import load_examples, split_in_time
from rinkside.models.export import export_model
from rinkside.models.forecast import forecast_upcoming
from rinkside.models.halving import search_by_halving
from rinkside.models.params import (
    DEFAULT_PARAMS,
    FULL_GRID,
    SIZE_GRID,
    TUNED_PARAMS,
    BoostingParams,
    read_params,
)
from rinkside.models.replay import replay_forecasts, track_replay
from rinkside.models.selection import get_best_model_id, train_and_select
from rinkside.models.store import save_model
from rinkside.operators.metrics import evaluate
from rinkside.plans.backfill import Skip, backfill
from rinkside.plans.daily import run_day, run_days
from rinkside.plans.full_load import load_and_publish
from rinkside.quality import constraints
from rinkside.quality.coverage import summarize_data_status
from rinkside.reporting import log, log_summary
from rinkside.season import Season
from rinkside.session import build_session, materialize
from rinkside.sources.warehouse import Warehouse
from rinkside.streaming import chain, scores, settle, standings
from rinkside.streaming.feeds import stream_feed
from rinkside.streaming.runner import Pace
from rinkside.tables import API_RESPONSES, GAMES, OUTCOMES, ROSTERS, TEAM_STATS, TEAMS
from rinkside.tracking import performance
from rinkside.tracking.log import get_effective_predictions, filter_recent_games


def _resolve_now(args: Namespace) -> datetime:
    return args.now or datetime.now(UTC)


def _load_train_val_split(
    warehouse: Warehouse, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return split_in_time(load_examples(warehouse), args.train_before)


def _params(
    warehouse: Warehouse, args: Namespace, defaults: BoostingParams = DEFAULT_PARAMS
) -> BoostingParams:
    params_path = args.params or warehouse.folder(tuning.BEST_PARAMS_FOLDER).latest()
    return read_params(
        warehouse.spark, None if args.default_params else params_path, defaults
    )


def _show_status(warehouse: Warehouse, _: Namespace) -> None:
    """Show a summary of the stored data."""
    log_summary("Stored data", summarize_data_status(warehouse))


def _check_constraints(warehouse: Warehouse, _: Namespace) -> None:
    """Count constraint violations in each table."""
    violations = {
        "Repeated keys": (constraints.repeated_keys(warehouse), "key_columns"),
        "Ids that do not exist": (constraints.dangling_ids(warehouse), "column_name"),
        "Rows that break a value rule": (
            constraints.broken_value_rules(warehouse),
            "rule",
        ),
    }
    for title, (df, group_col) in violations.items():
        log_summary(
            title,
            df.groupBy("table_name", group_col).count(),
            order_by=["table_name", group_col],
        )
    log_summary(
        "Nulls in required columns",
        constraints.null_counts(warehouse).filter("null_count > 0"),
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load a season and build its snapshots and labels."""
    skip = Skip(args.skip_standings, args.skip_snapshots, args.skip_labels)
    result_df = backfill(
        warehouse, Season(args.season), _resolve_now(args), skip, args.dry_run
    )
    if args.dry_run:
        log_summary("Would process", result_df)
    else:
        counts = (F.count("*").alias("games"), F.count("home_win").alias("labelled"))
        log_summary("The season as stored", result_df.agg(*counts))


def _changes(warehouse: Warehouse, args: Namespace) -> None:
    """Catch up one day at a time and log each day's row-level changes."""
    run_days(warehouse, Season.around(args.since), args.since, _resolve_now(args))


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Load all API responses and publish the rows that satisfy every constraint."""
    load_and_publish(warehouse, _resolve_now(args))


def _upgrade(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild snapshots that use an outdated schema."""
    seasons = args.season and [Season(year).name for year in args.season]
    log.info(
        "Rebuilt %d snapshots", upgrade_store(warehouse, _resolve_now(args), seasons)
    )


def _ingest_rosters(warehouse: Warehouse, args: Namespace) -> None:
    """Add new players from the landed rosters."""
    merge_rosters(warehouse, warehouse.read(API_RESPONSES), _resolve_now(args))


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the snapshots whose standings have changed."""
    log.info(
        "Rebuilt %d snapshots",
        refresh_changed(warehouse, args.since, _resolve_now(args)).count(),
    )


def _process_requests(warehouse: Warehouse, args: Namespace) -> None:
    """Build the snapshots that callers have requested."""
    log_summary(
        "Requested snapshots",
        serve_requests(warehouse, _resolve_now(args)).groupBy("action").count(),
    )


def _split(warehouse: Warehouse, args: Namespace) -> None:
    """Write the training and validation tables."""
    write_modeling_split(warehouse, args.train_before)


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Train a model, report its validation metrics, and save it."""
    splits = _load_train_val_split(warehouse, args)
    params = None
    if args.model == "logistic":
        result = training.train_logistic(*splits)
    elif args.model == "boosted":
        result = training.train_boosted(*splits, params := _params(warehouse, args))
    else:
        result = training.train_calibrated(*splits, params := CALIBRATED_PARAMS)
    if result.model is not None:
        log.info(
            "Saved as model %d",
            save_model(warehouse, result.model, _resolve_now(args), params),
        )


def _select(warehouse: Warehouse, args: Namespace) -> None:
    """Register one model of each type and record the saved model with the best validation score."""
    train_and_select(
        warehouse,
        *_load_train_val_split(warehouse, args),
        _resolve_now(args),
        _params(warehouse, args),
    )


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Train the tuned boosted trees and export them as a table of nodes."""
    export_model(
        warehouse,
        *_load_train_val_split(warehouse, args),
        _params(warehouse, args, TUNED_PARAMS),
    )


def _tune(warehouse: Warehouse, args: Namespace) -> None:
    """Run a hyperparameter search for the boosted trees and save the best configuration."""
    grid = SIZE_GRID if args.quick else FULL_GRID
    search = search_by_halving if args.halving else tuning.search
    search(
        warehouse,
        *_load_train_val_split(warehouse, args),
        _resolve_now(args),
        grid,
        run_id=args.run_id,
    )


def _backtest(warehouse: Warehouse, args: Namespace) -> None:
    """Run per-season, monthly and rolling backtests of the calibrated model."""
    log_summary("Backtests", backtest.run_all(*_load_train_val_split(warehouse, args)))


def _predict(warehouse: Warehouse, args: Namespace) -> None:
    """Forecast the upcoming games with a saved model, or one trained on all labelled games."""
    model_id = get_best_model_id(warehouse) if args.best else args.model_id
    forecast_upcoming(warehouse, _resolve_now(args), _params(warehouse, args), model_id)


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Replay, log and track forecasts from a model trained as of an earlier date."""
    now = _resolve_now(args)
    params = _params(warehouse, args)
    track_replay(
        warehouse, replay_forecasts(warehouse, now, args.days, params=params), now
    )


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the current season, then predict."""
    run_day(warehouse, _resolve_now(args), _params(warehouse, args))


def _track(warehouse: Warehouse, args: Namespace) -> None:
    """Report the performance of recent predictions and forecasts."""
    games_df = filter_recent_games(warehouse.read(GAMES), args.days, _resolve_now(args))
    predictions_df = materialize(get_effective_predictions(warehouse, games_df))
    log_summary("Scores", evaluate(predictions_df, ["model_id"]), order_by=["model_id"])
    log_summary(
        "Calibration",
        performance.accuracy_by_confidence(predictions_df),
        ["model_id", "confidence_bin"],
    )
    log_summary(
        "Most confident",
        performance.most_confident(predictions_df, args.top),
        ["model_id", "place"],
    )


_STREAMS: dict[str, Callable] = {
    "feed": chain.follow_feed_to_predictions,
    "settlements": settle.follow_settlements,
    "teams": lambda warehouse, clock, pace: stream_feed(warehouse, TEAMS, clock, pace),
    "rosters": lambda warehouse, clock, pace: stream_feed(
        warehouse, ROSTERS, clock, pace
    ),
    "standings": lambda warehouse, clock, pace: stream_feed(
        warehouse, TEAM_STATS, clock, pace
    ),
    "schedule": lambda warehouse, clock, pace: stream_feed(
        warehouse, GAMES, clock, pace
    ),
    "outcomes": lambda warehouse, clock, pace: stream_feed(
        warehouse, OUTCOMES, clock, pace
    ),
    "snapshots": standings.follow_snapshots,
    "current": lambda warehouse, _, pace: standings.follow_current_standings(
        warehouse, pace
    ),
    "scores": lambda warehouse, _, pace: scores.score_arriving_snapshots(
        warehouse, pace
    ),
    "scoreboard": lambda warehouse, _, pace: scores.stream_scoreboard(warehouse, pace),
}


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a stream, resuming from its last checkpoint."""
    _STREAMS[args.stream](
        warehouse, partial(_resolve_now, args), Pace(args.files_per_batch, args.every)
    )


def _build_parser() -> ArgumentParser:
    parse_timestamp = datetime.fromisoformat
    parser = ArgumentParser(prog="rinkside", description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the input tables; only read"
    )
    parser.add_argument(
        "--output", required=True, help="folder for everything that is written"
    )
    parser.add_argument(
        "--now", type=parse_timestamp, help="the present, in UTC; by default the clock"
    )
    parser.add_argument("--train-before", type=parse_timestamp, default=TRAIN_BEFORE)
    parser.add_argument(
        "--params", help="a saved config; by default that of the last search"
    )
    parser.add_argument(
        "--default-params", action="store_true", help="ignore saved configs"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[Warehouse, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.set_defaults(job=job)
        return subparser

    add_command("status", _show_status)
    add_command("check", _check_constraints)
    subparser = add_command("backfill", _backfill)
    subparser.add_argument(
        "--season", type=int, required=True, help="the year in which it starts"
    )
    for flag in ("--skip-standings", "--skip-snapshots", "--skip-labels", "--dry-run"):
        subparser.add_argument(flag, action="store_true")
    subparser = add_command("changes", _changes)
    subparser.add_argument(
        "--since", type=date.fromisoformat, required=True, help="the first day"
    )
    add_command("publish", _publish)
    subparser = add_command("upgrade", _upgrade)
    subparser.add_argument(
        "--season", type=int, action="append", help="a start year; by default all"
    )
    add_command("rosters", _ingest_rosters)
    subparser = add_command("refresh", _refresh)
    subparser.add_argument(
        "--since",
        type=parse_timestamp,
        required=True,
        help="the time of the last build",
    )
    add_command("requests", _process_requests)
    add_command("split", _split)
    add_command("train", _train).add_argument(
        "model", choices=("logistic", "boosted", "calibrated")
    )
    add_command("select", _select)
    add_command("export", _export)
    subparser = add_command("tune", _tune)
    subparser.add_argument(
        "--halving", action="store_true", help="drop poor settings early"
    )
    subparser.add_argument(
        "--run-id", type=int, required=True, help="a stopped full search resumes"
    )
    subparser.add_argument(
        "--quick", action="store_true", help="only the trees' number and depth"
    )
    add_command("backtest", _backtest)
    model_group = add_command("predict", _predict).add_mutually_exclusive_group()
    model_group.add_argument("--model-id", type=int, help="of a saved model")
    model_group.add_argument(
        "--best", action="store_true", help="the one that select picked"
    )
    add_command("replay", _replay).add_argument(
        "--days", type=int, default=performance.RECENT_DAYS
    )
    add_command("daily", _daily)
    subparser = add_command("track", _track)
    subparser.add_argument("--days", type=int, default=performance.RECENT_DAYS)
    subparser.add_argument("--top", type=int, default=performance.TOP_PREDICTIONS)
    subparser = add_command("stream", _stream)
    subparser.add_argument("stream", choices=_STREAMS)
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--every", help='keep running at an interval like "10 minutes"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s\n")
    log.setLevel(logging.INFO)
    args.job(Warehouse(build_session(), args.data, args.output), args)
