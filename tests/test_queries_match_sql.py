"""Compare every query that has a SQL equivalent against DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rinkside.features import queries as features
from rinkside.features import sql as features_sql
from rinkside.ingest import queries as ingest
from rinkside.ingest import sql as ingest_sql
from rinkside.models import queries as models
from rinkside.models import sql as models_sql
from rinkside.quality import queries as quality
from rinkside.quality import sql as quality_sql
from rinkside.streaming import queries as streaming
from rinkside.streaming import sql as streaming_sql
from rinkside.tracking import queries as tracking
from rinkside.tracking import sql as tracking_sql
from tests.comparing import assert_matches_sql
from tests.league import write_input_tables
from tests.roughen import NON_NULL_COLUMNS, write_dirty_copy

SQL_BY_QUERY = {
    ingest.load_teams: ingest_sql.MERGED_TEAMS,
    ingest.load_standings: ingest_sql.MERGED_STANDINGS,
    ingest.standings_field_coverage: ingest_sql.FIELD_COVERAGE,
    ingest.compact_team_stats: ingest_sql.COMPACTED_STANDINGS,
    ingest.response_cache_index: ingest_sql.CACHE_INDEX,
    ingest.missing_requests: ingest_sql.MISSING_REQUESTS,
    features.standings_as_of: features_sql.STANDINGS_AS_OF,
    features.standings_lagged: features_sql.LAGGED_STANDINGS,
    features.standings_on_cutoff_day: features_sql.STANDINGS_ON_CUTOFF_DAY,
    features.standings_at_requested_cutoffs: features_sql.STANDINGS_AT_REQUESTED_CUTOFFS,
    features.standings_known_at_cutoff: features_sql.STANDINGS_KNOWN_AT_CUTOFF,
    features.rest_days: features_sql.REST_DAYS,
    features.rest_days_from_schedule: features_sql.REST_DAYS_FROM_SCHEDULE,
    features.last_ten_from_outcomes: features_sql.LAST_TEN_RESULTS,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.modeling_dataset: features_sql.MODELING_DATASET,
    features.modeling_split: features_sql.MODELING_SPLIT,
    features.upcoming_games: features_sql.UPCOMING_SNAPSHOTS,
    features.bucketed_datasets: features_sql.COMBINED_DATASETS,
    features.upgrade_feature_store: features_sql.UPGRADED_SNAPSHOTS,
    features.latest_snapshot_per_game: features_sql.LATEST_SNAPSHOTS,
    features.snapshot_layouts: features_sql.SNAPSHOT_LAYOUTS,
    features.feature_group_profile: features_sql.FEATURE_PROFILE,
    models.time_series_folds: models_sql.TIME_SERIES_FOLDS,
    models.rolling_split_ranges: models_sql.ROLLING_SPLIT_RANGES,
    models.stratified_folds: models_sql.STRATIFIED_FOLDS,
    models.resolve_model_params: models_sql.RESOLVED_PARAMS,
    models.importance_shares: models_sql.IMPORTANCE_SHARES,
    models.score_with_stored_models: models_sql.STORED_MODEL_FORECASTS,
    tracking.model_metrics: tracking_sql.MODEL_SCORES,
    tracking.track_recent_predictions: tracking_sql.RECENT_SCORES,
    tracking.most_confident_predictions: tracking_sql.MOST_CONFIDENT,
    tracking.metrics_by_season: tracking_sql.SCORES_BY_SEASON,
    tracking.metrics_by_month: tracking_sql.SCORES_BY_MONTH,
    tracking.calibration_report: tracking_sql.ACCURACY_BY_CONFIDENCE,
    tracking.trailing_accuracy: tracking_sql.TRAILING_SCORES,
    tracking.compare_models: tracking_sql.HEAD_TO_HEAD,
    tracking.apply_calibration: tracking_sql.CALIBRATED_PREDICTIONS,
    quality.data_status: quality_sql.DATA_STATUS,
    quality.standings_gaps: quality_sql.CALENDAR_GAPS,
    quality.reconcile_outcomes: quality_sql.LABEL_PROBLEMS,
    quality.reconcile_standings: quality_sql.STANDINGS_MISMATCHES,
    quality.stale_snapshot_audit: quality_sql.SNAPSHOT_AUDIT,
    streaming.stream_standings_upsert: ingest_sql.MERGED_STANDINGS,
    streaming.stream_schedule_upsert: ingest_sql.MERGED_GAMES,
    streaming.stream_outcomes_upsert: ingest_sql.MERGED_OUTCOMES,
    streaming.stream_current_standings: streaming_sql.CURRENT_STANDINGS,
    streaming.stream_score_snapshots: streaming_sql.LATEST_MODEL_FORECASTS,
    streaming.stream_daily_accuracy: streaming_sql.DAILY_SCOREBOARD,
    streaming.stream_feed_to_predictions: streaming_sql.GAME_BOARD,
    streaming.stream_settle_predictions: streaming_sql.SETTLED_PREDICTIONS,
}

every_query = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def compare_selected(request, spark, data_dir):
    """Run comparisons for selected tests using this fixture, concurrently to keep cores busy."""

    def compare(query):
        assert_matches_sql(query(spark, str(data_dir)), SQL_BY_QUERY[query], data_dir)

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    selected_queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, test_data):
    return compare_selected(request, spark, test_data / "sf0.01")


@pytest.fixture(scope="module")
def on_corrupted_tables(request, spark, test_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_copy(test_data / "sf0.001", data_dir, seed=1)
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return compare_selected(request, shuffle_session, data_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    write_input_tables(data_dir, **{table: [] for table in NON_NULL_COLUMNS})
    return compare_selected(request, spark, data_dir)


@every_query
def test_query_matches_sql(on_sample_tables, query):
    on_sample_tables[query].result()


@every_query
def test_query_matches_sql_on_corrupted_tables(on_corrupted_tables, query):
    on_corrupted_tables[query].result()


@every_query
def test_query_matches_sql_on_empty_tables(on_empty_tables, query):
    on_empty_tables[query].result()
