"""Predefined data quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rinkside.quality import coverage, reconcile
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import FEATURE_SNAPSHOTS, GAMES, OUTCOMES, TEAM_STATS


def data_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standings and snapshot row counts and time ranges, plus sample feature keys."""
    return coverage.summarize_data_status(Warehouse(spark, data_dir))


def standings_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standings coverage and date gaps for each team and season."""
    return coverage.find_calendar_gaps(Warehouse(spark, data_dir).read(TEAM_STATS))


def approx_standings_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct teams and team-days per month in the standings log."""
    return coverage.monthly_coverage(Warehouse(spark, data_dir).read(TEAM_STATS))


def reconcile_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with a missing or inconsistent label, along with the reason."""
    warehouse = Warehouse(spark, data_dir)
    return reconcile.find_label_problems(
        warehouse.read(GAMES), warehouse.read(OUTCOMES)
    )


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standings whose season totals do not match the stored outcomes."""
    warehouse = Warehouse(spark, data_dir)
    return reconcile.miscounted_standings(
        warehouse.read(TEAM_STATS), warehouse.read(GAMES), warehouse.read(OUTCOMES)
    )


def stale_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored snapshot as orphaned, taken too late, stale or current."""
    warehouse = Warehouse(spark, data_dir)
    return reconcile.audit_snapshots(
        warehouse.read(FEATURE_SNAPSHOTS),
        warehouse.read(GAMES),
        warehouse.read(TEAM_STATS),
    )
