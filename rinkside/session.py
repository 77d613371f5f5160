"""Spark session setup, the shared checkpoint directory and job execution helpers."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkside.sources.folders import resolve_hadoop_path

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A backfill generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have a few dozen partitions; listing them on the driver is faster than starting a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Wide rows produce generated methods that are too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
MAX_CONCURRENT_JOBS = 16
MAX_BROADCAST_ROWS = 2_000_000
MAX_HEAVY_ROWS = 100_000
PACKAGE_ARCHIVE = "rinkside-package.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("rinkside")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rinkside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return f"{get_shared_folder(spark)}/rinkside-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    return df.hint("broadcast") if df.count() <= max_rows else df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a potentially large DataFrame is not broadcast via the driver.

    Spark greatly underestimates the size of a few columns from a wide, well-compressed table.
    """
    return df.hint("merge")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors via the shared directory, once per application.

    If the package is running from an archive, `--py-files` has already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            f.endswith(PACKAGE_ARCHIVE) for f in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        archive_path = f"{new_run_folder(spark)}/{PACKAGE_ARCHIVE}"
        fs, path = resolve_hadoop_path(spark, archive_path)
        with closing(fs.create(path)) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(archive_path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    A scan with at least one partition per core is returned unchanged, so large tables are
    never shuffled for this.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def repartition_by_row_count(
    df: DataFrame, row_count: int, rows_per_task: int = MAX_HEAVY_ROWS
) -> DataFrame:
    """Repartition about `row_count` rows across all cores, with at most `rows_per_task` per task.

    Use before expensive work on rows filtered from a larger table, which may be concentrated in
    a few partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, -(-row_count // rows_per_task)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size, such as a catalogue or model coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark jobs concurrently and return their results in order.

    If one fails, its exception is raised and jobs that have not started are cancelled.
    """
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return list(pool.map(lambda target: target(), targets))
