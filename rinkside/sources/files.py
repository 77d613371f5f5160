"""File-based standings sources outside the tables: cached documents and legacy Parquet files."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rinkside.measures import LATE_ADDED_MEASURES
from rinkside.session import create_local_df
from rinkside.sources.folders import exists, resolve_hadoop_path, mark_complete
from rinkside.tables import TEAM_STATS


def write_document_folder(documents_df: DataFrame, output_dir: str) -> None:
    """Write one file per `body` to a new directory, partitioned by `league_id` and `request_date`.

    Rows must be unique on those two columns. On a mounted file system, tasks write the files
    directly: without its native library, Hadoop would spawn three processes per file just to set
    permissions.
    """
    spark = documents_df.sparkSession
    partition_cols = ["league_id", "request_date"]
    repartitioned_df = documents_df.repartition(
        spark.sparkContext.defaultParallelism, *partition_cols
    )
    fs, path = resolve_hadoop_path(spark, output_dir)
    if fs.getUri().getScheme() != "file":
        repartitioned_df.select(*partition_cols, "body").write.partitionBy(
            *partition_cols
        ).text(output_dir)
        return
    root = fs.makeQualified(path).toUri().getPath()

    def write_document(row: Row) -> None:
        partition_dir = Path(
            root, f"league_id={row.league_id}", f"request_date={row.request_date}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        # Add a newline like Spark's text writer, so an empty body is not skipped as an empty file.
        (partition_dir / "standings.json").write_bytes(row.body + b"\n")

    fs.mkdirs(path)
    repartitioned_df.selectExpr(
        "league_id", "string(request_date)", "binary(body)"
    ).foreach(write_document)
    mark_complete(spark, output_dir)


def read_document_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file under `<input_dir>/league_id=<id>/request_date=<day>/` as one row's `body`.

    League and date come from the path. Files are read whole, so a document may span lines and a
    malformed one does not affect the others. An empty cache returns an empty DataFrame.
    """
    fs, league_pattern = resolve_hadoop_path(spark, f"{input_dir}/league_id=*")
    if exists(spark, input_dir) and not fs.globStatus(league_pattern):
        return create_local_df(
            spark, [], "league_id bigint, request_date date, body string"
        )
    schema = "value string, league_id bigint, request_date date"
    files_df = spark.read.schema(schema).text(input_dir, wholetext=True)
    return files_df.select("league_id", "request_date", F.col("value").alias("body"))


def read_mixed_standings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read standings files with mixed schemas, filling measures missing from older files with 0.

    The explicit schema resolves columns by name without reading every Parquet footer first.
    """
    return (
        spark.read.schema(TEAM_STATS.schema)
        .parquet(*paths)
        .fillna(0, LATE_ADDED_MEASURES)
    )
