"""Partitioned Parquet storage with versioned partition overwrites.

This is a dynamic partition overwrite that never deletes data. Replacement partitions are written
to a new version directory, and each partition is read from the latest committed version that
contains it:

    feature_snapshots/version=00000001/game_season=20232024/month=2024-03/
    feature_snapshots/version=00000001/game_season=20242025/month=2025-01/    superseded
    feature_snapshots/version=00000002/game_season=20242025/month=2025-01/
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from hashlib import md5
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.session import create_local_df
from rinkside.sources.folders import (
    SKIP_SUCCESS_MARKER,
    VERSION,
    VersionedFolder,
    resolve_hadoop_path,
    mark_complete,
)

# Partition column values; an unpartitioned table has the single partition `()`.
Partition = tuple[str | None, ...]

# Snapshots repeat their keys in every row, which zstd compresses far better than the default codec.
COMPRESSION = "zstd"
# Spark's placeholder for a null partition value in a directory name.
_NULL = "__HIVE_DEFAULT_PARTITION__"
_PLAIN_SEASON = "[0-9]{1,20}"


def season_partition(season: Column) -> Column:
    """Return a path-safe partition value: the season itself if numeric, otherwise its MD5 hash."""
    return F.when(season.rlike(rf"^{_PLAIN_SEASON}\z"), season).otherwise(F.md5(season))


def season_folder(season: str | None) -> str | None:
    """Compute the `season_partition` value for a single season in Python."""
    is_path_safe = season is None or re.fullmatch(_PLAIN_SEASON, season)
    return season if is_path_safe else md5(season.encode()).hexdigest()


class PartitionedFolder:
    """A Parquet dataset partitioned by string `columns` whose values need no path escaping."""

    def __init__(self, folder: VersionedFolder, columns: Sequence[str]):
        self._folder = folder
        self._spark = folder.spark
        self._columns = columns
        self._seen: tuple[str, Mapping[Partition, str]] = ("", {})

    def partitions(self) -> Mapping[Partition, str]:
        """Return each partition's current path, listing only versions added since the last call."""
        last_version, paths = self._seen
        new_versions = list(
            takewhile(
                lambda version: version > last_version, self._folder.newest_first()
            )
        )
        for version in reversed(new_versions):
            last_version, paths = version, {**paths, **self._written_by(version)}
        self._seen = last_version, paths
        return paths

    def read(
        self, schema: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read `partitions` (all by default), with the partition columns appended to `schema`."""
        current_paths = self.partitions()
        paths = [
            current_paths[key]
            for key in current_paths
            if partitions is None or key in partitions
        ]
        return self._scan(schema, paths)

    def write(
        self,
        df: DataFrame,
        sort_cols: Sequence[str],
        replaced_partitions: Iterable[Partition],
        pre_commit_hook: Callable[[DataFrame], None] | None = None,
        skip_rebalance: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any other `replaced_partitions`.

        Partitioned data is rebalanced across tasks, coalescing small partitions and splitting large
        ones, and each file is sorted by `sort_cols`. Set `skip_rebalance` if `df` is already
        distributed that way.
        `pre_commit_hook` receives the written rows; the write is committed only after it returns.
        """
        version = self._folder.next_version()
        if self._columns:
            for partition in self.partitions().keys() & replaced_partitions:
                fs, path = resolve_hadoop_path(
                    self._spark, f"{version}/{self._subfolder(partition)}"
                )
                fs.mkdirs(path)
            df = df if skip_rebalance else df.hint("rebalance", *self._columns)
            df = df.sortWithinPartitions(*self._columns, *sort_cols)
        writer = df.write.options(**SKIP_SUCCESS_MARKER).partitionBy(*self._columns)
        writer.mode("append").parquet(version, compression=COMPRESSION)
        if pre_commit_hook is not None:
            schema = ", ".join(map(" ".join, df.drop(*self._columns).dtypes))
            pre_commit_hook(self._scan(schema, self._written_by(version).values()))
        mark_complete(self._spark, version)

    def _scan(self, schema: str, paths: Collection[str]) -> DataFrame:
        schema = ", ".join([schema, *(f"{name} string" for name in self._columns)])
        if not paths:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*paths).drop(VERSION)

    def _subfolder(self, partition: Partition) -> str:
        spec = zip(self._columns, partition, strict=True)
        return "/".join(
            f"{name}={_NULL if value is None else value}" for name, value in spec
        )

    def _written_by(self, version: str) -> dict[Partition, str]:
        if not self._columns:
            return {(): version}
        partition_glob = self._subfolder(("*",) * len(self._columns))
        fs, pattern = resolve_hadoop_path(self._spark, f"{version}/{partition_glob}")
        paths = (status.getPath().toString() for status in fs.globStatus(pattern))
        return {self._partition_at(path): path for path in paths}

    def _partition_at(self, path: str) -> Partition:
        values = (
            segment.partition("=")[2]
            for segment in path.split("/")[-len(self._columns) :]
        )
        return tuple(None if value == _NULL else value for value in values)
