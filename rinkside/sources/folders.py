"""Versioned output directories on any Hadoop-compatible file system.

Output is never overwritten. Each write goes to a new version directory and is committed by its
`_SUCCESS` marker, so readers still see the previous version after a partial write.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

VERSION = "version"
# Write options that enable the `_SUCCESS` marker even if the cluster has disabled it.
WRITE_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Write options that skip the marker so that `mark_complete` can write it later.
SKIP_SUCCESS_MARKER = dict.fromkeys(WRITE_SUCCESS_MARKER, "false")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def mark_complete(spark: SparkSession, output_dir: str) -> None:
    fs, path = resolve_hadoop_path(spark, f"{output_dir}/_SUCCESS")
    fs.create(path).close()


@dataclass(frozen=True)
class VersionedFolder:
    """A directory with one subdirectory per write: `version=00000001`, `version=00000002`, etc."""

    spark: SparkSession
    path: str

    def next_number(self) -> int:
        """Return the next version number, higher than any existing one, committed or not."""
        last_path = next(self._begun(), None)
        return int(last_path.rpartition("=")[2]) + 1 if last_path else 1

    def next_version(self) -> str:
        return f"{self.path}/{VERSION}={self.next_number():08d}"

    def newest_first(self) -> Iterator[str]:
        """Iterate over committed version paths, newest first, checking their markers lazily."""
        return (
            path for path in self._begun() if exists(self.spark, f"{path}/_SUCCESS")
        )

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def _begun(self) -> Iterator[str]:
        fs, pattern = resolve_hadoop_path(self.spark, f"{self.path}/{VERSION}=[0-9]*")
        return (
            status.getPath().toString()
            for status in reversed(fs.globStatus(pattern) or ())
        )
