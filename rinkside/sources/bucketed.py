"""Table copies bucketed and sorted by `game_id` for shuffle-free joins.

Useful when the same tables are joined repeatedly, as in training runs and backtests: the
snapshot JSON is shuffled once, when the copy is written, rather than once per join.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame

from rinkside.session import run_concurrently
from rinkside.sources.folders import WRITE_SUCCESS_MARKER
from rinkside.sources.warehouse import Warehouse
from rinkside.tables import Table


@dataclass(frozen=True)
class BucketedTables:
    """Bucketed warehouse tables as of their last `copy`. Use about one bucket per gigabyte."""

    warehouse: Warehouse
    buckets: int

    def copy(self, tables: Iterable[Table]) -> None:
        """Write a new bucketed copy of each table, with one file per bucket."""
        run_concurrently(
            self.warehouse.spark, (partial(self._write, table) for table in tables)
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest bucketed copy, registering it in the session catalog if needed."""
        path = self.warehouse.folder(self._folder_name(table)).latest()
        if path is None:
            raise FileNotFoundError(
                f"{table.name} has no copy in {self.buckets} buckets"
            )
        spark = self.warehouse.spark
        name = self._catalog_name(table, path)
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet "
            f"CLUSTERED BY (game_id) SORTED BY (game_id) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        return spark.table(name)

    def _write(self, table: Table) -> None:
        path = self.warehouse.folder(self._folder_name(table)).next_version()
        writer = self.warehouse.read(table).repartition(self.buckets, "game_id").write
        writer = (
            writer.format("parquet").bucketBy(self.buckets, "game_id").sortBy("game_id")
        )
        writer.options(path=path, **WRITE_SUCCESS_MARKER).saveAsTable(
            self._catalog_name(table, path)
        )

    def _folder_name(self, table: Table) -> str:
        return f"{table.name}_in_{self.buckets}_buckets"

    def _catalog_name(self, table: Table, path: str) -> str:
        """Return a table name unique to this copy, so catalog entries never need to be dropped."""
        copy_id = (
            f"{self.warehouse.output_dir} {self.buckets} {path.rpartition('/')[2]}"
        )
        return f"{table.name}_{sha256(copy_id.encode()).hexdigest()[:16]}"
