"""Read and write access to the Parquet tables used by jobs."""

from collections.abc import Callable, Collection
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.functions.dates import timestamp_literal
from rinkside.functions.documents import as_json
from rinkside.operators.diff import BEFORE, mark_as_inserted, is_new_or_changed, digest
from rinkside.operators.merge import (
    INCOMING,
    allocate_ids,
    first_per_key_with_facts,
    insert_missing,
    bloom_filter_by_keys,
    union_with_source_flag,
    upsert,
    upsert_priority_order,
    filter_by_keys,
)
from rinkside.session import (
    MAX_BROADCAST_ROWS,
    create_local_df,
    materialize,
    disable_broadcast,
    new_run_folder,
)
from rinkside.sources.folders import VersionedFolder, exists
from rinkside.sources.partitions import (
    COMPRESSION,
    Partition,
    PartitionedFolder,
    season_folder,
    season_partition,
)
from rinkside.tables import GAME_SEASON, GAMES, Table

# Change log columns for tables with `followed` set: a sequence number that increases with every
# write (0 for input rows), and a flag for rows deleted by that write.
CHANGE_NO = "change_no"
IS_REMOVED = "is_removed"
# Written by a table's initial merge to flag the rows it inserted or whose values it changed.
_IS_CHANGED = "_is_changed"

# Receives the rows a merge is about to insert or update, with the previous row in `before`.
ChangeCallback = Callable[[DataFrame], None]


class TableSource(Protocol):
    """Interface for reading tables."""

    def read(self, table: Table) -> DataFrame: ...


class Warehouse:
    """Table store that reads input from `<data_dir>/<name>.parquet` and writes to `output_dir`.

    `data_dir` is read-only. Once a table has been written, reads return the written version.
    `output_dir` defaults to a new folder under `spark.checkpoint.dir`. Concurrent writes to the
    same table are not supported.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        if not exists(spark, data_dir):
            raise FileNotFoundError(f"no such data folder: {data_dir}")
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.output_dir = (output_dir or new_run_folder(spark)).rstrip("/")
        self._table_folders: dict[str, PartitionedFolder] = {}

    def folder(self, name: str) -> VersionedFolder:
        """Return the output folder for the named table or file set."""
        return VersionedFolder(self.spark, f"{self.output_dir}/{name}")

    def is_written(self, table: Table) -> bool:
        return self.folder(table.name).latest() is not None

    def read(self, table: Table) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        if not self.is_written(table):
            return self.read_input(table)
        return self.read_partitions(table).drop(*table.partition_columns)

    def read_season(self, table: Table, season: str | None) -> DataFrame:
        """Read one season's rows. Pass None to select the rows of unknown games."""
        folder_name = season_folder(season)
        if self.is_written(table):
            partitions = self._folder_of(table).partitions()
            df = self.read_partitions(
                table, [p for p in partitions if p[0] == folder_name]
            )
        else:
            df = self.with_partition(table, self.read_input(table))
        return df.filter(F.col(GAME_SEASON).eqNullSafe(folder_name)).drop(
            *table.partition_columns
        )

    def read_partitions(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the given output partitions (all by default), including the partition columns."""
        return self._folder_of(table).read(table.schema, partitions)

    def read_input(self, table: Table) -> DataFrame:
        """Read the input table from `data_dir`, ignoring any written versions."""
        path = f"{self.data_dir}/{table.name}.parquet"
        if table.must_exist and not exists(self.spark, path):
            raise FileNotFoundError(f"{self.data_dir} has no {table.name}.parquet")
        return self._scan(table.schema, path)

    def history(self, table: Table) -> DataFrame:
        """Return all rows that `stream` would emit if started now, excluding delete records."""
        change_log = self._scan(_change_log_schema(table), self._changes_path(table))
        upserts = change_log.filter(~F.col(IS_REMOVED)).drop(CHANGE_NO, IS_REMOVED)
        return self.read_input(table).union(upserts)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's input files as they arrive, plus its change log if `followed` is set.

        Delete records contain only the key. Retrying an interrupted merge can emit duplicate
        rows.
        """

        def read_stream(folder: str, name: str, schema: str) -> DataFrame:
            reader = self.spark.readStream.schema(schema)
            if files_per_batch is not None:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            # Use a glob pattern so the path can be a single file or not exist yet.
            return reader.parquet(f"{folder}/{{{name}}}")

        input_stream = read_stream(self.data_dir, f"{table.name}.parquet", table.schema)
        if not table.followed:
            return input_stream
        folder, _, name = self._changes_path(table).rpartition("/")
        input_stream = input_stream.withColumns(
            {CHANGE_NO: F.lit(0), IS_REMOVED: F.lit(False)}
        )
        return input_stream.union(read_stream(folder, name, _change_log_schema(table)))

    def with_partition(self, table: Table, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` and add each row's current partition values."""
        return self._placed(table, df.selectExpr(*table.columns))

    def _placed(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Add partition columns. Pass `keys` to avoid reshuffling rows partitioned by key."""
        season = season_partition(F.col("season")).alias(GAME_SEASON)
        if table.by_season and "season" in table.columns:
            df = df.select("*", season)
        elif table.by_season:
            seasons = disable_broadcast(self.read(GAMES).select("game_id", season))
            if keys is not None:
                seasons = disable_broadcast(
                    keys.join(seasons, "game_id", "left").distinct()
                )
            df = df.join(seasons, "game_id" if keys is None else keys.columns, "left")
        if table.divided_by is not None:
            df = df.withColumn(table.divided_by.name, F.expr(table.divided_by.sql))
        return df

    def write(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Atomically overwrite the table or the given partitions, bypassing the change log."""
        folder = self._folder_of(table)
        target_partitions = folder.partitions() if partitions is None else partitions
        folder.write(self.with_partition(table, df), table.key, target_partitions)

    def merge(
        self,
        table: Table,
        incoming: DataFrame,
        now: datetime | None = None,
        announce: ChangeCallback | None = None,
    ) -> None:
        """Merge rows using the table's merge rules, setting any audit timestamps from `now`.

        The initial merge partitions the entire input table. Later merges rewrite only partitions
        with changed rows. `announce` is called before the commit, so retrying an interrupted merge
        reports the same changes again. `incoming` is evaluated more than once, so materialize it
        if it is expensive to compute. Structs supplied for string columns are stored as JSON.
        """
        incoming = _fill_generated_columns(table, incoming, now)
        if not self.is_written(table):
            self._merge_into_input(table, incoming, announce)
        elif (existing := self._held(table, incoming)) is not None:
            partitioned = self.with_partition(
                table, _encode_json_columns(table, incoming)
            )
            changes = materialize(self._changes(table, existing, partitioned))
            old_rows = changes.filter(F.col(BEFORE).isNotNull()).select(f"{BEFORE}.*")
            self._exchange(table, old_rows, changes, announce)

    def replace(
        self, table: Table, keys: DataFrame, incoming: DataFrame | None = None
    ) -> None:
        """Delete the rows matching `keys` and insert `incoming`, regardless of row versions."""
        if incoming is None:
            incoming = create_local_df(self.spark, [], table.schema)
        incoming = incoming.selectExpr(*table.columns)
        if table.followed:
            deleted_keys = filter_by_keys(keys, incoming, table.key, present=False)
            self._log(table, deleted_keys.select(*table.key), is_removed=True)
        keys = keys.select(*table.key).union(incoming.select(*table.key))
        if not self.is_written(table):
            self._publish(table, mark_as_inserted(incoming), None)
            retained = filter_by_keys(
                self.read_input(table), keys, table.key, present=False
            )
            self.write(table, self._merged(table, retained, incoming))
        elif (existing := self._held(table, keys)) is not None:
            self._exchange(
                table, existing, mark_as_inserted(self.with_partition(table, incoming))
            )

    def restore(self, table: Table, keys: DataFrame) -> None:
        """Revert the given keys to their input rows, deleting those absent from the input."""
        self.replace(
            table, keys, filter_by_keys(self.read_input(table), keys, table.key)
        )

    def _merge_into_input(
        self, table: Table, incoming: DataFrame, announce: ChangeCallback | None
    ) -> None:
        """Run the initial merge, reading changes back from its output to avoid recomputing it."""
        existing = self.read_input(table)
        key_cols = list(table.key)
        track_changes = table.followed or announce is not None
        folder = self._folder_of(table)
        columns = [*table.columns, *table.partition_columns]
        row_hash = digest(table.values) if track_changes else F.lit(None).cast("binary")
        is_repartitioned = table.divided_by is not None
        number = self.folder(table.name).next_number()

        def with_previous_value(
            current: DataFrame, previous: DataFrame, value: Column
        ) -> DataFrame:
            versions = previous.select(
                *key_cols, *table.kept, value.alias(BEFORE)
            ).groupBy(key_cols)
            latest = versions.agg(
                F.max_by(BEFORE, F.struct(*key_cols, *table.kept)).alias(BEFORE)
            )
            return current.join(disable_broadcast(latest), key_cols, "left")

        def publish(written: DataFrame) -> None:
            changes = written.filter(_IS_CHANGED).selectExpr(*table.columns)
            if announce is not None:
                old_rows = filter_by_keys(
                    existing,
                    _broadcast_keys_if_small(changes.select(key_cols), changes.count()),
                    key_cols,
                )
                announce(with_previous_value(changes, old_rows, F.struct("*")))
            if table.followed:
                self._log(table, changes, is_removed=False, number=number)

        if is_repartitioned:
            merged = self._merged_in_place(table, existing, incoming, row_hash)
        else:
            keys = existing.select(key_cols).union(incoming.select(key_cols))
            merged = self._placed(
                table,
                self._merged(table, existing, _encode_json_columns(table, incoming)),
                keys,
            )
            if track_changes:
                candidates = bloom_filter_by_keys(existing, incoming, key_cols)
                merged = with_previous_value(merged.drop(BEFORE), candidates, row_hash)
        if track_changes:
            is_changed = F.col(INCOMING) & ~row_hash.eqNullSafe(F.col(BEFORE))
            columns.append(is_changed.alias(_IS_CHANGED))
        folder.write(
            merged.select(*columns),
            key_cols,
            (),
            publish if track_changes else None,
            is_repartitioned,
        )

    def _merged_in_place(
        self, table: Table, existing: DataFrame, incoming: DataFrame, row_hash: Column
    ) -> DataFrame:
        """Merge and repartition by `divided_by`, with updated rows' old `row_hash` in `before`.

        IDs, preserved columns and seasons are resolved on a narrow projection, so full rows are
        shuffled only once. Documents are shuffled as structs, which are much smaller than JSON.
        """
        key_cols = list(table.key)
        json_cols = _json_struct_columns(table, incoming)
        preserved_cols = list(
            dict.fromkeys([*table.kept, *filter(None, [table.serial])])
        )
        merge_cols = dict.fromkeys([*key_cols, *preserved_cols, *table.version])
        null_hash = F.lit(None).cast("binary")
        candidates, unmatched = (
            bloom_filter_by_keys(existing, incoming, key_cols, present)
            for present in (True, False)
        )
        unmatched = unmatched.select(*merge_cols, null_hash.alias("_summary"))
        needs_season = table.by_season and "season" not in table.columns
        if not needs_season:
            # Unique keys with no incoming row need no conflict resolution.
            duplicate_keys = unmatched.groupBy(key_cols).count().filter("count > 1")
            unmatched = bloom_filter_by_keys(unmatched, duplicate_keys, key_cols)
        narrow_merged = self._merged(
            table,
            candidates.select(*merge_cols, row_hash.alias("_summary")).union(unmatched),
            incoming.select(*merge_cols, null_hash.alias("_summary")),
        )
        metadata = narrow_merged.select(
            *key_cols, *preserved_cols, F.col(BEFORE)["_summary"].alias(BEFORE)
        )
        if needs_season:
            metadata = self._placed(table, metadata).drop(table.divided_by.name)

        if not (table.version or table.insert_only):
            # Incoming rows always take precedence, so avoid shuffling the rows they replace.
            retained = filter_by_keys(
                existing, disable_broadcast(incoming), key_cols, present=False
            )
            existing = bloom_filter_by_keys(existing, retained, key_cols)
        null_string = F.lit(None).cast("string")
        for name in json_cols:
            existing = existing.withColumn(
                f"_{name}", F.lit(None).cast(incoming.schema[name].dataType)
            )
            incoming = incoming.withColumnRenamed(name, f"_{name}").withColumn(
                name, null_string
            )
        order_by = upsert_priority_order(table.version, table.kept)
        order_by = [INCOMING, *table.version] if table.insert_only else order_by
        partition_expr = F.expr(table.divided_by.sql)
        merged = first_per_key_with_facts(
            union_with_source_flag(existing, incoming),
            metadata,
            key_cols,
            order_by,
            partition_expr,
        ).withColumns(
            {name: F.coalesce(name, as_json(F.col(f"_{name}"))) for name in json_cols}
        )
        if GAME_SEASON in merged.columns:
            return merged.withColumn(table.divided_by.name, partition_expr)
        return self._placed(table, merged)

    def _held(self, table: Table, df: DataFrame) -> DataFrame | None:
        """Return the written rows matching the keys in `df`, or None if `df` is empty.

        Prunes partitions that cannot contain the keys. Predicate pushdown skips other games' files.
        """
        partition_expr = F.expr(table.divided_by.sql if table.divided_by else "''")
        bound_exprs = (
            agg("game_id" if table.by_season else F.lit(0)) for agg in (F.min, F.max)
        )
        count, partition_values, *game_id_range = df.agg(
            F.count("*"), F.collect_set(partition_expr), *bound_exprs
        ).first()
        if not count:
            return None
        partitions = self._folder_of(table).partitions().keys()
        if table.divided_by is not None:
            partitions = {p for p in partitions if p[-1] in partition_values}
        existing = self.read_partitions(table, partitions)
        if table.by_season:
            existing = existing.filter(F.col("game_id").between(*game_id_range))
        return filter_by_keys(
            existing, _broadcast_keys_if_small(df.select(*table.key), count), table.key
        )

    def _merged(
        self, table: Table, existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        if table.insert_only:
            merged = insert_missing(existing, incoming, table.key, table.version)
        else:
            merged = upsert(existing, incoming, table.key, table.version, table.kept)
        if table.serial is None:
            return merged
        max_id = (
            self.read(table).agg(F.coalesce(F.max(table.serial), F.lit(0))).scalar()
        )
        with_ids = merged.join(
            allocate_ids(incoming, table.key, max_id), list(table.key), "left"
        )
        return with_ids.withColumn(
            table.serial, F.coalesce(table.serial, "new_id")
        ).drop("new_id")

    def _changes(
        self, table: Table, existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        merged = self._merged(table, existing, incoming)
        return merged.filter(
            F.col(INCOMING) & is_new_or_changed(existing.columns)
        ).drop(INCOMING)

    def _exchange(
        self,
        table: Table,
        old_rows: DataFrame,
        changes: DataFrame,
        announce: ChangeCallback | None = None,
    ) -> None:
        """Rewrite the affected partitions, removing `old_rows` and adding `changes`."""
        columns = [*table.key, *table.partition_columns]
        affected_rows = old_rows.select(columns).union(changes.select(columns))
        partition = F.array(*table.partition_columns).cast("array<string>")
        count, partitions = affected_rows.agg(
            F.count("*"), F.collect_set(partition)
        ).first()
        if not count:
            return
        self._publish(table, changes, announce)
        affected_partitions = set(map(tuple, partitions))
        keys = _broadcast_keys_if_small(affected_rows.select(*table.key), count)
        retained = filter_by_keys(
            self.read_partitions(table, affected_partitions),
            keys,
            table.key,
            present=False,
        )
        self._folder_of(table).write(
            retained.unionByName(changes.drop(BEFORE)), table.key, affected_partitions
        )

    def _publish(
        self, table: Table, changes: DataFrame, announce: ChangeCallback | None
    ) -> None:
        """Publish value changes to the callback and change log, ignoring metadata-only updates."""
        changes = changes.filter(is_new_or_changed(table.values))
        if announce is not None:
            announce(changes)
        if table.followed:
            self._log(table, changes.selectExpr(*table.columns), is_removed=False)

    def _log(
        self, table: Table, df: DataFrame, is_removed: bool, number: int | None = None
    ) -> None:
        """Append rows to the change log under version `number` (the next version by default)."""
        number = number or self.folder(table.name).next_number()
        records = df.withColumns(
            {CHANGE_NO: F.lit(number), IS_REMOVED: F.lit(is_removed)}
        )
        records.write.mode("append").parquet(
            self._changes_path(table), compression=COMPRESSION
        )

    def _changes_path(self, table: Table) -> str:
        return f"{self.output_dir}/{table.name}_changes"

    def _folder_of(self, table: Table) -> PartitionedFolder:
        folder = PartitionedFolder(self.folder(table.name), table.partition_columns)
        return self._table_folders.setdefault(table.name, folder)

    def _scan(self, schema: str, path: str) -> DataFrame:
        if not exists(self.spark, path):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)


def _change_log_schema(table: Table) -> str:
    return f"{table.schema}, {CHANGE_NO} int, {IS_REMOVED} boolean"


def _fill_generated_columns(
    table: Table, df: DataFrame, now: datetime | None
) -> DataFrame:
    generated = {}
    if table.serial is not None:
        generated[table.serial] = F.lit(None).cast("bigint")
    if now is not None:
        generated.update(
            created_at=timestamp_literal(now), updated_at=timestamp_literal(now)
        )
    return df.withColumns(generated).selectExpr(*table.columns)


def _json_struct_columns(table: Table, df: DataFrame) -> list[str]:
    """Return the columns that are structs in `df` but strings in the table schema."""
    struct_cols = (
        name for name, data_type in df.dtypes if data_type.startswith("struct")
    )
    return [name for name in struct_cols if table.columns[name] == "string"]


def _encode_json_columns(table: Table, df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: as_json(F.col(name)) for name in _json_struct_columns(table, df)}
    )


def _broadcast_keys_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast `keys` if small enough, to avoid shuffling the existing rows."""
    can_broadcast = count * len(keys.columns) <= MAX_BROADCAST_ROWS
    return F.broadcast(keys) if can_broadcast else disable_broadcast(keys.distinct())
