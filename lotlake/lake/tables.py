"""The lake: a catalog database of external Parquet tables.

Every write is staged in a new folder. Only after it succeeds is it committed to the table's change
log and registered in the catalog. Writes are therefore atomic even if a job fails or is
interrupted, and files are never modified or deleted. Each table supports one writer at a time.
"""

import re
import threading
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lotlake.functions.quoting import identifier, quote_literal
from lotlake.lake.catalog import NEXT, PREVIOUS, Entry
from lotlake.lake.changes import Change, ChangeLog
from lotlake.lake.partitions import format_partition_name, parse_partition_values
from lotlake.session import new_shared_folder, tune_for_small_partitions
from lotlake.sources import folders

# Innermost partition column of tables written by `append`; records which batch loaded each row.
LOAD_BATCH_COLUMN = "_lotlake_batch"
# Table properties: one per committed batch, plus the last version applied to the catalog entry.
BATCH_PROPERTY = "lotlake.batch."
VERSION_PROPERTY = "lotlake.version"

_CATALOG_LOCK = threading.RLock()


class UnknownTableError(LookupError):
    """Raised when a table doesn't exist in the lake."""


class Lake:
    """Manages the tables of one database, which is created at `location` if it doesn't exist.

    Tables written to that location by other processes are registered lazily on access.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        location_clause = f"LOCATION {quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} {location_clause}"
        )
        tune_for_small_partitions(spark)
        self.spark = spark
        self.database = database
        self.location = spark.catalog.getDatabase(database).locationUri
        self._versions: dict[str, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Lake":
        """Open the existing lake at `location` as a new database in the current catalog."""
        if not folders.exists(spark, location):
            raise FileNotFoundError(f"there is no lake at {location}")
        return cls(spark, f"lake_{uuid.uuid4().hex}", location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared folder."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_shared_folder(spark, "lake")
        )

    def entry(self, table: str) -> Entry:
        """Return the table's catalog entry."""
        return Entry(self.spark, self.database, table)

    def folder(self, table: str) -> str:
        """Return the table's root folder."""
        if not _is_valid_table_name(table):
            raise ValueError(
                f"{table!r} can't name a table; use letters, digits and underscores"
            )
        return f"{self.location}/{table.lower()}"

    def version(self, table: str) -> int:
        """Return the table's current version, which is its number of committed writes.

        If the catalog is behind the change log, because another process wrote the table or a
        writer was interrupted, the table is re-registered first.
        """
        change_log = self._notes(table)
        entry = self.entry(table)
        with _CATALOG_LOCK:
            cached_version = self._versions.get(change_log.folder, 0)
            latest_version = change_log.latest(cached_version)
            if latest_version > cached_version and entry.get_property(
                VERSION_PROPERTY
            ) != str(latest_version):
                self._register(
                    table, latest_version, change_log.table_after(latest_version)
                )
            self._versions[change_log.folder] = latest_version
        return latest_version

    def tables(self) -> list[str]:
        """Return the table names in sorted order."""
        for name in filter(
            _is_valid_table_name, folders.list_names(self.spark, self.location)
        ):
            self.version(name)
        rows = self.spark.sql(f"SHOW TABLES IN {identifier(self.database)}").collect()
        return sorted(
            filter(
                _is_valid_table_name, (row[1] for row in rows if not row.isTemporary)
            )
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the change log or the catalog."""
        return _is_valid_table_name(table) and (
            self.version(table) > 0 or self.entry(table).exists()
        )

    def read(self, table: str) -> DataFrame:
        """Read the full table. Raises `UnknownTableError` if it doesn't exist."""
        if not self.exists(table):
            raise UnknownTableError(
                f"{self.database} has no table {table!r}, only {self.tables()}"
            )
        entry = self.entry(table)
        df = entry.rows()
        is_batch_partitioned = (
            LOAD_BATCH_COLUMN in df.columns
            and LOAD_BATCH_COLUMN in entry.partition_columns()
        )
        return df.drop(LOAD_BATCH_COLUMN) if is_batch_partitioned else df

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against the lake's database."""
        self.tables()
        catalog = self.spark.catalog
        original_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            catalog.setCurrentDatabase(original_database)

    def replace(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        batch: str | None = None,
    ) -> None:
        """Create the table, or replace its data, schema and partitioning.

        If `batch` is given, `df` becomes the first batch of a table that supports `append`.
        """
        self.publish(table, self._stage(df, table, partition_by, batch))

    def replace_unless_empty(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        validate: Callable[[], None] | None = None,
    ) -> bool:
        """Like `replace`, but skip empty input. Returns whether the table was replaced.

        The emptiness check reads the staged files, so `df` is evaluated only once. `validate` runs
        after that check and can raise to abort the commit.
        """
        if not df.columns:
            return False
        change = self._stage(df, table, partition_by)
        staging_folder = f"{self.folder(table)}/{change.folder}"
        if self.spark.read.schema(df.schema).parquet(staging_folder).isEmpty():
            return False
        if validate:
            validate()
        self.publish(table, change)
        return True

    def append(
        self,
        df: DataFrame,
        table: str,
        batch: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append rows without modifying existing files. Idempotent per batch name.

        Columns are matched by name. New columns are added to the table and are null in older rows.
        If `df` is already clustered by partition, disable `rebalance` to avoid a shuffle.
        """
        if not self.has_batch(table, batch):
            self._extend(table, self._stage(df, table, partition_by, batch, rebalance))

    def rewrite(
        self,
        df: DataFrame,
        table: str,
        batch: str,
        partition_by: str | None = None,
        replacing: Collection[str | None] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite partitions, or an entire unpartitioned table. Idempotent per batch name.

        Partitions present in `df` are overwritten; any others listed in `replacing` are dropped.
        See `append` for `rebalance`.
        """
        if not self.has_batch(table, batch):
            change = self._stage(df, table, partition_by, rebalance=rebalance)
            dropped_values = {
                *replacing,
                *(
                    parse_partition_values(name)[partition_by]
                    for name in change.partitions
                ),
            }
            self._extend(
                table, change._replace(emptied=list(dropped_values), batches=[batch])
            )

    def has_batch(self, table: str, batch: str) -> bool:
        """Return whether `batch` has been committed since the table was last replaced."""
        return self.exists(table) and bool(
            self.entry(table).get_property(BATCH_PROPERTY + batch)
        )

    def batches(self, table: str) -> list[str]:
        """Return the names of all batches committed since the table was last replaced."""
        properties = self.entry(table).properties() if self.exists(table) else {}
        return [
            key.removeprefix(BATCH_PROPERTY)
            for key in properties
            if key.startswith(BATCH_PROPERTY)
        ]

    def layout(self, table: str) -> Change:
        """Return the table's current snapshot, including its schema and data folders."""
        if not (version := self.version(table)):
            raise UnknownTableError(f"{self.database} has stored no table {table!r}")
        return self._notes(table).table_after(version)

    def changed_partitions(
        self, table: str, since_version: int
    ) -> set[str | None] | None:
        """Return the top-level partition values whose data changed after `since_version`.

        None means the whole table changed, because it is unpartitioned or has since been replaced.
        """
        changed_values = set()
        for change in map(
            self._notes(table).read, range(since_version + 1, self.version(table) + 1)
        ):
            if change.replaces or not change.partition_columns:
                return None
            column = change.partition_columns[0]
            changed_values.update(
                change.emptied,
                (parse_partition_values(name)[column] for name in change.partitions),
            )
        return changed_values

    def unused_folders(self, table: str) -> list[str]:
        """List folders orphaned by superseded or failed writes, for a retention job.

        Call this only when no write is in progress.
        """
        snapshot = self.layout(table)
        root = self.folder(table)
        referenced_folders = {
            folder.partition("/")[0]
            for folder in (snapshot.folder, *snapshot.partitions.values())
        }
        names = folders.list_names(self.spark, root)
        return [f"{root}/{name}" for name in names if name not in referenced_folders]

    def new_folder(self, table: str) -> str:
        """Return a unique path under the table root for new data files."""
        return f"{self.folder(table)}/{uuid.uuid4().hex}"

    def publish(self, table: str, change: Change) -> None:
        """Commit files staged in a `new_folder` to the table."""
        entry = self.entry(table)
        change_log = self._notes(table)
        with _CATALOG_LOCK:
            version = self.version(table) + 1
            if version == 1 and entry.is_managed():
                raise ValueError(
                    f"{entry} is not an external table; replacing it would delete it"
                )
            change_log.add(version, change)
            self._register(table, version, change)
            self._versions[change_log.folder] = version

    def _notes(self, table: str) -> ChangeLog:
        return ChangeLog(self.spark, self.folder(table))

    def _stage(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None,
        batch: str | None = None,
        rebalance: bool = True,
    ) -> Change:
        """Write uncommitted data files and return a change that replaces the table with them.

        Rebalancing writes one file per small partition and splits large partitions across tasks.
        """
        if batch is not None and not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
            raise ValueError(
                f"{batch!r} can't name a batch; use letters, digits and . _ -"
            )
        if batch and LOAD_BATCH_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"the column name {LOAD_BATCH_COLUMN} is reserved in tables of batches"
            )
        folder = self.new_folder(table)
        if partition_by and rebalance:
            df = df.hint("rebalance", partition_by)
        df.write.parquet(folder, partitionBy=partition_by)

        folder_name = folder.rpartition("/")[2]
        batch_segments = (
            [format_partition_name(LOAD_BATCH_COLUMN, batch)] if batch else []
        )
        if partition_by:
            partition_names = folders.list_names(self.spark, folder)
            partitions = {
                "/".join([name, *batch_segments]): f"{folder_name}/{name}"
                for name in partition_names
            }
        else:
            partitions = dict.fromkeys(batch_segments, folder_name)
        fields = [
            *df.schema,
            *(StructField(LOAD_BATCH_COLUMN, StringType()) for _ in batch_segments),
        ]
        return Change(
            StructType(fields).toNullable().toDDL(),
            [
                column
                for column in (partition_by, batch and LOAD_BATCH_COLUMN)
                if column
            ],
            folder_name,
            partitions,
            emptied=[],
            batches=[batch] if batch else [],
            replaces=True,
        )

    def _extend(self, table: str, change: Change) -> None:
        """Commit staged files as an incremental change, or create the table if it doesn't exist."""
        if self.exists(table):
            entry = self.entry(table)
            requested_columns = change.partition_columns
            if (existing_columns := entry.partition_columns()) != requested_columns:
                raise ValueError(
                    f"{entry} is partitioned by {existing_columns}, not {requested_columns}"
                )
            if not self.version(table):
                raise ValueError(
                    f"{entry} wasn't stored by this lake; replace it first"
                )
            schema = _merge_schemas(
                entry.rows().schema, StructType.fromDDL(change.schema)
            )
            change = change._replace(schema=schema.toDDL(), replaces=False)
        self.publish(table, change)

    def _register(self, table: str, version: int, change: Change) -> None:
        """Apply a change to the catalog. The version is set last to mark the change as complete."""
        entry = self.entry(table)
        root = self.folder(table)
        schema = StructType.fromDDL(change.schema)
        location = f"{root}/{change.folder}"
        partitions = {
            name: f"{root}/{folder}" for name, folder in change.partitions.items()
        }
        properties = {BATCH_PROPERTY + batch: "accepted" for batch in change.batches}
        properties[VERSION_PROPERTY] = str(version)
        if change.replaces:
            entry.redefine(
                schema, change.partition_columns, location, partitions, properties
            )
            return
        entry.add_columns(schema)
        if change.partition_columns:
            column = change.partition_columns[0]
            entry.drop_partitions(
                [format_partition_name(column, value) for value in change.emptied]
            )
            entry.add_partitions(partitions)
        else:
            entry.alter(f"SET LOCATION {quote_literal(location)}")
        entry.set_properties(properties)


def _is_valid_table_name(name: str) -> bool:
    return bool(re.fullmatch(r"\w+", name, re.ASCII)) and not name.endswith(
        (NEXT, PREVIOUS)
    )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new incoming columns to the existing schema. Raises `TypeError` on a type mismatch."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    for field in incoming:
        incoming_type = field.dataType.simpleString()
        if (
            existing_type := existing_types.get(field.name.lower(), incoming_type)
        ) != incoming_type:
            raise TypeError(
                f"{field.name} is stored as {existing_type}, not as {incoming_type}"
            )
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_types),
        ]
    )
