"""Read SQLite files in parallel on the executors.

Files on a mounted file system, which all executors must see under the same path, are split into
rowid ranges. SQLite can't open files in HDFS or an object store, so each remote file is loaded
fully into memory, once, by a single task. Remote files over Spark's limit are rejected up front.
"""

import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing, suppress
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.functions.quoting import identifier
from lotlake.operators.cleaning import require_columns
from lotlake.session import create_small_dataframe
from lotlake.sources.folders import (
    Paths,
    full_uri,
    list_files,
    escape_glob_path,
    read_bytes,
)

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 64 * 1024 * 1024
MAX_REMOTE_BYTES = 2_000_000_000
# Table definitions are nearly always within this many bytes of the start of a database file.
_HEAD_BYTES = 1024 * 1024
_ROWS_PER_BATCH = 10_000
# File bytes per padding row: 5 MB of remote files fills Spark's default 10,000-row Arrow batch.
_BYTES_PER_ROW = 512
_LAYOUT_SCHEMA = "tables array<string>, columns array<array<string>>"
# Supported Spark types, mapped to their SQLite and Arrow equivalents.
_TYPES = {
    "bigint": ("INTEGER", pa.int64()),
    "double": ("REAL", pa.float64()),
    "string": ("TEXT", pa.string()),
    "binary": ("BLOB", pa.binary()),
}
# Substrings of SQLite declared types, mapped to Spark types. Anything else is read as a string.
_DECLARED_TYPES = {
    "INT": "bigint",
    "REAL": "double",
    "FLOA": "double",
    "DOUB": "double",
    "NUMERIC": "double",
    "DECIMAL": "double",
    "BLOB": "binary",
}


class MissingTableError(ValueError):
    """Raised when no database file contains the requested table."""


def scan_database_table(
    spark: SparkSession,
    path: Paths,
    table: str | None = None,
    schema: str | None = None,
    split_bytes: int = SPLIT_BYTES,
    path_column: str | None = None,
) -> DataFrame:
    """Read each row of a table exactly once from SQLite files (or folders) with the same schema.

    `table` is optional if the files contain only one. Columns in `schema` are required and read as
    its types; other columns use the type declared in the file. SQLite is dynamically typed, so
    declare dirty columns as strings: a value that doesn't fit a numeric column raises an error.
    If set, `path_column` adds a column with each row's source file path.
    """
    paths = [path] if isinstance(path, str) else path
    listing = list_files(spark, *paths).withColumn(
        "splits", F.ceil(F.col("length") / split_bytes)
    )
    schema_df = (
        create_small_dataframe(spark, [], schema) if schema else spark.range(0).select()
    )
    path_field = {path_column: "string"} if path_column else {}
    total_splits, max_file_size, sample_path = listing.agg(
        F.sum("splits"), F.max("length"), F.min_by("path", "length")
    ).first()
    if not total_splits:
        return schema_df.withColumns({name: F.lit("") for name in path_field})

    if full_uri(spark, sample_path).startswith("file:"):
        files = listing.select(
            "path", "splits", F.col("_metadata.file_path").alias("uri")
        )
        layouts = (
            files.mapInArrow(partial(_describe, table), _LAYOUT_SCHEMA)
            .distinct()
            .take(2)
        )
        splits_df = files.withColumn(
            "split", F.explode(F.sequence(F.lit(0), F.col("splits") - 1))
        )
        splits_df = splits_df.repartition(
            min(total_splits, _target_parallelism(spark)), "uri", "split"
        )
    elif max_file_size > MAX_REMOTE_BYTES:
        raise ValueError(
            f"{path} holds a database of {max_file_size} bytes. Above {MAX_REMOTE_BYTES}, a file has to"
            " lie on a file system that all executors have mounted, or be delivered in parts"
        )
    else:
        layouts = [_fetch_remote_layout(spark, sample_path, table)]
        splits_df = _pad_for_arrow_batches(listing).withColumns(
            {"splits": F.lit(1), "split": F.lit(0)}
        )

    table, columns = _resolve_common_layout(layouts, table, path)
    overrides = {name.lower(): data_type for name, data_type in schema_df.dtypes}
    types = {
        name: overrides.get(name.lower()) or _spark_type(dtype)
        for name, dtype in columns
    }
    df = splits_df.mapInArrow(
        partial(_read_splits, table, columns, types, path_column),
        ", ".join(
            f"{identifier(name)} {dtype}"
            for name, dtype in (types | path_field).items()
        ),
    )
    return require_columns(df, schema_df.columns)


def _target_parallelism(spark: SparkSession) -> int:
    """Return a task count that balances load across cores without one task per small file."""
    return 4 * spark.sparkContext.defaultParallelism


def _pad_for_arrow_batches(files: DataFrame) -> DataFrame:
    """Return each file's `path` and `content`, padded with null rows in proportion to its size.

    Arrow batches are limited by row count, so padding sends a worker only a few megabytes of files
    at a time, however many its task has. Spark's own byte limit can only be set session-wide.
    """
    padding = F.array_repeat(
        F.lit(None), (F.col("length") / _BYTES_PER_ROW).cast("int")
    )
    return files.select(
        F.inline(F.concat(F.array(F.struct("path", "content")), padding))
    )


def _resolve_common_layout(
    layouts: list, table: str | None, path: Paths
) -> tuple[str, list]:
    """Validate that all files share one table layout and return its stored name and columns."""
    if table and not any(tables for tables, _ in layouts):
        raise MissingTableError(f"no database file in {path} holds the table {table!r}")
    for tables, _ in layouts:
        if len(tables) != 1:
            expected = f"the table {table!r}" if table else f"one table, not {tables}"
            raise ValueError(f"every database file in {path} has to hold {expected}")
    if len(layouts) > 1:
        raise ValueError(
            f"the database files in {path} differ in their layout: {layouts}"
        )
    (name,), columns = layouts[0]
    return name, columns


def _fetch_remote_layout(
    spark: SparkSession, file: str, table: str | None
) -> tuple[list, list]:
    """Read a remote file's layout from its first bytes, falling back to a full read in a task."""
    with closing(sqlite3.connect(":memory:")) as connection, suppress(
        sqlite3.DatabaseError
    ):
        connection.deserialize(read_bytes(spark, file, _HEAD_BYTES))
        # This pragma lets SQLite open a database that is shorter than its header declares.
        connection.execute("PRAGMA writable_schema = ON")
        if _read_table_layout(connection, None)[0]:
            return _read_table_layout(connection, table)
    content_df = list_files(spark, escape_glob_path(file)).select("content")
    return content_df.mapInArrow(partial(_describe, table), _LAYOUT_SCHEMA).first()


def _spark_type(declared_type: str) -> str:
    matches = (
        dtype for key, dtype in _DECLARED_TYPES.items() if key in declared_type.upper()
    )
    return next(matches, "string")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _connections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, sqlite3.Connection]]:
    """Yield each file in a task with a read-only connection, copying one file at a time."""
    for batch in batches:
        for index in pc.indices_nonzero(batch[0].is_valid()).to_pylist():
            (file,) = batch.slice(index, 1).to_pylist()
            database_uri = f"{file['uri']}?mode=ro" if "uri" in file else ":memory:"
            with closing(sqlite3.connect(database_uri, uri=True)) as connection:
                if "content" in file:
                    connection.deserialize(file["content"])
                yield file, connection


def _read_table_layout(
    connection: sqlite3.Connection, table: str | None
) -> tuple[list, list]:
    """Return the tables matching `table` (all if None) and their columns with declared types."""
    rows = connection.execute(
        "SELECT tables.name, columns.name, columns.type"
        " FROM sqlite_schema AS tables, pragma_table_info(tables.name) AS columns"
        " WHERE tables.name = coalesce(?, tables.name) COLLATE NOCASE"
        " AND tables.name NOT GLOB 'sqlite_*' ORDER BY tables.name, columns.cid",
        [table],
    ).fetchall()
    return sorted({row[0] for row in rows}), [list(row[1:]) for row in rows]


def _describe(
    table: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    string_list_type = pa.list_(pa.string())
    schema = pa.schema(
        {"tables": string_list_type, "columns": pa.list_(string_list_type)}
    )
    for _, connection in _connections(batches):
        yield pa.record_batch(
            [[part] for part in _read_table_layout(connection, table)], schema=schema
        )


def _read_splits(
    table: str,
    columns: list,
    types: dict[str, str],
    path_column: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read each split assigned to a task and yield its rows as Arrow batches."""
    select_list = ", ".join(
        _build_cast_sql(_quote_identifier(name), _TYPES[dtype][0])
        for name, dtype in types.items()
    )
    for file, connection in _connections(batches):
        if _read_table_layout(connection, table)[1] != columns:
            raise ValueError(
                f"{file['path']} differs from the other files in its table {table!r}"
            )
        predicate = _build_split_sql(connection, table, file["split"], file["splits"])
        cursor = connection.execute(
            f"SELECT {select_list} FROM {_quote_identifier(table)} WHERE {predicate}"
        )
        while rows := cursor.fetchmany(_ROWS_PER_BATCH):
            arrays = dict(
                zip(types, map(_to_arrow_array, types, types.values(), zip(*rows)))
            )
            if path_column:
                arrays[path_column] = pa.repeat(file["path"], len(rows))
            yield pa.record_batch(arrays)


def _build_cast_sql(column: str, sqlite_type: str) -> str:
    """Build SQL to cast a column. Non-numeric values stay text, as SQLite would cast them to 0."""
    cast = f"CAST({column} AS {sqlite_type})"
    if sqlite_type in ("INTEGER", "REAL"):
        return f"iif({cast} = {column}, {cast}, CAST({column} AS TEXT))"
    return cast


def _to_arrow_array(column: str, data_type: str, values: tuple) -> pa.Array:
    try:
        return pa.array(values, _TYPES[data_type][1])
    except pa.ArrowException as error:
        raise ValueError(
            f"{column} isn't all {data_type}; declare it a string: {error}"
        ) from error


def _build_split_sql(
    connection: sqlite3.Connection, table: str, split: int, splits: int
) -> str:
    """Build a split's SQL predicate. If the table has no rowids, the first split reads all rows."""
    has_row_ids = connection.execute(
        "SELECT type = 'table' AND NOT wr AND NOT EXISTS"
        " (SELECT 1 FROM pragma_table_info(:table) WHERE lower(name) = '_rowid_')"
        " FROM pragma_table_list(:table)",
        {"table": table},
    ).fetchone()[0]
    if not has_row_ids:
        return "TRUE" if split == 0 else "FALSE"
    min_id, max_id = (
        connection.execute(
            f"SELECT {agg}(_rowid_) FROM {_quote_identifier(table)}"
        ).fetchone()[0]
        or 0
        for agg in ("min", "max")
    )
    start, stop = (
        min_id + (max_id - min_id + 1) * index // splits for index in (split, split + 1)
    )
    return f"_rowid_ BETWEEN {start} AND {stop - 1}" if start < stop else "FALSE"
