"""Helpers for writing input files in upstream formats, inspecting jobs and injecting failures."""

import csv
import json
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from lotlake.lake.catalog import Entry
from lotlake.lake.tables import Lake


def drop_landed_on(rows: Iterable[dict]) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != "landed_on"}
        for row in rows
    ]


def write_csv(path: Path, rows: Sequence[dict]) -> str:
    rows = drop_landed_on(rows)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, rows[0], dialect="unix", doublequote=False, escapechar="\\"
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def write_json(path: Path, rows: Iterable[dict]) -> str:
    path.write_text(json.dumps(drop_landed_on(rows), indent=2), encoding="utf-8")
    return str(path)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_database(path: Path, table_ddl: str, rows: Sequence[Sequence]) -> str:
    """Write rows to a new SQLite table. `table_ddl` is the text that follows CREATE TABLE."""
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE {table_ddl}")
        for row in rows:
            placeholders = ", ".join("?" * len(row))
            connection.execute(
                f"INSERT INTO {table_ddl.split()[0]} VALUES ({placeholders})", list(row)
            )
    return str(path)


def write_sales(
    path: Path, rows: Sequence[dict], table: str = "car_transactions"
) -> str:
    rows = drop_landed_on(rows)
    return write_database(
        path, f"{table} ({', '.join(rows[0])})", [[*row.values()] for row in rows]
    )


def list_table_files(lake: Lake, table: str, containing: str = "") -> set[str]:
    return {file for file in lake.read(table).inputFiles() if containing in file}


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job that reads them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(urlparse(file).path) for file in files)
    }
    assert original_contents
    for path in original_contents:
        path.write_text("not parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the shuffle records written by each stage in the block."""
    context = spark.sparkContext._jsc.sc()
    record_counts = []
    first_stage_id = context.dagScheduler().nextStageId()
    yield record_counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        record_counts.append(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        )


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(command: int = 0, containing: str = "") -> Iterator[None]:
    """Raise `Stop` instead of applying a selected catalog change.

    `command` is its zero-based index among the changes whose text includes `containing`.
    """
    original_alter = Entry.alter
    match_counter = count()

    def alter_or_raise(entry: Entry, change: str) -> None:
        if containing in f"{entry.table} {change}" and next(match_counter) == command:
            raise Stop(change)
        original_alter(entry, change)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Entry, "alter", alter_or_raise)
        yield
