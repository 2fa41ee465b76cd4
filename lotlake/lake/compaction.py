"""Compaction of the small files that repeated appends leave in a partitioned table."""

import math
import uuid
from collections import Counter, defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.lake.partitions import parse_partition_values
from lotlake.lake.tables import LOAD_BATCH_COLUMN, Lake
from lotlake.session import create_small_dataframe
from lotlake.sources.folders import list_files, list_names

TARGET_FILE_BYTES = 128 * 1024 * 1024


class BatchPartition(NamedTuple):
    """Location and file statistics for one batch within one partition `value`."""

    partition: str
    value: str | None
    batch: str
    folder: str
    files: int
    size: int


def compact(
    lake: Lake, table: str, partition_by: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition's small files into files of roughly `target_bytes`.

    Large files and partitions whose file count wouldn't shrink are neither read nor rewritten. The
    new files are committed atomically, so an interruption never changes the table's data. Batch
    names are preserved, so appending a compacted batch again is still a no-op.
    Returns `files_before` and `files_after` for each partition.
    """
    version = lake.version(table)
    parts = _list_batch_partitions(lake, table, partition_by)
    candidates = defaultdict(list)
    for part in parts:
        if part.size / part.files < target_bytes / 2:
            candidates[part.value].append(part)
    target_file_counts = {}
    for value, group in candidates.items():
        target_count = math.ceil(sum(part.size for part in group) / target_bytes)
        if target_count < sum(part.files for part in group):
            target_file_counts[value] = target_count

    if parts_to_compact := {
        part for value in target_file_counts for part in candidates[value]
    }:
        folder = _write_compacted(
            lake, table, partition_by, parts_to_compact, target_file_counts
        )
        if lake.version(table) != version:
            raise RuntimeError(
                f"{table!r} was written to while it was compacted; nothing changed"
            )
        _commit_compaction(
            lake, table, partition_by, set(parts) - parts_to_compact, folder
        )

    files_before = _count_files(parts)
    files_after = _count_files(_list_batch_partitions(lake, table, partition_by))
    report_df = create_small_dataframe(
        lake.spark,
        [(value, files_before[value], files_after[value]) for value in files_before],
        f"{partition_by} string, files_before bigint, files_after bigint",
    )
    partition_type = lake.read(table).schema[partition_by].dataType
    return report_df.withColumn(partition_by, F.col(partition_by).cast(partition_type))


def _list_batch_partitions(
    lake: Lake, table: str, partition_by: str
) -> list[BatchPartition]:
    """Return a `BatchPartition` per catalog partition, listing files without opening them."""
    partition_info = []
    for name, folder in lake.layout(table).partitions.items():
        values = parse_partition_values(name)
        if list(values) != [partition_by, LOAD_BATCH_COLUMN]:
            raise ValueError(
                f"{table!r} wasn't built by appends partitioned by {partition_by!r}"
            )
        value, batch = values.values()
        partition_info.append((name, value, batch, f"{lake.folder(table)}/{folder}"))
    if not partition_info:
        return []
    stats_df = (
        list_files(lake.spark, *(folder for *_, folder in partition_info))
        .groupBy(F.regexp_replace("path", "/[^/]*$", ""))
        .agg(F.count("*"), F.sum("length"))
    )
    stats_by_folder = {
        folder: (file_count, size) for folder, file_count, size in stats_df.collect()
    }
    return [
        BatchPartition(*info, *stats_by_folder[info[-1]]) for info in partition_info
    ]


def _count_files(parts: list[BatchPartition]) -> Counter:
    counts = Counter()
    for part in parts:
        counts[part.value] += part.files
    return counts


def _write_compacted(
    lake: Lake,
    table: str,
    partition_by: str,
    parts: set[BatchPartition],
    target_file_counts: dict[str | None, int],
) -> str:
    """Rewrite the given batch partitions to a new folder, using one task per output file."""
    partition_value = F.coalesce(F.col(partition_by).cast("string"), F.lit(""))
    is_selected = F.concat_ws("/", partition_value, LOAD_BATCH_COLUMN).isin(
        [f"{part.value or ''}/{part.batch}" for part in parts]
    )
    index = (
        F.array_position(
            F.lit([key or "" for key in target_file_counts]), partition_value
        ).cast("int")
        - 1
    )
    file_counts = list(target_file_counts.values())
    task_offset = F.lit(list(accumulate(file_counts, initial=0)))[index]
    # Hashing file path and row index spreads duplicate rows evenly and is deterministic on retry.
    salt = F.hash("_metadata.file_path", "_metadata.row_index")
    folder = lake.new_folder(table)
    (
        lake.entry(table)
        .rows()
        .filter(is_selected)
        .repartitionById(
            sum(file_counts), task_offset + F.pmod(salt, F.lit(file_counts)[index])
        )
        .drop(LOAD_BATCH_COLUMN)
        .write.parquet(folder, partitionBy=partition_by)
    )
    return folder


def _commit_compaction(
    lake: Lake,
    table: str,
    partition_by: str,
    retained_parts: set[BatchPartition],
    folder: str,
) -> None:
    """Commit a snapshot of the retained batch partitions plus the compacted files in `folder`."""
    snapshot = lake.layout(table)
    batch = f"compacted-{uuid.uuid4().hex}"
    partitions = {
        part.partition: snapshot.partitions[part.partition] for part in retained_parts
    }
    folder_name = folder.rpartition("/")[2]
    for name in list_names(lake.spark, folder):
        partitions[f"{name}/{LOAD_BATCH_COLUMN}={batch}"] = f"{folder_name}/{name}"
    lake.publish(table, snapshot._replace(folder=folder_name, partitions=partitions))
