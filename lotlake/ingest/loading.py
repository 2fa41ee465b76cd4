"""Load datasets into the lake, each overwriting the table named after its file stem."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotlake.ingest.datasets import (
    KNOWN_DATASETS,
    Dataset,
    read_dataset,
    split_stem_and_format,
)
from lotlake.lake.tables import Lake
from lotlake.session import run_concurrently, create_small_dataframe
from lotlake.sources.files import Scan
from lotlake.sources.folders import list_names

logger = logging.getLogger(__name__)

WRITTEN = "written"
EMPTY = "empty"
FAILED = "failed"
UNSUPPORTED = "unsupported"
REPORT_SCHEMA = (
    "entry string, format string, table_name string, status string, rows_written bigint,"
    " error string"
)


class LoadResult(NamedTuple):
    """Result of a single load. The table is unchanged unless the status is `WRITTEN`."""

    status: str
    rows_written: int = 0
    error: str | None = None


def load_dataset(
    lake: Lake, path: str, datasets: Mapping[str, Dataset] = KNOWN_DATASETS
) -> DataFrame:
    """Read, clean and write one dataset, and return the rows written.

    If no rows remain, the existing table is kept and the result is empty. Errors propagate.
    """
    stem, _ = split_stem_and_format(path)
    dataset = datasets.get(stem, Dataset())
    df, verify = read_dataset(lake.spark, path, dataset)
    if lake.replace_unless_empty(df, stem, dataset.partition_by, verify):
        return lake.read(stem)
    return df.limit(0)


def reload_table(
    lake: Lake,
    table: str,
    read_source: Callable[[], Scan],
    partition_by: str | None = None,
) -> LoadResult:
    """Overwrite a table from `read_source`. Failures are logged and reported, not raised."""
    try:
        df, verify = read_source()
        if not lake.replace_unless_empty(df, table, partition_by, verify):
            return LoadResult(EMPTY)
    except Exception as error:
        summary = str(getattr(error, "java_exception", error)).partition("\n")[0]
        logger.error("loading %s failed: %s", table, summary, exc_info=True)
        return LoadResult(FAILED, error=summary)
    return LoadResult(WRITTEN, lake.read(table).count())


def ingest_folder(
    lake: Lake, folder: str, datasets: Mapping[str, Dataset] = KNOWN_DATASETS
) -> DataFrame:
    """Load every entry of a landing folder into the lake, and return a per-entry load report.

    Entries whose stem isn't in `datasets` are loaded without cleaning. Loads run concurrently, and
    one failure doesn't block the others. Entries that share a stem fail because they would
    overwrite the same table. The job is idempotent, even after an interrupted run.
    """
    entries = {
        entry: split_stem_and_format(entry) for entry in list_names(lake.spark, folder)
    }
    stem_counts = Counter(
        stem.lower() for stem, file_format in entries.values() if file_format
    )

    def load_entry(entry: str) -> tuple:
        stem, file_format = entries[entry]
        if file_format is None:
            result = LoadResult(UNSUPPORTED)
        elif stem_counts[stem.lower()] > 1:
            result = LoadResult(
                FAILED, error=f"several entries would become the table {stem!r}"
            )
        else:
            dataset = datasets.get(stem, Dataset())
            read_source = partial(
                read_dataset, lake.spark, f"{folder}/{entry}", dataset
            )
            result = reload_table(lake, stem, read_source, dataset.partition_by)
        return (entry, file_format, stem, *result)

    report_rows = run_concurrently(
        lake.spark, *(partial(load_entry, entry) for entry in entries)
    )
    return create_small_dataframe(lake.spark, report_rows, REPORT_SCHEMA)
