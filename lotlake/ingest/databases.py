"""Load selected tables from multi-table SQLite files."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.functions.quoting import identifier
from lotlake.ingest.datasets import KNOWN_DATASETS, Dataset
from lotlake.ingest.loading import EMPTY, WRITTEN
from lotlake.lake.tables import Lake
from lotlake.session import (
    materialize_for_join,
    run_concurrently,
    create_small_dataframe,
)
from lotlake.sources.sqlite import MissingTableError, scan_database_table

STATUS_MISSING = "missing"
REPORT_SCHEMA = (
    "source_table string, status string, rows_read bigint, rows_written bigint,"
    " columns_written int, null_values bigint"
)


def load_database_tables(
    lake: Lake,
    path: str,
    tables: Iterable[str],
    datasets: Mapping[str, Dataset] = KNOWN_DATASETS,
) -> DataFrame:
    """Overwrite a lake table for each given source table, and return a per-table load report.

    Tables configured in `datasets` are cleaned across all files; others are written as is. If a
    source table is missing, or empty after cleaning, its lake table is left unchanged.
    """

    def load_table(table: str) -> tuple:
        dataset = datasets.get(table, Dataset())
        try:
            source_df = scan_database_table(lake.spark, path, table, dataset.schema)
        except MissingTableError:
            return table, STATUS_MISSING, 0, 0, 0, 0
        # Materialize as Parquet, which is cheap to count, so the databases are read only once.
        raw_df = materialize_for_join(source_df) if dataset.clean else None
        output_df = dataset.clean(raw_df) if dataset.clean else source_df
        if not lake.replace_unless_empty(output_df, table, dataset.partition_by):
            return table, EMPTY, raw_df.count() if dataset.clean else 0, 0, 0, 0
        count_exprs = (F.count(identifier(name)) for name in output_df.columns)
        rows_written, *non_null_counts = (
            lake.read(table).agg(F.count("*"), *count_exprs).first()
        )
        rows_read = raw_df.count() if dataset.clean else rows_written
        return (
            table,
            WRITTEN,
            rows_read,
            rows_written,
            len(non_null_counts),
            rows_written * len(non_null_counts) - sum(non_null_counts),
        )

    report_rows = run_concurrently(
        lake.spark, *(partial(load_table, table) for table in dict.fromkeys(tables))
    )
    return create_small_dataframe(lake.spark, report_rows, REPORT_SCHEMA)
