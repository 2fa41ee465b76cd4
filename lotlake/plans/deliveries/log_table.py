"""The stored requests, partitioned by date so that a query on a few days skips all other files."""

from collections.abc import Collection
from datetime import date
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds.web_logs import clean_web_logs, rebalance_by_date
from lotlake.lake.partitions import (
    partition_filter,
    get_affected_partitions,
    parse_partition_values,
)
from lotlake.lake.tables import LOAD_BATCH_COLUMN, Lake
from lotlake.operators.validation import compare_tables
from lotlake.plans.traffic.volume import requests_and_visitors
from lotlake.session import materialize_for_join
from lotlake.sources.raw import LANDED_ON, Landings, Period, parse_batch_periods

TABLE = "web_logs"
PARTITION = "date"


def replace_logs(lake: Lake, raw: DataFrame, table: str = TABLE) -> None:
    """Overwrite the table with the requests in `raw`. Requests with no date get their own partition."""
    landings = Landings(raw)
    full_period = landings.period(landings.days)
    lines = landings.rows(full_period).drop(LANDED_ON)
    lake.replace(clean_web_logs(lines), table, PARTITION, full_period.name)


def backfill_logs(
    lake: Lake, raw: DataFrame, since: date, table: str = TABLE
) -> list[str]:
    """Backfill missing lines for all landing dates and return the delivery names from `since` on.

    Deliveries are named after their landing dates, so each line is loaded exactly once even if the
    raw table grows between runs, including on dates already loaded. A full reload happens only if
    loaded dates have lost lines, or change after compaction has merged their rows with others.
    """
    landings = Landings(raw)
    loaded_periods = parse_batch_periods(lake.batches(table))
    if len(loaded_periods) < len(lake.batches(table)):
        raise RuntimeError(
            f"{table!r} has rows of unknown landing days; load it in full first"
        )
    if _append_missing_lines(lake, landings, loaded_periods, table):

        def gap_key(day: date) -> tuple:
            return day >= since, sum(period.last < day for period in loaded_periods)

        gaps = [
            list(days)
            for _, days in groupby(landings.days_outside(loaded_periods), gap_key)
        ]
        for period in map(landings.period, gaps if gaps or loaded_periods else [[]]):
            add_log_delivery(
                lake, landings.rows(period).drop(LANDED_ON), period.name, table
            )
    else:
        replace_logs(lake, raw, table)
    return [
        period.name
        for period in parse_batch_periods(lake.batches(table))
        if period.first >= since
    ]


def add_log_delivery(
    lake: Lake, lines: DataFrame, delivery: str, table: str = TABLE
) -> None:
    """Idempotently append a delivery's requests to their date partitions, however late they arrive.

    Lines are shuffled before parsing because they are smaller than the parsed rows.
    """
    requests = clean_web_logs(rebalance_by_date(lines))
    lake.append(requests, table, delivery, PARTITION, rebalance=False)


def daily_summary(lake: Lake, table: str = TABLE) -> DataFrame:
    """Return the request count, visitor count, and first and last request times for each date."""
    return (
        lake.read(table)
        .groupBy(PARTITION)
        .agg(
            *requests_and_visitors(),
            F.min("timestamp").alias("first_request"),
            F.max("timestamp").alias("last_request"),
        )
    )


def delivery_summary(
    lake: Lake, deliveries: Collection[str], table: str = TABLE
) -> DataFrame:
    """Return row counts per date: excluding the given deliveries, added by them, and in total."""
    is_added = F.col(LOAD_BATCH_COLUMN).isin(list(deliveries))
    return (
        lake.entry(table)
        .rows()
        .groupBy(PARTITION)
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            F.count("*").alias("rows_after"),
        )
    )


def _append_missing_lines(
    lake: Lake, landings: Landings, loaded_periods: list[Period], table: str
) -> bool:
    """Append late-arriving lines for loaded periods. Return False if a full reload is needed.

    Checksums identify the dates that differ. Only their rows are compared, including duplicates.
    """
    for (first, last), versions in groupby(
        sorted(loaded_periods), attrgetter("first", "last")
    ):
        loaded_versions, current_period = list(versions), landings.period([first, last])
        if current_period == loaded_versions[-1]:
            continue
        if current_period.rows < loaded_versions[-1].rows or _is_compacted(lake, table):
            return False
        expected = clean_web_logs(landings.rows(current_period).drop(LANDED_ON))
        in_period = F.col(LOAD_BATCH_COLUMN).isin(
            [period.name for period in loaded_versions]
        )
        stored = lake.entry(table).rows().filter(in_period).select(*expected.columns)
        mismatches = compare_tables(expected, stored, PARTITION).filter("NOT identical")
        date_filter = partition_filter(
            PARTITION, get_affected_partitions(mismatches, PARTITION)
        )
        expected = materialize_for_join(expected.filter(date_filter))
        stored = stored.filter(date_filter)
        if not stored.exceptAll(expected).isEmpty():
            return False
        lake.append(expected.exceptAll(stored), table, current_period.name, PARTITION)
    return True


def _is_compacted(lake: Lake, table: str) -> bool:
    """Return whether compaction has moved any rows out of their original delivery's directories."""
    layout = lake.layout(table)
    return not {
        parse_partition_values(name)[LOAD_BATCH_COLUMN] for name in layout.partitions
    } <= set(layout.batches)
