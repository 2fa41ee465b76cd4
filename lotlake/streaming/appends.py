"""Incremental ingestion: append the cleaned rows of new files to partitioned lake tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotlake.feeds import ads
from lotlake.lake.partitions import (
    DAY,
    MONTH,
    partition_filter,
    get_affected_partitions,
    with_day,
    with_month,
)
from lotlake.lake.tables import Lake
from lotlake.operators.groups import dedupe_by_key, filter_by_keys
from lotlake.session import materialize_for_join
from lotlake.streaming.following import (
    process_available_batches,
    process_new_ad_events,
    read_post_stream,
    read_request_stream,
)


def append_web_logs(
    lake: Lake, folder: str, table: str = "web_logs", **options: str
) -> None:
    """Append requests from new log files."""
    requests = read_request_stream(lake.spark, folder, **options)
    process_available_batches(
        lake,
        table,
        requests,
        lambda df, batch_name: lake.append(df, table, batch_name, "date"),
    )


def append_social_posts(
    lake: Lake, folder: str, table: str = "social_posts", **options: str
) -> None:
    """Append posts from new JSON files."""
    posts = with_month(read_post_stream(lake.spark, folder, **options))
    process_available_batches(
        lake,
        table,
        posts,
        lambda df, batch_name: lake.append(df, table, batch_name, MONTH),
    )


def append_ad_events(
    lake: Lake, folder: str, table: str = "ad_events", **options: str
) -> None:
    """Append events from new CSV files, deduplicated by ad and timestamp against the table."""

    def write_batch(df: DataFrame, batch_name: str) -> None:
        new_events = filter_new_rows(
            lake, with_day(dedupe_by_key(df, ads.KEY)), table, ads.KEY
        )
        lake.append(ads.with_event_flags(new_events), table, batch_name, DAY)

    process_new_ad_events(lake, table, folder, write_batch, **options)


def filter_new_rows(
    lake: Lake, df: DataFrame, table: str, keys: Sequence[str]
) -> DataFrame:
    """The rows whose key, which includes their time, isn't in a table partitioned by `DAY`.

    The table itself is the memory of what has been seen, however long ago. Only the key columns of
    the rows' own days are read from it.
    """
    if not lake.exists(table):
        return df
    df = materialize_for_join(df)
    existing_df = lake.read(table).filter(
        partition_filter(DAY, get_affected_partitions(df, DAY))
    )
    return filter_by_keys(df, existing_df, keys, "anti")
