"""Scheduled job that incrementally ingests all four feeds and refreshes their dashboards.

The landing zone has one folder per feed, such as `ad_events.csv`, partitioned by landing date,
such as `landed_on=2024-03-08`. Files may arrive at any time, but must be immutable once landed.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.feeds import ads, posts, transactions
from lotlake.functions.numbers import total
from lotlake.lake.partitions import (
    DAY,
    MONTH,
    partition_filter,
    get_affected_partitions,
    with_day,
    with_month,
)
from lotlake.lake.reports import MaterializedReport
from lotlake.lake.tables import Lake
from lotlake.operators.groups import dedupe_in_ranges
from lotlake.operators.schemas import merge_schemas
from lotlake.plans.deliveries import log_table, transaction_table
from lotlake.plans.marketing.kpis import event_totals, with_kpis
from lotlake.plans.sales.revenue import period_totals, with_growth
from lotlake.plans.social.sentiment import as_mean_scores, daily_score_counts
from lotlake.plans.traffic.volume import status_totals, with_share_of_date
from lotlake.session import (
    materialize_for_join,
    run_concurrently,
    create_small_dataframe,
)
from lotlake.sources.files import scan_csv, scan_json_multiline, scan_text
from lotlake.sources.folders import exists
from lotlake.sources.raw import LANDED_ON
from lotlake.sources.sqlite import scan_database_table
from lotlake.streaming.following import process_new_files

LEXICON = "sentiment_lexicon"
REPORT_SCHEMA = (
    "dataset string, new_rows bigint, table_rows bigint, dashboard_rows bigint,"
    " dashboard_total double"
)


class _Feed(NamedTuple):
    """Configuration for ingesting a feed's files into the source table of its `dashboard`.

    `figure` is the dashboard column that is summed in the run report.
    """

    entry: str
    read: Callable[[SparkSession, list[str]], DataFrame]
    store: Callable[[Lake, DataFrame, str], None]
    dashboard: MaterializedReport
    figure: str


def refresh_lake(lake: Lake, landing: str) -> DataFrame:
    """Ingest unprocessed files and return summary metrics for each feed's stored data.

    The resulting tables match a full load, except that later transactions correct earlier ones.
    Stale dashboards are refreshed from the changed partitions, so rerunning after a failure
    completes the remaining work without creating duplicates. The `LEXICON` table must exist in
    the lake.
    """
    jobs = (partial(_refresh_feed, lake, landing, feed) for feed in _FEEDS)
    return create_small_dataframe(
        lake.spark, run_concurrently(lake.spark, *jobs), REPORT_SCHEMA
    )


def _refresh_feed(lake: Lake, landing: str, feed: _Feed) -> tuple:
    dataset = feed.entry.partition(".")[0]
    folder = f"{landing}/{feed.entry}"
    batch_row_counts = []
    table = feed.dashboard.source

    def ingest_files(files: list[str], batch: str) -> None:
        raw = feed.read(lake.spark, files)
        feed.store(lake, raw, batch)
        batch_row_counts.append(raw.count())

    if exists(lake.spark, folder):
        process_new_files(lake, table, folder, ingest_files)
    if not lake.exists(table):
        return dataset, 0, 0, 0, 0.0

    feed.dashboard.refresh(lake)
    metrics_df = lake.read(feed.dashboard.table).agg(
        F.count("*"), total(feed.figure).cast("double")
    )
    return dataset, sum(batch_row_counts), lake.read(table).count(), *metrics_df.first()


def _merge_ads(lake: Lake, raw: DataFrame, batch: str) -> None:
    """Upsert ad events by rewriting the affected day partitions.

    A late-arriving duplicate may replace an existing row. New and existing rows are deduplicated
    in a single shuffle, which also partitions them by day.
    """
    events_df = materialize_for_join(
        with_day(ads.with_event_flags(ads.get_complete_ad_events(raw)))
    )
    if lake.exists("ad_events"):
        existing_df = lake.read("ad_events").filter(
            partition_filter(DAY, get_affected_partitions(events_df, DAY))
        )
        events_df = merge_schemas(events_df, existing_df)
    deduped_df = dedupe_in_ranges(events_df, [DAY, *ads.KEY])
    lake.rewrite(deduped_df, "ad_events", batch, DAY, rebalance=False)


def _read_sales(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read transactions from SQLite files, parsing the landing date from each file path.

    The merge reads its input several times, so materialize it to scan the databases only once.
    """
    sales_df = scan_database_table(
        spark, files, "car_transactions", transactions.SCHEMA, path_column=LANDED_ON
    )
    landing_date = F.regexp_extract(LANDED_ON, rf".*/{LANDED_ON}=([^/]*)/", 1).try_cast(
        "date"
    )
    error_message = F.concat(
        F.col(LANDED_ON), F.lit(f" is in no folder {LANDED_ON}=<day>")
    )
    dated_df = sales_df.withColumn(
        LANDED_ON, F.coalesce(landing_date, F.raise_error(error_message))
    )
    return materialize_for_join(dated_df)


def _append_posts(lake: Lake, raw: DataFrame, batch: str) -> None:
    lake.append(with_month(posts.clean_social_posts(raw)), "social_posts", batch, MONTH)


_FEEDS = (
    _Feed(
        entry="ad_events.csv",
        read=partial(scan_csv, schema=ads.SCHEMA),
        store=_merge_ads,
        dashboard=MaterializedReport(
            "campaign_kpis",
            source="ad_events",
            keys=["campaignid"],
            subtotals=lambda events_df, group_cols: event_totals(
                events_df, ["campaignid", *group_cols]
            ),
            finish=with_kpis,
        ),
        figure="clicks",
    ),
    _Feed(
        entry="car_transactions.db",
        read=_read_sales,
        store=transaction_table.merge_delivery,
        dashboard=MaterializedReport(
            "sales_trend",
            source=transaction_table.TABLE,
            keys=["month"],
            subtotals=period_totals,
            finish=with_growth,
        ),
        figure="revenue",
    ),
    _Feed(
        entry="web_logs.txt",
        read=scan_text,
        store=log_table.add_log_delivery,
        dashboard=MaterializedReport(
            "traffic_trend",
            source=log_table.TABLE,
            keys=["date", "status_category"],
            subtotals=status_totals,
            finish=with_share_of_date,
        ),
        figure="requests",
    ),
    _Feed(
        entry="social_posts.json",
        read=lambda spark, files: scan_json_multiline(spark, files, posts.SCHEMA).rows,
        store=_append_posts,
        dashboard=MaterializedReport(
            "sentiment_trend",
            source="social_posts",
            keys=["day", "car_make"],
            subtotals=daily_score_counts,
            finish=as_mean_scores,
            lookups=[LEXICON],
        ),
        figure="positive_posts",
    ),
)
