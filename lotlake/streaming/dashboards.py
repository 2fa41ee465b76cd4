"""Aggregate tables for live dashboards, updated incrementally with each micro-batch of new files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds.ads import with_event_flags
from lotlake.functions.times import truncate_to_hour
from lotlake.lake.partitions import DAY, with_day
from lotlake.lake.tables import Lake
from lotlake.lake.totals import RunningTotals
from lotlake.operators.groups import partial_aggregates
from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.plans.marketing.kpis import event_counts, with_rates
from lotlake.plans.social.sentiment import score_counts, with_mean_score, with_scores
from lotlake.plans.traffic.requests import is_server_error
from lotlake.session import materialize, clone_session
from lotlake.streaming.appends import filter_new_rows
from lotlake.streaming.following import (
    process_available_batches,
    process_new_ad_events,
    read_post_stream,
    read_request_stream,
)

# Deduplication key. Includes event_type so a simultaneous click and impression both count.
EVENT_KEY = ("timestamp", "ad_id", "campaignid", "event_type")

ALERT_WINDOW = "15 minutes"
ALERT_EVERY = "5 minutes"
# An alert requires both a minimum server error count and an error rate of at least 1 in N.
ALERT_MIN_ERRORS, ALERT_ONE_IN = 5, 5
# The streaming state is small, so it does not need all of the cluster's shuffle partitions.
ALERT_STATE_STORES = 4


def update_campaign_kpis(
    lake: Lake, folder: str, table: str = "hourly_campaign_kpis", **options: str
) -> None:
    """Incrementally update hourly campaign counts and rates from new ad files.

    Distinct events are stored in `<table>_events` to deduplicate redelivered rows across batches.
    """
    events_table = f"{table}_events"
    measures = {"events": (F.sum, F.lit(1)), **event_counts()}
    keys = ["campaignid", "hour_start", DAY]
    totals = RunningTotals(table, keys, dict.fromkeys(measures, F.sum), with_rates, DAY)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        events_df = with_day(
            filter_valid_timestamps(batch_df).select(*EVENT_KEY).distinct()
        )
        new_events_df = materialize(
            filter_new_rows(lake, events_df, events_table, EVENT_KEY)
        )
        hourly_groups = (
            with_event_flags(new_events_df)
            .withColumn("hour_start", truncate_to_hour("timestamp"))
            .groupBy(*keys)
        )
        # Write totals first: if the job fails between writes, a retry still sees the events as new.
        totals.add(lake, hourly_groups.agg(*partial_aggregates(measures)), batch)
        lake.append(new_events_df, events_table, batch, DAY)

    process_new_ad_events(lake, events_table, folder, write_batch, **options)


def update_brand_sentiment(
    lake: Lake,
    folder: str,
    table: str = "brand_sentiment",
    lexicon: DataFrame | None = None,
    **options: str,
) -> None:
    """Incrementally update sentiment per car model from new post files.

    Posts are scored with `lexicon`, which defaults to the lake's `sentiment_lexicon` table.
    """
    lexicon = lake.read("sentiment_lexicon") if lexicon is None else lexicon
    keys = ["car_make", "car_model"]
    measures = {**score_counts(), "last_post": (F.max, "timestamp")}
    merge_functions = {name: aggregate for name, (aggregate, _) in measures.items()}
    totals = RunningTotals(table, keys, merge_functions, with_mean_score)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        subtotals_df = (
            with_scores(batch_df, lexicon)
            .groupBy(*keys)
            .agg(*partial_aggregates(measures))
        )
        totals.add(lake, subtotals_df, batch)

    posts_df = read_post_stream(lake.spark, folder, **options)
    process_available_batches(
        lake, table, posts_df.select(*keys, "timestamp", "post_content"), write_batch
    )


def update_error_alerts(
    lake: Lake, folder: str, table: str = "error_alerts", **options: str
) -> None:
    """Incrementally update sliding-window server error alerts from new log files.

    The state store holds two counts per window, with 288 windows a day regardless of traffic.
    Late-arriving records update their event-time windows, which may raise or clear an alert.
    """
    spark = clone_session(
        lake.spark, {"spark.sql.shuffle.partitions": str(ALERT_STATE_STORES)}
    )
    windowed_df = (
        filter_valid_timestamps(read_request_stream(spark, folder, **options))
        .groupBy(F.window("timestamp", ALERT_WINDOW, ALERT_EVERY))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("server_errors"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "requests",
            "server_errors",
            "server_errors / requests AS error_rate",
        )
    )
    error_count = F.col("server_errors")
    is_alert = (error_count >= ALERT_MIN_ERRORS) & (
        error_count * ALERT_ONE_IN >= F.col("requests")
    )

    def write_batch(updates_df: DataFrame, batch: str) -> None:
        # Spark commits state only when the rows are computed, so materialize even a replayed batch.
        updates_df = materialize(updates_df)
        alerts_df = updates_df.filter(is_alert)
        if lake.exists(table):
            alerts_df = alerts_df.unionByName(
                lake.read(table).join(updates_df, "window_start", "anti")
            )
        lake.rewrite(alerts_df.hint("rebalance"), table, batch)

    process_available_batches(
        lake, table, windowed_df, write_batch, output_mode="update"
    )
