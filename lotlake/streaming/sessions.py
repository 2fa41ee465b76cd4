"""Incremental sessionization of web logs, extending and merging visitor sessions as data arrives.

The session table is the only state, so open sessions survive a restart and records may arrive
arbitrarily late. The table is partitioned by session end date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.functions.times import truncate_to_day
from lotlake.lake import partitions
from lotlake.lake.tables import Lake
from lotlake.operators.groups import merged_aggregates, partial_aggregates
from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.operators.sessions import merge_spans, aggregate_slot_spans
from lotlake.plans.traffic.sessions import MAX_PAUSE, session_counts
from lotlake.session import materialize_for_join
from lotlake.streaming.following import process_available_batches, read_request_stream

END_DAY = "end_day"


def update_visitor_sessions(
    lake: Lake, folder: str, table: str = "visitor_sessions", **options: str
) -> None:
    """Incrementally update the session table from new log files."""
    stream_df = read_request_stream(lake.spark, folder, **options)
    requests_df = filter_valid_timestamps(stream_df).select("ip", "timestamp", "status")
    process_available_batches(
        lake,
        table,
        requests_df,
        lambda batch_df, batch: merge_requests_into_sessions(
            lake, batch_df, table, batch
        ),
    )


def merge_requests_into_sessions(
    lake: Lake, requests_df: DataFrame, table: str, batch: str
) -> None:
    """Merge timestamped requests into the session table. Idempotent per batch name.

    Existing sessions for the batch's IP addresses are treated as spans and merged with the new
    spans using the same inactivity gap. Only partitions with changed sessions are rewritten.
    """
    if lake.has_batch(table, batch):
        return
    spans_df = aggregate_slot_spans(
        requests_df, "ip", MAX_PAUSE, *partial_aggregates(session_counts())
    )
    if not lake.exists(table):
        lake.rewrite(_merge_session_spans(spans_df), table, batch, END_DAY)
        return

    spans_df = materialize_for_join(spans_df)
    existing_df = lake.read(table)
    pruned_df = existing_df.filter(
        partitions.partition_filter(END_DAY, _find_affected_days(existing_df, spans_df))
    )
    candidates_df = materialize_for_join(
        pruned_df.join(spans_df.select("ip").distinct(), "ip", "semi")
    )
    merged_df = materialize_for_join(
        _merge_session_spans(
            spans_df.unionByName(candidates_df.select(*spans_df.columns))
        )
    )
    changes_df = (
        candidates_df.unionByName(merged_df)
        .groupBy(*merged_df.columns)
        .count()
        .filter("count = 1")
    )
    changed_days = partitions.get_affected_partitions(changes_df, END_DAY)
    unaffected_df = existing_df.join(candidates_df, ["ip", "session_start"], "anti")
    output_df = merged_df.unionByName(unaffected_df).filter(
        partitions.partition_filter(END_DAY, changed_days)
    )
    lake.rewrite(output_df, table, batch, END_DAY, changed_days)


def _merge_session_spans(spans_df: DataFrame) -> DataFrame:
    sessions_df = merge_spans(
        spans_df, "ip", MAX_PAUSE, *merged_aggregates(session_counts())
    )
    return sessions_df.withColumn(END_DAY, truncate_to_day("session_end"))


def _find_affected_days(existing_df: DataFrame, spans_df: DataFrame) -> set[str]:
    """Return the day partitions that may hold sessions to merge with the new spans.

    These are the days within the inactivity gap of a new span, plus the end days of longer
    sessions overlapping them. The upper bound on `session_start` lets the scan skip files in later
    partitions using their statistics.
    """
    max_gap = F.make_dt_interval(secs=F.lit(MAX_PAUSE))
    boundary_days = F.array(
        truncate_to_day(F.col("session_start") - max_gap),
        truncate_to_day(F.col("session_end") + max_gap),
    )
    nearby_days = partitions.get_affected_partitions(
        spans_df.select(F.explode(boundary_days).alias("day")), "day"
    )
    if not nearby_days:
        return nearby_days
    start_upper_bound = (F.lit(max(nearby_days)).cast("date") + 1).cast("timestamp_ntz")
    overlaps_nearby_days = (F.col("session_start") < start_upper_bound) & F.exists(
        F.lit(sorted(nearby_days)).cast("array<date>"),
        lambda day: day.between(truncate_to_day("session_start"), F.col(END_DAY)),
    )
    other_partitions_df = existing_df.filter(
        (F.col(END_DAY) > min(nearby_days))
        & ~partitions.partition_filter(END_DAY, nearby_days)
    )
    return nearby_days | partitions.get_affected_partitions(
        other_partitions_df.filter(overlaps_nearby_days), END_DAY
    )
