"""Sessionize events without sorting all of a high-volume visitor's events in one task.

Time is bucketed into slots as long as the session timeout, so a visitor's events in one slot always
belong to the same session. A regular aggregation reduces each slot to a span, and only the spans
are sorted and merged. With a 30-minute timeout that is at most 48 rows per visitor per day,
regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.times import seconds_since_year_one, seconds_between
from lotlake.operators.groups import Measure, merged_aggregates, partial_aggregates


def time_slot_index(timestamp: Column, max_gap: int) -> Column:
    """Return the index of the `max_gap`-second slot that contains the timestamp."""
    return F.floor(seconds_since_year_one(timestamp) / max_gap)


def aggregate_slot_spans(
    events: DataFrame, key: str, max_gap: int, *aggregates: Column
) -> DataFrame:
    """Return one span from `session_start` to `session_end` per key and `timestamp` slot."""
    return (
        events.groupBy(key, time_slot_index(F.col("timestamp"), max_gap).alias("_slot"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            *aggregates,
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge a key's spans into sessions where they overlap or are at most `max_gap` seconds apart.

    The aggregates may reference `pause_before`, the seconds since the session's previous span.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    window = Window.partitionBy(key).orderBy(start, end)
    prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = start <= prev_end + F.make_dt_interval(secs=F.lit(max_gap))
    session_index = F.count_if(F.col("pause_before").isNull()).over(window)
    return (
        spans.withColumn(
            "pause_before", F.when(is_same_session, seconds_between(prev_end, start))
        )
        .withColumn("_session", session_index)
        .groupBy(key, "_session")
        .agg(
            F.min(start).alias("session_start"),
            F.max(end).alias("session_end"),
            seconds_between(F.min(start), F.max(end)).alias("duration_seconds"),
            *aggregates,
        )
        .drop("_session")
    )


def sessionize(
    events: DataFrame, key: str, max_gap: int, **measures: Measure
) -> DataFrame:
    """Return one row per session, splitting each key's events at gaps over `max_gap` seconds."""
    spans = aggregate_slot_spans(events, key, max_gap, *partial_aggregates(measures))
    return merge_spans(spans, key, max_gap, *merged_aggregates(measures))
