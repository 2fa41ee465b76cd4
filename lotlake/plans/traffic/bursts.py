"""Burst detection for IP addresses whose request rate is too high to be human."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.times import seconds_since_year_one
from lotlake.operators.ordering import BLOCK, with_lookback_blocks
from lotlake.operators.parsing import filter_valid_timestamps

# Each IP's requests are sorted in blocks of this many windows, so few rows are copied for lookback.
SPANS_PER_BLOCK = 60


def request_bursts(
    requests: DataFrame, window_seconds: int = 60, threshold: int = 20
) -> DataFrame:
    """Return IPs with at least `threshold` requests in any sliding window, with their peak."""
    second = F.col("second")
    rolling_count = F.col("load")
    counts_per_second = (
        filter_valid_timestamps(requests)
        .groupBy("ip", "timestamp")
        .count()
        .withColumn("second", seconds_since_year_one(F.col("timestamp")))
    )
    window = (
        Window.partitionBy(BLOCK, "ip")
        .orderBy(second)
        .rangeBetween(1 - window_seconds, 0)
    )
    peak = F.min(
        F.when(rolling_count >= threshold, F.struct(-rolling_count, "timestamp"))
    )
    return (
        with_lookback_blocks(
            counts_per_second,
            second,
            F.lit(window_seconds - 1),
            SPANS_PER_BLOCK * window_seconds,
        )
        .withColumn("load", F.sum("count").over(window))
        .filter(~F.col("borrowed"))
        .groupBy("ip")
        .agg(
            F.sum("count").alias("requests"),
            F.sum(F.when(rolling_count >= threshold, F.col("count"))).alias(
                "burst_requests"
            ),
            F.max(rolling_count).alias("peak_requests"),
            peak["timestamp"].alias("peak_at"),
        )
        .filter(F.col("peak_requests") >= threshold)
    )
