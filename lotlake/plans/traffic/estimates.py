"""Approximate traffic metrics using sketches whose size is bounded regardless of volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.functions.times import truncate_to_day, truncate_to_month, truncate_to_week
from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.plans.traffic.requests import page

# A visitor sketch has 2 ** 14 registers: 16 KB at most, with a standard error under 1 percent.
SKETCH_BITS = 14
# Counters per page that could qualify; keeps the count error under 20 percent of the threshold.
COUNTERS_PER_PAGE = 20


def daily_visitor_sketches(requests: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of visitors for each day."""
    return (
        filter_valid_timestamps(requests)
        .groupBy(truncate_to_day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("ip", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_unique_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate unique visitors per day, week, month and overall by merging the daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": truncate_to_week("day"),
        "month": truncate_to_month("day"),
        "all": F.lit(None),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period_start"), "requests", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def frequent_pages(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all pages with at least `min_share` of monthly requests, and none below half that."""
    threshold = 0.75 * min_share
    max_pages = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k",
        page(),
        F.lit(max_pages),
        F.lit(math.ceil(COUNTERS_PER_PAGE / threshold)),
    )
    return (
        filter_valid_timestamps(requests)
        .groupBy(truncate_to_month("timestamp").alias("month"))
        .agg(sketch.alias("pages"), F.count("*").alias("month_requests"))
        .select("month", F.inline("pages").alias("page", "requests"), "month_requests")
        .filter(F.col("requests") >= threshold * F.col("month_requests"))
    )
