"""Click-through rate (CTR) prediction.

The prediction is the overall CTR multiplied by device, make and campaign factors. Each factor is
the ratio of observed clicks to the clicks expected from the preceding factors. Factors are
smoothed towards 1 when data is sparse, so a new campaign falls back to the CTR of its device and
make.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.times import truncate_to_day
from lotlake.operators.groups import join_salted_lookup
from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.session import materialize, materialize_for_join

# Ordered from most general to most specific.
FACTORS = ("device", "make", "campaignid")
# Smoothing pseudo-count added to both observed and expected clicks.
PRIOR_CLICKS = 10


def predict_click_rate(events: DataFrame, start: datetime.date) -> DataFrame:
    """Predict CTR per campaign and device from `start` onwards, alongside the actual counts."""
    segments = materialize(
        filter_valid_timestamps(events)
        .groupBy(
            (truncate_to_day("timestamp") < start).alias("past"),
            "campaignid",
            "device_type",
            "car_name",
        )
        .agg(
            F.count("*").alias("events"),
            F.sum("impression").alias("impressions"),
            F.sum("click").alias("clicks"),
        )
        .withColumns(
            {
                "device": _normalize_category("device_type"),
                "make": _normalize_category("car_name"),
            }
        )
    )
    ctr = F.try_divide(F.sum("clicks"), F.sum("impressions"))
    (overall_ctr,) = segments.filter("past").agg(ctr).first()
    predictions = segments.withColumn("rate", F.lit(overall_ctr or 0.0))
    for column in FACTORS:
        predictions = _with_factor(predictions, column)

    weighted_ctr = F.sum(F.col("rate") * F.col("events")) / F.sum("events")
    return (
        predictions.filter(~F.col("past"))
        .groupBy("campaignid", "device_type")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.least(weighted_ctr, F.lit(1.0)).alias("predicted_ctr"),
        )
        .filter("impressions > 0")
    )


def _with_factor(segments: DataFrame, column: str) -> DataFrame:
    """Fit a factor per value of `column` on historical segments and apply it to all segments."""
    expected_clicks = F.sum(F.col("rate") * F.col("impressions"))
    factor = (F.sum("clicks") + PRIOR_CLICKS) / (expected_clicks + PRIOR_CLICKS)
    factors = materialize_for_join(
        segments.filter("past").groupBy(column).agg(factor.alias("factor"))
    )
    return (
        join_salted_lookup(segments, factors, [column], spread_by=FACTORS)
        .withColumn("rate", F.col("rate") * F.coalesce("factor", F.lit(1)))
        .drop("factor")
    )


def _normalize_category(column: str) -> Column:
    return F.coalesce(F.lower(F.trim(column)), F.lit(""))
