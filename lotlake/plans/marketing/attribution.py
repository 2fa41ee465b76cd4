"""Last-click attribution of conversions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.times import seconds_since_year_one, seconds_between
from lotlake.operators.ordering import BLOCK, with_lookback_blocks
from lotlake.operators.parsing import filter_valid_timestamps

# Events have no user id, so clicks and conversions are matched on these columns.
AUDIENCE = ("ad_id", "device_type", "country")
WEEK_SECONDS = 7 * 24 * 60 * 60


def conversion_last_click(
    events: DataFrame, lookback_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Attribute each conversion to its audience's latest click in the lookback window, if any.

    Clicks and conversions are sorted together in lookback-sized time blocks to avoid a join. An
    ad has at most one event per second, which bounds the partition size even for a hot key.
    """
    event_time = F.col("timestamp")
    is_click = F.col("click") == 1
    timeline = with_lookback_blocks(
        filter_valid_timestamps(events).filter(is_click | (F.col("conversion") == 1)),
        position=seconds_since_year_one(event_time),
        reach=F.col("click") * lookback_seconds,
        width=lookback_seconds,
    )
    last_click = F.max(F.when(is_click, event_time)).over(
        Window.partitionBy(BLOCK, *AUDIENCE).orderBy(event_time)
    )
    clicked_at = F.when(
        seconds_between(F.col("latest"), event_time) <= lookback_seconds,
        F.col("latest"),
    )
    return (
        timeline.withColumn("latest", last_click)
        .filter(~is_click)
        .select(
            "ad_id",
            event_time.alias("converted_at"),
            "campaignid",
            clicked_at.alias("clicked_at"),
            seconds_between(clicked_at, event_time).alias("delay_seconds"),
        )
    )
