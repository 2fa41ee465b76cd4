"""Click-through rates, conversion rates and spend. A rate is null if its denominator is 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.numbers import finite_or_zero
from lotlake.functions.times import truncate_to_day
from lotlake.operators.groups import Measure, merged_aggregates, partial_aggregates
from lotlake.operators.ordering import with_preceding_weight
from lotlake.operators.parsing import filter_valid_timestamps

SEGMENTS = ("device_type", "country", "car_name")


def event_counts() -> dict[str, Measure]:
    """Return the measures that count impressions, clicks and conversions."""
    return {
        "impressions": (F.sum, "impression"),
        "clicks": (F.sum, "click"),
        "conversions": (F.sum, "conversion"),
    }


def counts_and_spend() -> dict[str, Measure]:
    """Return the `event_counts` measures plus spend, net of refunds."""
    return {**event_counts(), "spend": (F.sum, finite_or_zero(F.col("cost")))}


def with_rates(counts: DataFrame) -> DataFrame:
    """Add CTR (clicks per impression) and conversion rate (conversions per click)."""
    return counts.withColumns(
        {
            "ctr": F.try_divide("clicks", "impressions"),
            "conversion_rate": F.try_divide("conversions", "clicks"),
        }
    )


def event_totals(events: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Aggregate the event count and the `counts_and_spend` measures for each group."""
    aggregates = partial_aggregates(counts_and_spend())
    return events.groupBy(*group_cols).agg(F.count("*").alias("events"), *aggregates)


def with_kpis(totals: DataFrame) -> DataFrame:
    """Add CTR, conversion rate and cost per conversion to the output of `event_totals`."""
    cost_per_conversion = F.try_divide("spend", "conversions")
    return with_rates(totals).withColumn("cost_per_conversion", cost_per_conversion)


def campaign_kpis(
    events: DataFrame, group_cols: Sequence[str] = ("campaignid",)
) -> DataFrame:
    """Compute counts, spend and rates by `group_cols` (per campaign by default)."""
    return with_kpis(event_totals(events, group_cols))


def ad_kpis_by_segment(
    events: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute counts, spend and rates over a cube of `segments`.

    `rolled_up` is the grouping ID: a bitmask of rolled-up columns, first column in the highest bit.
    The cube is built from totals at the finest grain, so each event is aggregated only once.
    """
    measures = counts_and_spend()
    return (
        events.groupBy(*segments)
        .agg(*partial_aggregates(measures))
        .cube(*segments)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"), *merged_aggregates(measures)
        )
        .select("rolled_up", *segments, *measures)
        .transform(with_rates)
    )


def campaign_daily_trend(events: DataFrame) -> DataFrame:
    """Compute daily totals per campaign, with cumulative spend and rolling seven-day CTR."""
    cumulative_window = Window.partitionBy("campaignid").orderBy(F.unix_date("day"))
    rolling_window = cumulative_window.rangeBetween(-6, Window.currentRow)
    return (
        filter_valid_timestamps(events)
        .groupBy("campaignid", truncate_to_day("timestamp").alias("day"))
        .agg(*partial_aggregates(counts_and_spend()))
        .withColumns(
            {
                "spend_to_date": F.sum("spend").over(cumulative_window),
                "ctr_7d": F.try_divide(
                    F.sum("clicks").over(rolling_window),
                    F.sum("impressions").over(rolling_window),
                ),
            }
        )
    )


def compare_ads_in_campaign(events: DataFrame) -> DataFrame:
    """Rank ads with impressions by CTR within each campaign, and z-test each against the rest."""
    ads = (
        events.groupBy("campaignid", "ad_id")
        .agg(F.sum("impression").alias("impressions"), F.sum("click").alias("clicks"))
        .filter("impressions > 0")
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )
    ranked = with_preceding_weight(
        ads,
        ["campaignid"],
        [F.desc("ctr"), F.desc("impressions"), "ad_id"],
        weight=F.lit(1),
        all_impressions=(F.sum, "impressions"),
        all_clicks=(F.sum, "clicks"),
    )
    rest_impressions = F.col("all_impressions") - F.col("impressions")
    rest_ctr = F.try_divide(F.col("all_clicks") - F.col("clicks"), rest_impressions)
    pooled_ctr = F.col("all_clicks") / F.col("all_impressions")
    std_error = _standard_error(pooled_ctr, F.col("impressions"), rest_impressions)
    return ranked.select(
        *ads.columns,
        (F.col("rows_before") + 1).cast("int").alias("position"),
        rest_ctr.alias("rest_ctr"),
        ((F.col("ctr") - rest_ctr) / std_error).alias("z_score"),
    )


def _standard_error(rate: Column, size: Column, other_size: Column) -> Column:
    """Return the pooled standard error for a two-proportion z-test, or null if it is untestable."""
    is_testable = (rate > 0) & (rate < 1) & (other_size > 0)
    return F.when(is_testable, F.sqrt(rate * (1 - rate) * (1 / size + 1 / other_size)))
