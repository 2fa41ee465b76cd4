"""Marketing reports that run against a lake or a raw zone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotlake.plans import inputs
from lotlake.plans.inputs import Source
from lotlake.plans.marketing import attribution, click_rates, kpis


def campaign_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute click-through rate, conversion rate and spend per campaign."""
    return kpis.campaign_kpis(inputs.ad_events(spark, source, last_column="cost"))


def ad_kpis_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rates and spend by device, country and make, with all subtotals."""
    return kpis.ad_kpis_by_segment(inputs.ad_events(spark, source))


def campaign_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each campaign's cumulative spend and rolling seven-day click-through rate."""
    return kpis.campaign_daily_trend(
        inputs.ad_events(spark, source, last_column="cost")
    )


def compare_ads_in_campaign(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each ad's click-through rate with the rest of its campaign using a z-test."""
    return kpis.compare_ads_in_campaign(
        inputs.ad_events(spark, source, last_column="timestamp")
    )


def conversion_last_click(spark: SparkSession, source: Source) -> DataFrame:
    """Return each conversion with its last-click attribution and time to conversion."""
    return attribution.conversion_last_click(inputs.ad_events(spark, source))


def predict_click_rate(
    spark: SparkSession, source: Source, start: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict CTR per campaign and device from `start` onwards, training on earlier events."""
    return click_rates.predict_click_rate(inputs.ad_events(spark, source), start)
