"""Car make reports that run against a lake or a raw zone."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.plans import inputs
from lotlake.plans.inputs import Source
from lotlake.plans.makes import overview


def make_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether makes are consistent across ad events, transactions and posts."""
    return overview.make_consistency(
        inputs.ad_events(spark, source, last_column="car_name"),
        inputs.transactions(spark, source),
        inputs.posts(spark, source),
    )


def make_monthly_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ad spend, sales and sentiment by make and month."""
    return overview.make_monthly_overview(
        inputs.ad_events(spark, source, last_column="car_name"),
        inputs.transactions(spark, source),
        inputs.posts(spark, source),
        inputs.read_lexicon(spark, source),
    )


def sentiment_sales_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each make's monthly sentiment with its sales 0, 1 and 2 months later."""
    return overview.sentiment_sales_correlation(
        inputs.transactions(spark, source),
        inputs.posts(spark, source),
        inputs.read_lexicon(spark, source),
    )
