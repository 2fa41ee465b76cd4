"""Sales reports that run against a lake or a raw zone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotlake.plans import inputs
from lotlake.plans.inputs import Source
from lotlake.plans.sales import buyers, forecast, prices, revenue, valuation


def sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue, transaction counts and growth."""
    return revenue.sales_trend(inputs.transactions(spark, source))


def daily_revenue_fluctuation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each country's daily revenue with its trailing four-week baseline."""
    return revenue.daily_revenue_fluctuation(inputs.transactions(spark, source))


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue by year, country, make and model."""
    return revenue.sales_rollup(inputs.transactions(spark, source))


def top_models_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five best-selling models per country and year."""
    return revenue.top_models_by_country(inputs.transactions(spark, source))


def payment_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions by status after all corrections, per month and payment method."""
    return revenue.payment_status_mix(inputs.read_latest_transactions(spark, source))


def median_price_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's retained value by age from exact median prices."""
    return prices.median_price_by_age(inputs.transactions(spark, source))


def impute_missing_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each transaction's price, imputing missing values with medians."""
    return prices.impute_missing_amounts(inputs.transactions(spark, source))


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate price percentiles per make."""
    return prices.approx_amount_quantiles(inputs.transactions(spark, source))


def buyer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Rank buyers by lifetime revenue."""
    return buyers.buyer_lifetime_value(inputs.transactions(spark, source))


def link_buyer_records(spark: SparkSession, source: Source) -> DataFrame:
    """Link name variants that refer to the same buyer."""
    return buyers.link_buyer_records(inputs.transactions(spark, source))


def predict_sale_amount(
    spark: SparkSession, source: Source, start: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the price of each sale from `start` onwards, training on earlier sales."""
    return valuation.predict_sale_amount(inputs.transactions(spark, source), start)


def forecast_daily_sales(
    spark: SparkSession, source: Source, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast daily sales per country for four weeks from `start`, using earlier sales."""
    return forecast.forecast_daily_sales(inputs.transactions(spark, source), start)
