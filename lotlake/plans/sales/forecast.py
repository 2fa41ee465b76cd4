"""Daily sales count forecasts per country.

A forecast is the country's exponentially weighted sales level times weekday and seasonal factors.
Both factors are pooled across countries, because most have too few sales to estimate their own.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.numbers import total
from lotlake.plans.sales.revenue import filter_dated_transactions
from lotlake.session import materialize

# Exponential decay for the sales level, with a half-life of eight weeks.
DAILY_DECAY = 0.5 ** (1 / 56)
# Exactly 52 weeks, so weekdays align year over year.
YEAR_DAYS = 364
# Pseudo-counts that smooth each factor towards 1 when data is sparse.
WEEKDAY_PRIOR = 5
SEASON_PRIOR = 100


def forecast_daily_sales(
    transactions: DataFrame, start: datetime.date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily sales from `start` using earlier sales, alongside the actual counts."""
    daily_sales = materialize(
        filter_dated_transactions(transactions)
        .groupBy("country", F.col("transaction_date").alias("day"))
        .agg(F.count("*").alias("actual"))
    )
    history = daily_sales.withColumn("age", F.datediff(F.lit(start), "day")).filter(
        "age > 0"
    )
    forecast_dates = F.sequence(
        F.lit(start), F.date_add(F.lit(start), horizon_days - 1)
    )
    factor = F.lit(_compute_weekday_factors(history, horizon_days))[F.weekday("day")]
    return (
        history.groupBy("country")
        .agg(_weighted_sales(F.col("age")).alias("weighted_sales"))
        .withColumn("day", F.explode(forecast_dates))
        .join(daily_sales.filter(F.col("day") >= start), ["country", "day"], "left")
        .select(
            "country",
            "day",
            F.coalesce("actual", F.lit(0)).alias("actual"),
            (F.col("weighted_sales") * factor).alias("forecast"),
        )
    )


def _compute_weekday_factors(history: DataFrame, horizon_days: int) -> list[float]:
    """Return Monday-to-Sunday multipliers that convert weighted sales to a daily forecast."""
    sales = F.col("actual")
    age_last_year = F.col("age") - YEAR_DAYS
    pooled = history.agg(
        F.coalesce(F.max("age"), F.lit(1)).alias("days"),
        F.array(*(total(F.when(F.weekday("day") == n, sales)) for n in range(7))).alias(
            "weekdays"
        ),
        _weighted_sales(age_last_year).alias("weighted_last_year"),
        total(F.when(age_last_year.between(1 - horizon_days, 0), sales)).alias(
            "sold_last_year"
        ),
    ).first()

    seasonal_factor = 1.0
    if pooled.days >= YEAR_DAYS + horizon_days:
        level_last_year = pooled.weighted_last_year / _total_weight(
            pooled.days - YEAR_DAYS
        )
        expected_sales = level_last_year * horizon_days
        seasonal_factor = (pooled.sold_last_year + SEASON_PRIOR) / (
            expected_sales + SEASON_PRIOR
        )
    weekday_mean = sum(pooled.weekdays) / 7 + WEEKDAY_PRIOR
    scale = seasonal_factor / _total_weight(pooled.days)
    return [scale * (count + WEEKDAY_PRIOR) / weekday_mean for count in pooled.weekdays]


def _weighted_sales(age: Column) -> Column:
    return total(F.when(age > 0, F.col("actual") * F.pow(DAILY_DECAY, age - 1)))


def _total_weight(days: int) -> float:
    return (1 - DAILY_DECAY**days) / (1 - DAILY_DECAY)
