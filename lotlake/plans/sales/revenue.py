"""Revenue by period, country and model. Reports include all transactions unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.numbers import total
from lotlake.functions.times import truncate_to_month
from lotlake.operators import parsing
from lotlake.operators.groups import top_per_group

GRAINS = ("week", "month", "quarter", "year")
HIERARCHY = ("sale_year", "country", "car_name", "car_model")
STATUSES = ("completed", "pending", "failed", "cancelled", "refunded")


def filter_dated_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions with a valid date."""
    return parsing.filter_valid_timestamps(transactions, "transaction_date")


def period_totals(
    transactions: DataFrame, grain: str = "month", by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate transaction counts and revenue by `grain` (one of `GRAINS`) and `by` columns."""
    if grain not in GRAINS:
        raise ValueError(f"the grain has to be one of {GRAINS}, not {grain!r}")
    return (
        filter_dated_transactions(transactions)
        .groupBy(F.trunc("transaction_date", grain).alias(grain), *by)
        .agg(F.count("*").alias("transactions"), total("amount").alias("revenue"))
    )


def with_growth(totals: DataFrame, grain: str = "month") -> DataFrame:
    """Add previous-period revenue and growth to `period_totals`, skipping periods without sales."""
    previous_revenue = F.lag("revenue").over(Window.orderBy(grain))
    growth = F.expr("try_divide(revenue - previous_revenue, previous_revenue)")
    return totals.withColumn("previous_revenue", previous_revenue).withColumn(
        "growth", growth
    )


def sales_trend(transactions: DataFrame, grain: str = "month") -> DataFrame:
    """Compute revenue by `grain` (one of `GRAINS`) and growth since the last period with sales."""
    return with_growth(period_totals(transactions, grain), grain)


def daily_revenue_fluctuation(
    transactions: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compute gap-filled daily revenue per country and its z-score against a trailing baseline."""
    country_window = Window.partitionBy("country").orderBy("day")
    dates_until_next_sale = F.sequence(
        "day", F.coalesce(F.lead("day").over(country_window) - 1, "day")
    )
    daily_revenue = (
        filter_dated_transactions(transactions)
        .groupBy("country", F.col("transaction_date").alias("day"))
        .agg(total("amount").alias("revenue"))
        .withColumn("days", dates_until_next_sale)
        .select(
            "country", F.posexplode("days").alias("days_since_sale", "day"), "revenue"
        )
        .withColumn(
            "revenue",
            F.when(F.col("days_since_sale") == 0, F.col("revenue")).otherwise(0),
        )
    )
    baseline_window = country_window.rowsBetween(-baseline_days, -1)
    baseline = F.when(
        F.row_number().over(country_window) > baseline_days,
        F.avg("revenue").over(baseline_window),
    )
    has_variance = F.min("revenue").over(baseline_window) < F.max("revenue").over(
        baseline_window
    )
    z_score = F.when(
        has_variance,
        (F.col("revenue") - baseline) / F.stddev("revenue").over(baseline_window),
    )
    return daily_revenue.select(
        "country",
        "day",
        "revenue",
        baseline.alias("baseline"),
        z_score.alias("z_score"),
    )


def sales_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up sales along `HIERARCHY`; `level` is the number of columns a row is grouped by.

    The rollup is built from totals at the finest grain, so each transaction is aggregated once.
    """
    base_totals = (
        transactions.withColumn("sale_year", F.year("transaction_date"))
        .groupBy(*HIERARCHY)
        .agg(
            F.count("*").alias("transactions"),
            total("amount").alias("revenue"),
            F.count("amount").alias("amounts"),
        )
    )
    return (
        base_totals.rollup(*HIERARCHY)
        .agg(
            (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
            F.try_divide(F.sum("revenue"), F.sum("amounts")).alias("mean_amount"),
        )
        .select("level", *HIERARCHY, "transactions", "revenue", "mean_amount")
    )


def top_models_by_country(transactions: DataFrame, limit: int = 5) -> DataFrame:
    """Return top-selling models per country and year, with market share and prior-year count."""
    market_key = ["country", "sale_year"]
    model_key = ["car_name", "car_model"]
    prior_year_window = (
        Window.partitionBy("country", *model_key)
        .orderBy("sale_year")
        .rangeBetween(-1, -1)
    )
    sales_count = F.sum("transactions")
    model_sales = (
        filter_dated_transactions(transactions)
        .dropna(subset=model_key)
        .withColumn("sale_year", F.year("transaction_date"))
        .groupBy(*market_key, *model_key)
        .agg(F.count("*").alias("transactions"), total("amount").alias("revenue"))
        .withColumn(
            "previous_transactions",
            F.coalesce(sales_count.over(prior_year_window), F.lit(0)),
        )
        .withColumn(
            "share",
            F.col("transactions") / sales_count.over(Window.partitionBy(*market_key)),
        )
    )
    return top_per_group(
        model_sales, market_key, [F.desc("transactions"), *model_key], limit
    ).select(
        *market_key,
        "position",
        *model_key,
        "transactions",
        "revenue",
        "share",
        "previous_transactions",
    )


def payment_status_mix(transactions: DataFrame) -> DataFrame:
    """Count monthly transactions by status and payment method, both case-insensitive."""
    status = F.col("status")
    return (
        filter_dated_transactions(transactions)
        .withColumn("status", F.lower("transaction_status"))
        .groupBy(
            truncate_to_month("transaction_date").alias("month"),
            F.lower("payment_method").alias("payment_method"),
        )
        .agg(
            F.count("*").alias("transactions"),
            *(F.count_if(status == name).alias(name) for name in STATUSES),
            F.count_if(~status.isin(*STATUSES)).alias("other"),
            total(F.when(status == "completed", F.col("amount"))).alias(
                "completed_revenue"
            ),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("transactions"))
    )
