"""Sale price statistics. Only positive amounts count, because missing ones are loaded as 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.operators.groups import join_salted_lookup
from lotlake.operators.medians import median_of_counts, upper_median_by
from lotlake.session import materialize, materialize_for_join

MODEL_KEY = ["car_name", "car_model"]
PERCENTILES = (5, 25, 50, 75, 95, 99)


def filter_priced_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions with a known (positive) price."""
    return transactions.filter(F.col("amount") > 0)


def median_price_by_age(transactions: DataFrame) -> DataFrame:
    """Compute the exact median price by model and age in years, and its ratio to that at age 0."""
    sales = (
        filter_priced_transactions(transactions)
        .withColumn("age_years", F.year("transaction_date") - F.col("car_model_year"))
        .dropna(subset=[*MODEL_KEY, "age_years"])
    )
    amount = F.col("amount")
    new_car_price = F.max(F.when(F.col("age_years") == 0, amount)).over(
        Window.partitionBy(*MODEL_KEY)
    )
    return upper_median_by(sales, [*MODEL_KEY, "age_years"], "amount").select(
        *MODEL_KEY,
        "age_years",
        F.col("group_rows").alias("transactions"),
        amount.alias("median_amount"),
        (amount / new_car_price).alias("retained_value"),
    )


def impute_missing_amounts(transactions: DataFrame) -> DataFrame:
    """Impute missing prices with the car model's median, falling back to the overall median."""
    sales = materialize(transactions.select("transaction_id", *MODEL_KEY, "amount"))
    counts = (
        filter_priced_transactions(sales)
        .groupingSets([[*MODEL_KEY, "amount"], ["amount"]], *MODEL_KEY, "amount")
        .agg((F.grouping_id() > 0).alias("overall"), F.count("*").alias("count"))
    )
    medians = materialize_for_join(
        median_of_counts(counts, ["overall", *MODEL_KEY], ["amount"])
    )
    model_medians = medians.filter(~F.col("overall")).select(
        *MODEL_KEY, F.col("amount").alias("typical")
    )

    candidates = {
        "given": F.when(F.col("amount") > 0, F.col("amount")),
        "model": F.col("typical"),
        "overall": medians.filter("overall").select("amount").scalar(),
    }
    sources = (
        F.when(amount.isNotNull(), source) for source, amount in candidates.items()
    )
    return join_salted_lookup(
        sales, model_medians, MODEL_KEY, spread_by=["transaction_id"]
    ).select(
        "transaction_id",
        F.coalesce(*candidates.values()).alias("amount"),
        F.coalesce(*sources, F.lit("none")).alias("amount_source"),
    )


def approx_amount_quantiles(
    transactions: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate price percentiles per make using mergeable, bounded-size quantile sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("amount", probabilities, int(1 / rank_error))
    return (
        filter_priced_transactions(transactions)
        .groupBy("car_name")
        .agg(
            F.count("*").alias("transactions"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("amounts"),
        )
        .select(
            "car_name",
            "transactions",
            F.explode("amounts").alias("percentile", "amount"),
        )
        .select("car_name", "percentile", "transactions", "amount")
    )
