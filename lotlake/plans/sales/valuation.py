"""Sale price prediction.

Make, model, age and country have multiplicative effects on price, so the model is a ridge
regression on log price.
"""

import datetime
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.plans.sales.prices import filter_priced_transactions
from lotlake.session import materialize

CATEGORICAL_FEATURES = ["make", "model", "market", "age_class"]
# Number of feature hashing buckets, which bounds the model size regardless of name cardinality.
NAME_BUCKETS = 2**18
# Cars are assumed to stop depreciating beyond this age.
MAX_AGE_YEARS = 30
# Prices that differ from the initial fit by more than this factor are treated as data entry errors.
OUTLIER_FACTOR = 3
RIDGE = 0.001
MEDIAN_ACCURACY = 200


def predict_sale_amount(transactions: DataFrame, start: datetime.date) -> DataFrame:
    """Predict prices from `start` onwards, training on earlier sales; null if there are none."""
    sales = materialize(
        with_price_features(filter_priced_transactions(transactions))
        .dropna(subset=["transaction_id", "transaction_date"])
        .select(
            "transaction_id", "transaction_date", "amount", "age", *CATEGORICAL_FEATURES
        )
    )
    is_training = F.col("transaction_date") < start
    model = fit_price_model(sales.filter(is_training))
    holdout = sales.filter(~is_training)
    predictions = (
        model.transform(holdout)
        if model
        else holdout.withColumn("prediction", F.lit(None))
    )
    return predictions.select(
        "transaction_id", "amount", F.exp("prediction").alias("predicted_amount")
    )


def with_price_features(transactions: DataFrame) -> DataFrame:
    """Add the feature columns. Features are never null: unknown values get their own category."""
    age = F.year("transaction_date") - F.col("car_model_year")
    clamped_age = F.least(F.greatest(age, F.lit(0)), F.lit(MAX_AGE_YEARS))
    source_cols = {"make": "car_name", "model": "car_model", "market": "country"}
    return transactions.withColumns(
        {
            **{
                feature: _hash_bucket(column) for feature, column in source_cols.items()
            },
            "age": clamped_age,
            "age_class": F.when(age.isNull(), "unknown").otherwise(
                clamped_age.cast("string")
            ),
        }
    )


def fit_price_model(sales: DataFrame) -> PipelineModel | None:
    """Fit a model whose `prediction` is the log price, or return None if `sales` is empty.

    Sales with identical features are aggregated into one example with their median price, so
    training time doesn't grow with sales volume. The model is then refitted without the initial
    fit's outliers.
    """
    grouped_sales = materialize(
        sales.groupBy("age", *CATEGORICAL_FEATURES).agg(
            F.log(F.percentile_approx("amount", 0.5, MEDIAN_ACCURACY)).alias("label"),
            F.count("*").alias("sales"),
        )
    )
    if grouped_sales.isEmpty():
        return None
    index_cols = [f"{name}_index" for name in CATEGORICAL_FEATURES]
    one_hot_cols = [f"{name}_flags" for name in CATEGORICAL_FEATURES]
    encoder = Pipeline(
        stages=[
            StringIndexer(
                inputCols=CATEGORICAL_FEATURES,
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(inputCols=["age", *one_hot_cols], outputCol="features"),
        ]
    ).fit(grouped_sales)
    training_data = encoder.transform(grouped_sales)

    regression = LinearRegression(regParam=RIDGE, weightCol="sales")
    model = regression.fit(training_data)
    abs_residual = F.abs(F.col("prediction") - F.col("label"))
    inliers = (
        model.transform(training_data)
        .filter(abs_residual < math.log(OUTLIER_FACTOR))
        .drop("prediction")
    )
    if not inliers.isEmpty():
        model = regression.fit(inliers)
    return PipelineModel([encoder, model])


def _hash_bucket(column: str) -> Column:
    normalized = F.lower(F.btrim(column, F.lit(" \t")))
    return F.pmod(F.xxhash64(normalized), F.lit(NAME_BUCKETS)).cast("string")
