"""The passenger list: a sample dataset for numeric imputation, delivered as CSV."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.operators.cleaning import project_columns
from lotlake.operators.medians import impute_median

# The numeric columns and their types.
FEATURES = {
    "age": "double",
    "fare": "double",
    "parch": "bigint",
    "pclass": "bigint",
    "sibsp": "bigint",
    "survived": "bigint",
}


def clean_numeric_features(
    raw: DataFrame, features: Mapping[str, str] = FEATURES
) -> DataFrame:
    """Select the numeric columns and impute missing values with each column's upper median."""
    features_df = project_columns(raw, list(features)).withColumns(
        {name: F.col(name).try_cast(data_type) for name, data_type in features.items()}
    )
    return impute_median(features_df, list(features))
