"""File-to-file job for numeric datasets: read CSV, impute missing values, export CSV."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lotlake.feeds.passengers import FEATURES, clean_numeric_features
from lotlake.lake.exports import export_csv, read_csv_export
from lotlake.operators.cleaning import project_columns
from lotlake.session import materialize_for_join
from lotlake.sources.files import scan_csv


def export_numeric_features(
    spark: SparkSession,
    path: str,
    export_folder: str,
    features: Mapping[str, str] = FEATURES,
    **options: str,
) -> DataFrame:
    """Impute the `features` of a CSV dataset, overwrite the export, and return its rows."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in features.items())
    features_df = project_columns(
        scan_csv(spark, path, schema, **options), list(features)
    )
    imputed_df = clean_numeric_features(materialize_for_join(features_df), features)
    return read_csv_export(
        spark, export_csv(imputed_df, export_folder), imputed_df.schema
    )
