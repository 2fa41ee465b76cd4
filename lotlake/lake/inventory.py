"""Column-level inventory of the tables in a lake."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.functions.quoting import identifier
from lotlake.lake.tables import Lake
from lotlake.session import run_concurrently, create_small_dataframe

SCHEMA = "table_name string, column_name string, data_type string, row_count bigint, null_count bigint"


def build_column_inventory(lake: Lake) -> DataFrame:
    """Return the data type, row count and null count for every column of every table."""

    def profile_table(table: str) -> list[tuple]:
        df = lake.read(table)
        count_exprs = (F.count(identifier(name)) for name in df.columns)
        row_count, *non_null_counts = df.agg(F.count("*"), *count_exprs).first()
        return [
            (table, *column, row_count, row_count - n)
            for column, n in zip(df.dtypes, non_null_counts)
        ]

    profiles = run_concurrently(
        lake.spark, *(partial(profile_table, table) for table in lake.tables())
    )
    return create_small_dataframe(
        lake.spark, [row for profile in profiles for row in profile], SCHEMA
    )
