"""Weekly cohort retention of visitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.times import truncate_to_week
from lotlake.operators.parsing import filter_valid_timestamps


def visitor_retention(requests: DataFrame) -> DataFrame:
    """Compute visitor retention by cohort (week first seen) and weeks elapsed.

    Requests are first deduplicated by visitor and week, keeping each visitor's partition small.
    """
    cohort_size = F.first("visitors").over(
        Window.partitionBy("cohort_week").orderBy("weeks_later")
    )
    return (
        filter_valid_timestamps(requests)
        .select("ip", truncate_to_week("timestamp").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("ip")))
        .withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_later")
        .agg(F.count("*").alias("visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )
