"""Maintenance of the posts table, which incremental loads append to month by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.functions.numbers import total
from lotlake.lake.compaction import compact
from lotlake.lake.partitions import MONTH
from lotlake.lake.tables import Lake


def compact_posts(lake: Lake, table: str = "social_posts") -> DataFrame:
    """Compact the table and return monthly post statistics with file counts before and after."""
    file_counts = compact(lake, table, MONTH)
    monthly_stats = (
        lake.read(table)
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("posts"),
            total("likes").alias("likes"),
            F.min("timestamp").alias("first_post"),
            F.max("timestamp").alias("last_post"),
        )
    )
    return monthly_stats.join(
        file_counts, monthly_stats[MONTH].eqNullSafe(file_counts[MONTH])
    ).drop(file_counts[MONTH])
