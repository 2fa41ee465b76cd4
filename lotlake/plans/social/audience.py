"""Engagement metrics by car make and audience segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.feeds.posts import COUNTERS, UNKNOWN

AUDIENCE = ("age_group", "gender")
PASSIVE_ACTIONS = ("viewed_post", UNKNOWN)


def engagement_by_audience(posts: DataFrame) -> DataFrame:
    """Aggregate posts, interactions, mean counters and share of voice per make and audience."""
    audience_posts = F.sum("posts").over(Window.partitionBy(*AUDIENCE))
    return (
        posts.groupBy("car_make", *AUDIENCE)
        .agg(
            F.count("*").alias("posts"),
            F.count_if(~F.col("action").isin(*PASSIVE_ACTIONS)).alias("interactions"),
            *(F.avg(name).alias(f"mean_{name}") for name in COUNTERS),
        )
        .withColumn("share_of_voice", F.col("posts") / audience_posts)
    )
