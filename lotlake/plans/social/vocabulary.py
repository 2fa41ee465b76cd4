"""Word and hashtag frequency analysis for posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.text import extract_hashtags, words
from lotlake.functions.times import truncate_to_week
from lotlake.operators.groups import top_per_group
from lotlake.operators.parsing import filter_valid_timestamps


def word_frequencies(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent words with their occurrence and post counts.

    Sorting each post's words makes duplicates adjacent, so posts can be counted without a post ID.
    """
    is_duplicate = F.col("word").eqNullSafe(F.get("words", F.col("index") - 1))
    sort_order = [F.desc("occurrences"), "word"]
    return (
        posts.select(F.sort_array(words("post_content")).alias("words"))
        .select("words", F.posexplode_outer("words").alias("index", "word"))
        .groupBy("word")
        .agg(
            F.count("word").alias("occurrences"),
            F.count_if(~is_duplicate).alias("posts"),
        )
        .filter("occurrences > 0")
        .orderBy(*sort_order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*")
    )


def distinctive_words_by_make(
    posts: DataFrame, limit: int = 10, min_posts: int = 5
) -> DataFrame:
    """Return the words most specific to each make, excluding each post's own make and model."""
    car_name_words = words(F.concat_ws(" ", "car_make", "car_model"))
    terms = F.array_except(words("post_content"), car_name_words)
    counts = (
        posts.select("car_make", F.explode(terms).alias("word"))
        .groupBy("car_make", "word")
        .agg(F.count("*").alias("posts"))
        .withColumn("all_posts", F.sum("posts").over(Window.partitionBy("word")))
        .filter(F.col("posts") >= min_posts)
        .withColumn("concentration", F.col("posts") / F.col("all_posts"))
    )
    sort_order = [F.desc("concentration"), F.desc("posts"), "word"]
    return top_per_group(counts, ["car_make"], sort_order, limit).select(
        "car_make", "position", "word", "posts", "all_posts", "concentration"
    )


def trending_hashtags(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top hashtags by gain in posts over the previous calendar week."""
    prev_week_window = (
        Window.partitionBy("hashtag").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    gains = (
        filter_valid_timestamps(posts)
        .select(
            truncate_to_week("timestamp").alias("week"),
            F.explode(extract_hashtags("post_content")).alias("hashtag"),
        )
        .groupBy("week", "hashtag")
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "previous_posts",
            F.coalesce(F.sum("posts").over(prev_week_window), F.lit(0)),
        )
        .withColumn("gain", F.col("posts") - F.col("previous_posts"))
        .filter("gain > 0")
    )
    return top_per_group(gains, ["week"], [F.desc("gain"), "hashtag"], limit).select(
        "week", "position", "hashtag", "posts", "previous_posts", "gain"
    )
