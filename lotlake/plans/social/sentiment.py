"""Lexicon-based sentiment scoring: a post's score is the sum of its word weights."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotlake.feeds.posts import COUNTERS
from lotlake.functions.quoting import quote_literal
from lotlake.functions.text import words
from lotlake.functions.times import truncate_to_day, truncate_to_month
from lotlake.operators.groups import (
    Measure,
    join_large_lookup,
    partial_aggregates,
    salt,
    top_per_group,
)
from lotlake.operators.parsing import evaluate_once, filter_valid_timestamps
from lotlake.session import materialize_for_join

MAX_INLINE_WORDS = 10_000


def with_scores(
    posts: DataFrame, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Add each post's `score` using a lexicon of distinct words with integer weights.

    A small lexicon is inlined into the expression to avoid a shuffle. A larger one is joined to
    the exploded words of the distinct texts. Words and duplicate texts are salted to avoid skew
    from common words and spam.
    """
    entries = lexicon.select("word", "weight").take(max_inline_words + 1)
    if len(entries) <= max_inline_words:
        return (
            posts.withColumn("_words", words("post_content"))
            .withColumn("score", evaluate_once(_inline_score("_words", entries)))
            .drop("_words")
        )
    text_hash = F.sha2("post_content", 256).alias("text")
    salted_posts = posts.withColumn(
        "_cell", F.struct(text_hash, salt(posts, posts.columns).alias("salt"))
    )
    texts = materialize_for_join(
        salted_posts.select("_cell", "post_content").distinct()
    )
    tokens = texts.select("_cell", F.explode(words("post_content")).alias("word"))
    scores = materialize_for_join(
        join_large_lookup(
            tokens, lexicon.select("word", "weight"), "word", spread_by="_cell"
        )
        .groupBy("_cell")
        .agg(F.sum("weight").alias("score"))
    )
    return salted_posts.join(scores, "_cell", "left").fillna({"score": 0}).drop("_cell")


def score_counts() -> dict[str, Measure]:
    """Return the measures to aggregate over scored posts."""
    return {
        "posts": (F.sum, F.lit(1)),
        "positive_posts": (F.sum, (F.col("score") > 0).cast("int")),
        "negative_posts": (F.sum, (F.col("score") < 0).cast("int")),
        "total_score": (F.sum, "score"),
    }


def with_mean_score(counts: DataFrame) -> DataFrame:
    """Add `mean_score` to aggregated `score_counts`; null for groups with no posts."""
    return counts.withColumn("mean_score", F.try_divide("total_score", "posts"))


def daily_score_counts(
    posts: DataFrame, lexicon: DataFrame, by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate `score_counts` by day, make and any extra grouping columns in `by`."""
    return (
        with_scores(filter_valid_timestamps(posts), lexicon)
        .groupBy(truncate_to_day("timestamp").alias("day"), "car_make", *by)
        .agg(*partial_aggregates(score_counts()))
    )


def as_mean_scores(counts: DataFrame) -> DataFrame:
    """Replace `total_score` with `mean_score` in aggregated `score_counts`."""
    return with_mean_score(counts).drop("total_score")


def sentiment_trend(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute positive and negative post counts and the mean score per day and make."""
    return as_mean_scores(daily_score_counts(posts, lexicon))


def top_complaints_by_make(
    posts: DataFrame, lexicon: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top negative posts by engagement per make and month, deduplicated by text."""
    engagement = sum(F.coalesce(name, F.lit(0)) for name in COUNTERS)
    complaints = (
        with_scores(filter_valid_timestamps(posts), lexicon)
        .filter("score < 0")
        .groupBy(
            "car_make",
            truncate_to_month("timestamp").alias("month"),
            "post_content",
            "score",
        )
        .agg(F.max(engagement).alias("engagement"), F.count("*").alias("copies"))
    )
    sort_order = [F.desc("engagement"), "score", "post_content"]
    return top_per_group(complaints, ["car_make", "month"], sort_order, limit).select(
        "car_make", "month", "position", "post_content", "score", "engagement", "copies"
    )


def _inline_score(words_column: str, entries: Sequence[Row]) -> Column:
    """Build the score expression from hashed `IN` lists, since Spark scans map literals linearly.

    Most words aren't in the lexicon, so the first branch short-circuits that case.
    """
    if not entries:
        return F.lit(0).cast("bigint")
    words_by_weight = defaultdict(list)
    for word, weight in entries:
        words_by_weight[weight].append(quote_literal(word))
    in_lists = {
        weight: ", ".join(literals) for weight, literals in words_by_weight.items()
    }
    cases = " ".join(
        f"WHEN word IN ({in_list}) THEN {weight}"
        for weight, in_list in in_lists.items()
    )
    weight = (
        f"CASE WHEN word NOT IN ({', '.join(in_lists.values())}) THEN 0 {cases} END"
    )
    return F.expr(f"aggregate({words_column}, 0L, (score, word) -> score + {weight})")
