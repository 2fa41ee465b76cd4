"""Social media report queries, run against a lake or a raw zone."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.lake.tables import Lake
from lotlake.plans import inputs
from lotlake.plans.inputs import Source
from lotlake.plans.social import audience, classifier, sentiment, topics, vocabulary


def sentiment_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean sentiment per day and make."""
    return sentiment.sentiment_trend(
        inputs.posts(spark, source), inputs.read_lexicon(spark, source)
    )


def top_complaints_by_make(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three negative posts by engagement for each make and month."""
    posts = inputs.posts(spark, source)
    lexicon = inputs.read_lexicon(spark, source)
    return sentiment.top_complaints_by_make(posts, lexicon)


def word_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 100 most frequent words, for a word cloud."""
    return vocabulary.word_frequencies(inputs.posts(spark, source))


def distinctive_words_by_make(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most distinctive words for each make."""
    return vocabulary.distinctive_words_by_make(inputs.posts(spark, source))


def trending_hashtags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each week's top ten hashtags by week-over-week gain in posts."""
    return vocabulary.trending_hashtags(inputs.posts(spark, source))


def engagement_by_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate engagement by make, age group and gender."""
    return audience.engagement_by_audience(inputs.posts(spark, source))


def classify_post_sentiment(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Train a sentiment model on rated posts, label all posts and return holdout predictions."""
    ratings = inputs.read_ratings(spark, source)
    posts = inputs.posts(spark, source)
    return classifier.train_and_label(lake or Lake.scratch(spark), ratings, posts)


def discover_post_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Discover topics in customer feedback and count posts per topic and make."""
    return topics.discover_post_topics(inputs.posts(spark, source))
