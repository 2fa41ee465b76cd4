"""Topic modelling of posts with latent Dirichlet allocation (LDA)."""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.text import hash_terms_sql, words
from lotlake.operators.groups import top_per_group, with_group_totals
from lotlake.session import materialize

# URLs, mentions, hashtags and numbers, which carry no topic signal.
NON_PROSE_PATTERN = r"https?://\S+|[#@]\S+|\d+"
MIN_DOC_FREQUENCY = 2
# Words in more than this fraction of documents are too generic to indicate a topic.
MAX_DOC_FRACTION = 0.125
TOP_WORDS = 8
SEED = 1


def discover_post_topics(
    posts: DataFrame, topics: int = 12, num_buckets: int = 2**18
) -> DataFrame:
    """Count posts by dominant topic and make, and list each topic's top words.

    Texts are deduplicated for training so spam doesn't form a topic, but duplicates still count as
    posts. Posts with no informative terms get a null `topic`. Set `topics` higher than you expect,
    since too few merge distinct topics. Terms are hashed into `num_buckets` buckets to avoid
    truncating the vocabulary by frequency rank.
    """
    terms = F.sort_array(
        F.array_distinct(
            words(F.regexp_replace("post_content", NON_PROSE_PATTERN, " "))
        )
    )
    documents = materialize(
        posts.groupBy("car_make", "car_model", terms.alias("terms"))
        .count()
        .withColumn("text", F.md5(F.array_join("terms", " ")))
    )
    corpus = materialize(_extract_informative_terms(documents))
    if corpus.isEmpty():
        corpus = corpus.withColumn("topic", F.lit(0))
    else:
        corpus = materialize(_with_topics(corpus, topics, num_buckets))

    count = F.col("posts")
    return (
        documents.join(corpus.select("text", "topic"), "text", "left")
        .groupBy("topic", "car_make")
        .agg(F.sum("count").alias("posts"))
        .join(_top_words_by_topic(corpus), "topic", "left")
        .select("topic", "top_words", "car_make", "posts")
        .withColumn(
            "share_of_make", count / F.sum(count).over(Window.partitionBy("car_make"))
        )
        .withColumn(
            "share_of_topic", count / F.sum(count).over(Window.partitionBy("topic"))
        )
    )


def _extract_informative_terms(documents: DataFrame) -> DataFrame:
    """Return `terms` per distinct `text`, without stop words, car names, rare or generic words."""
    corpus = documents.select("text", "terms").distinct()
    car_names = documents.select(
        F.concat_ws(" ", "car_make", "car_model").alias("name")
    ).distinct()
    corpus_with_names = corpus.unionByName(
        car_names.select(words("name").alias("terms")), True
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    max_doc_frequency = max(MAX_DOC_FRACTION * corpus.count(), MIN_DOC_FREQUENCY)
    return (
        with_group_totals(
            corpus_with_names.select("text", F.explode("terms").alias("word")),
            ["word"],
            spread_by=["text"],
            texts=(F.sum, F.lit(1)),
            is_name=(F.max, F.isnull("text")),
        )
        .filter(F.col("texts").between(MIN_DOC_FREQUENCY, max_doc_frequency))
        .filter(~F.col("is_name") & ~F.col("word").isin(stop_words))
        .groupBy("text")
        .agg(F.sort_array(F.collect_list("word")).alias("terms"))
    )


def _with_topics(corpus: DataFrame, topics: int, num_buckets: int) -> DataFrame:
    """Fit LDA on the corpus and add each document's dominant `topic`."""
    hashed = corpus.withColumn("buckets", F.expr(hash_terms_sql("terms", num_buckets)))
    vocab = sorted(
        bucket for (bucket,) in hashed.select(F.explode("buckets")).distinct().collect()
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocab, "buckets", "features"
    ).transform(hashed)
    weights = vector_to_array("topicDistribution")
    dominant_topic = (F.array_position(weights, F.array_max(weights)) - 1).cast("int")
    return (
        _fit_lda(vectors, topics)
        .transform(vectors)
        .select("text", "terms", dominant_topic.alias("topic"))
    )


def _top_words_by_topic(corpus: DataFrame) -> DataFrame:
    """Return each topic's `top_words`: words that are frequent in that topic and rare in others."""
    count = F.col("count")
    word_weights = (
        corpus.select("topic", F.explode("terms").alias("word"))
        .groupBy("topic", "word")
        .count()
        .withColumn(
            "weight", count / F.sum(count).over(Window.partitionBy("word")) * count
        )
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("position", "word"))).word
    return (
        top_per_group(word_weights, ["topic"], [F.desc("weight"), "word"], TOP_WORDS)
        .groupBy("topic")
        .agg(F.array_join(ranked_words, ", ").alias("top_words"))
    )


def _fit_lda(corpus: DataFrame, topics: int) -> LDAModel:
    """Fit LDA with online variational Bayes, using mini-batches that total about six epochs.

    Documents are sorted first so that reruns and task retries sample the same batches.
    """
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    if corpus.rdd.getNumPartitions() < parallelism:
        corpus = corpus.repartition(parallelism, "terms")
    lda = LDA(k=topics, maxIter=20, subsamplingRate=0.3, learningOffset=1.0, seed=SEED)
    return lda.fit(corpus.sortWithinPartitions("terms"))
