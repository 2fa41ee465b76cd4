"""Sentiment classifier trained on hand-labelled posts, so it also learns slang a lexicon misses.

The model is bag-of-words naive Bayes. It trains in a single pass over the ratings.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.functions.quoting import quote_literal
from lotlake.functions.text import WORD_PATTERN, hash_terms_sql
from lotlake.lake.tables import Lake
from lotlake.session import run_concurrently, create_small_dataframe

LABELS = ("negative", "neutral", "positive")
FALLBACK_LABEL = "neutral"
# Hold out every fifth rating for evaluation.
HOLD_OUT_EVERY = 5
# Match a word and any negation directly before it as one term, since negation flips its polarity.
TERM_PATTERN = rf"(?:(?:not|no|never) )?{WORD_PATTERN}"
# Feature hashing bounds the vocabulary size without dropping any terms.
HASH_BUCKETS = 2**20

LABELLED_POSTS = "labelled_posts"
MODEL_TABLE = "sentiment_model"


def train_and_label(lake: Lake, ratings: DataFrame, posts: DataFrame) -> DataFrame:
    """Train and save a model, and write all posts with their predictions to `LABELLED_POSTS`.

    Returns the actual and predicted sentiment for the holdout set.
    """
    valid_ratings = ratings.filter(F.col("sentiment").isin(*LABELS))
    is_holdout = F.col("rating_id") % HOLD_OUT_EVERY == 0
    model = train(valid_ratings.filter(~is_holdout))
    labelled_posts = with_predictions(posts, model)
    run_concurrently(
        lake.spark,
        lambda: store_model(lake, model),
        lambda: lake.replace(labelled_posts, LABELLED_POSTS),
    )
    return with_predictions(valid_ratings.filter(is_holdout), model).select(
        "rating_id", "sentiment", "predicted"
    )


def train(ratings: DataFrame) -> PipelineModel:
    """Fit a `sentiment` model on `post_content`. With no ratings, it predicts `FALLBACK_LABEL`."""
    indexer = StringIndexer(inputCol="sentiment", outputCol="label").fit(ratings)
    if not indexer.labels:
        return PipelineModel(
            [_build_column_transformer(quote_literal(FALLBACK_LABEL), "predicted")]
        )
    terms_sql = f"regexp_extract_all(lower(coalesce(post_content, '')), {quote_literal(TERM_PATTERN)}, 0)"
    stages = [
        # Append an empty term so the vocabulary is non-empty even if no rating contains a word.
        _build_column_transformer(
            hash_terms_sql(f"array_append({terms_sql}, '')", HASH_BUCKETS), "terms"
        ),
        CountVectorizer(
            inputCol="terms", outputCol="features", binary=True, vocabSize=HASH_BUCKETS
        ),
        NaiveBayes(),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(ratings))


def with_predictions(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each post's `predicted` sentiment."""
    return model.transform(posts).select(*posts.columns, "predicted")


def store_model(lake: Lake, model: PipelineModel) -> None:
    """Save the model to a new folder and point `MODEL_TABLE` at it."""
    model_path = lake.new_folder(f"{MODEL_TABLE}_files")
    model.save(model_path)
    lake.replace(
        create_small_dataframe(lake.spark, [[model_path]], "folder string"), MODEL_TABLE
    )


def load_model(lake: Lake) -> PipelineModel:
    """Load the most recently saved model."""
    return PipelineModel.load(lake.read(MODEL_TABLE).first().folder)


def _build_column_transformer(expression: str, output_column: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_column} FROM __THIS__"
    )
