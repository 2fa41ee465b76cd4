"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the directory of the corpus
tables. All but the last preserve the input columns. This file is part of `lotlake.llm`, whose
operators document how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.llm.columns import transform_documents
from lotlake.llm.compression_classifier import with_quality_score
from lotlake.llm.corpus import (
    MIN_QUALITY,
    tokenize_and_pack,
    quality_classifier,
    read_table,
)
from lotlake.llm.credentials import find_credentials, redact_spans
from lotlake.llm.line_dedup import dedupe_lines
from lotlake.llm.near_duplicates import drop_near_duplicates
from lotlake.session import materialize_for_join


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table."""
    classifier = quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    meets_threshold = F.col("quality_score") >= MIN_QUALITY
    return transform_documents(
        docs, lambda df: with_quality_score(df, classifier).filter(meets_threshold)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by 10 or more documents, keeping the first occurrence.

    One copy of a heavily duplicated document therefore stays intact. Documents left blank by this
    step are dropped; those that were already null or blank are unchanged.
    """
    is_emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    deduped_df = transform_documents(
        docs, lambda df: dedupe_lines(df, keep_first=True).filter(~is_emptied)
    )
    return _refresh_char_counts(deduped_df)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential and its linked parts with a placeholder."""
    redacted_text = redact_spans(F.col("text"), F.col("secret_spans"))
    redacted_df = transform_documents(
        docs, lambda df: find_credentials(df).withColumn("text", redacted_text)
    )
    return _refresh_char_counts(redacted_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence."""
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_class),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_for_join(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
