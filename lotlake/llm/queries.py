"""Queries that apply each operator to its full table, replacing large outputs with digests.

`data_dir` is a directory with the Parquet tables `documents`, `labels`, `embeddings` and `pages`.
Tokenizers are read from the directory set in the `TOKENIZER_DIR` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.llm.columns import text_or_empty
from lotlake.llm.compression_classifier import with_quality_score
from lotlake.llm.corpus import (
    MIN_QUALITY,
    is_held_out,
    tokenize_and_pack,
    quality_classifier,
    read_table,
)
from lotlake.llm.credentials import BASE_DETECTORS, find_credentials
from lotlake.llm.kneser_ney import train_language_model, with_perplexity
from lotlake.llm.line_dedup import dedupe_lines
from lotlake.llm.line_frequency import remove_frequent_lines
from lotlake.llm.near_duplicates import cluster_near_duplicates
from lotlake.llm.neighbours import build_index, find_nearest_neighbours
from lotlake.llm.style_tree import extract_main_text
from lotlake.llm.text_statistics import with_text_statistics
from lotlake.llm.tokenizing import TOKEN, read_tokenizer
from lotlake.llm.tree_encoding import encode_documents


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes quality and boilerplate filters."""
    docs = with_text_statistics(read_table(spark, data_dir, "documents"))
    return remove_frequent_lines(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        "n_frequent_lines",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = read_tokenizer("word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer, decode=True).select(
        "doc_id",
        (F.octet_length("token_ids") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality_classifier(docs, read_table(spark, data_dir, "labels"))
    return with_quality_score(docs.select("doc_id", "text"), classifier).select(
        "doc_id",
        is_held_out(one_in=5).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def repeated_line_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by 10+ documents; return line counts and a digest of the remaining text."""
    return dedupe_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 5 nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return find_nearest_neighbours(build_index(vectors), queries, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum."""
    segments = tokenize_and_pack(read_table(spark, data_dir, "documents"))
    return segments.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model.

    The model is trained on 90% of the documents.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(one_in=10)
    model = train_language_model(docs.filter(~held_out))
    return with_perplexity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its minimum id."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text with site boilerplate removed, and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a strong-match digest."""
    spans = F.col("secret_spans")

    def format_spans(selected: Column) -> Column:
        labels = F.transform(
            selected, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in BASE_DETECTORS
        ),
        F.sha2(format_spans(F.filter(spans, lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
