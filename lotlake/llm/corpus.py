"""Training corpus tables and the settings shared by the corpus queries and pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.llm.compression_classifier import CompressionClassifier, train_classifier
from lotlake.llm.packing import pack_documents
from lotlake.llm.tokenizing import read_tokenizer

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(one_in: int) -> Column:
    """Flag documents in the holdout set by the CRC32 of their id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % one_in).eqNullSafe(0)


def quality_classifier(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Train a classifier on `quality` labels, holding out one document in five for evaluation."""
    train_labels = labels.filter(~is_held_out(one_in=5))
    return train_classifier(
        docs, train_labels.select("doc_id", F.col("quality").alias("label"))
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE and pack them as segments of training sequences."""
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
