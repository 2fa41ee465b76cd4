"""Remove boilerplate lines that recur across a host's documents, using built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.quoting import identifier
from lotlake.llm.columns import (
    document_key,
    temp_column_name,
    text_or_empty,
    with_lookup_columns,
    remove_lines,
)
from lotlake.operators.groups import salt
from lotlake.session import materialize_for_join


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing frequent lines and flagging documents with too little text left.

    A line is removed if it occurs in more than `max_documents` of its host's documents, or if it
    occurs in at least `min_documents` and in more than `max_host_share` of the host's non-blank
    documents. A document with a removed line is flagged as `depleted` if its remaining lines have
    fewer than `min_chars_left` characters, or less than `min_share_left` of the original count.
    """

    max_documents: int = 10
    min_documents: int = 3
    max_host_share: float = 0.5
    min_chars_left: int = 50
    min_share_left: float = 0.2


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Add `clean_text` (with the host's frequent lines removed), `n_frequent_lines` and `depleted`.

    Lines are compared by their hash after `normalise_line`, and blank lines are always kept.
    Documents with a null host are grouped as one host. A null or empty text is unchanged and is not
    flagged as depleted. Duplicate rows count once and all get the same result. Texts are shuffled
    only if `clean_text` is used.
    """
    host = F.col(identifier(host_col))
    join_key = document_key().withField("host", F.xxhash64(host, host.isNull()))
    lines = materialize_for_join(_hash_lines(docs, join_key))
    lines_to_drop = (
        _find_frequent_lines(lines, limits)
        .groupBy("document")
        .agg(F.collect_set(F.struct("number", "chars")))
    )
    length_col = temp_column_name()
    docs_with_length = docs.withColumn(
        length_col, F.length(F.replace("text", F.lit("\n")))
    )

    def build_output_columns(dropped_lines: Column) -> dict[str, Column]:
        chars_left = F.aggregate(
            dropped_lines.chars, F.col(length_col), lambda acc, length: acc - length
        )
        is_too_short = (chars_left < limits.min_chars_left) | (
            chars_left < limits.min_share_left * F.col(length_col)
        )
        return {
            "clean_text": remove_lines(F.col("text"), dropped_lines.number),
            "n_frequent_lines": F.coalesce(F.array_size(dropped_lines), F.lit(0)).cast(
                "long"
            ),
            "depleted": dropped_lines.isNotNull() & is_too_short,
        }

    return with_lookup_columns(
        docs_with_length, join_key, lines_to_drop, build_output_columns
    ).drop(length_col)


def normalise_line(line: Column) -> Column:
    """Lowercase and trim a line, collapse whitespace and replace each run of digits with 0."""
    single_spaced = F.regexp_replace(F.lower(line), r"\s\s+|[\x09-\x0D]", " ")
    return F.regexp_replace(F.trim(single_spaced), "[0-9]+", "0")


def _hash_lines(docs: DataFrame, doc_key: Column) -> DataFrame:
    """Return the `document`, line `number`, length in `chars` and `hash` of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = F.xxhash64(normalise_line(line)).alias("hash")
        return F.struct(
            line_number.alias("number"), F.length(line).alias("chars"), line_hash
        )

    lines = F.transform(F.split(text_or_empty(), "\n"), build_line_struct)
    return (
        docs.select(doc_key.alias("document"), "text")
        .select("document", F.inline(lines))
        .filter(F.col("hash") != F.xxhash64(F.lit("")))
    )


def _find_frequent_lines(lines: DataFrame, limits: LineThresholds) -> DataFrame:
    """Return the rows of `lines` that exceed the frequency thresholds.

    Documents are salted to avoid skew. Counts are aggregated and joined per salt bucket, so only
    the partial counts for a host or line are combined in a single task.
    """
    lines = lines.withColumns(
        {"host": F.col("document.host"), "salt": salt(lines, ["document"])}
    )

    def count_documents_by(keys: list[str], count_col: str) -> DataFrame:
        partial_counts = lines.groupBy(*keys, "salt").agg(
            F.count_distinct("document").alias(count_col)
        )
        return partial_counts.withColumn(
            count_col, F.sum(count_col).over(Window.partitionBy(*keys))
        )

    line_doc_count = F.col("with_line")
    host_doc_count = F.col("of_host")
    exceeds_max_documents = line_doc_count > limits.max_documents
    frequent_lines = (
        count_documents_by(["host", "hash"], "with_line")
        .filter(exceeds_max_documents | (line_doc_count >= limits.min_documents))
        .join(count_documents_by(["host"], "of_host"), ["host", "salt"])
        .filter(
            exceeds_max_documents
            | (line_doc_count > limits.max_host_share * host_doc_count)
        )
    )
    return lines.join(frequent_lines, ["host", "hash", "salt"], "semi")
