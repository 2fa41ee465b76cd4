"""Expressions for extracting words, hashtags and lines from free text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, in order; null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def hash_terms_sql(terms: str, num_buckets: int) -> str:
    """Build a SQL expression that maps an array of terms to hash bucket ids, as strings.

    A vocabulary of size `num_buckets` then covers every term, regardless of cardinality.
    """
    return f"transform({terms}, term -> string(pmod(xxhash64(term), {num_buckets})))"


def extract_hashtags(text: Column | str) -> Column:
    """Extract the distinct lowercase hashtags, without the leading `#`."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(HASHTAG_PATTERN), 1)
    )


def lines(content: Column | str) -> Column:
    """Split file content into lines on LF or CRLF; an empty file yields an empty array."""
    return F.when(F.octet_length(content) == 0, F.array()).otherwise(
        F.split(F.regexp_replace(content, r"\r?\n\z", ""), r"\r?\n")
    )


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )


def join_sorted(values: Column) -> Column:
    """Sort an array of strings and join it with commas."""
    return F.array_join(F.sort_array(values), ",")
