"""Per-document text statistics for quality filtering, computed with built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.llm.columns import WORD_PATTERN, bind, text_or_empty, with_struct_fields

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8


def with_text_statistics(
    docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30
) -> DataFrame:
    """Add statistics of each document's full text. Counts are 0 for null or empty text.

    - `n_words` and `word_chars`: the number of words and of code points in them.
    - `n_symbols`: the number of characters that match `SYMBOL_PATTERN`.
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by 8-word windows that occur more than once.
    - `base_failed`: true if there are fewer than `min_words` words, or too many are repeated.
    """
    text = text_or_empty()

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(_non_blank_lines(text), _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    docs_with_stats = with_struct_fields(
        docs, bind(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_stats)
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    return docs_with_stats.withColumn(
        "base_failed",
        (n_words < min_words) | (100 * n_repeated > max_repeated_percent * n_words),
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, building window hashes by doubling: 2, 4, then 8 words."""
    windows = words
    for width in (1, 2, 4):
        windows = _hash_pairs(windows, width)
    return F.when(
        F.size(words) > WINDOW_WORDS, bind(windows, _count_covered_words)
    ).otherwise(0)


def _hash_pairs(values: Column, offset: int) -> Column:
    """Hash each element together with the element `offset` positions after it."""

    def hash_with_shifted(array: Column) -> Column:
        length = F.size(array) - offset
        left = F.slice(array, 1, length)
        right = F.slice(array, offset + 1, length)
        return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

    return bind(values, hash_with_shifted)


def _count_covered_words(windows: Column) -> Column:
    """Count words covered by windows with a duplicate hash. Only texts that have one are sorted."""

    def find_duplicate_starts(by_hash: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window.hash.isin(
                F.get(by_hash, index - 1).hash, F.get(by_hash, index + 1).hash
            )

        return F.sort_array(F.filter(by_hash, is_duplicate).start)

    def sum_coverage(starts: Column) -> Column:
        newly_covered = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(newly_covered, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    starts = bind(F.sort_array(indexed_windows), find_duplicate_starts)
    return F.when(_count_duplicates(windows) > 0, bind(starts, sum_coverage)).otherwise(
        0
    )
