"""Find strings within an edit distance of one, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_single_edit_edges(
    df: DataFrame, id_col: str, text_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return `source`-`target` edges that connect strings one insertion or substitution apart.

    Each string is split into a prefix and suffix at every position, either skipping one character
    or between two. Two distinct strings are one edit apart if and only if they share a split. All
    strings sharing a split are linked to the one with the smallest id, which gives the same
    connectivity as linking all pairs, and their number is bounded by the alphabet size. Splits are
    shuffled as 128-bit hashes to avoid shuffling a long string once per character.
    """
    length = F.length(text_col)
    split_index = F.col("cut")
    prefix = F.left(F.col(text_col), F.shiftright(split_index, 1))
    suffix = F.substring(text_col, F.shiftright(split_index + 1, 1) + 1, length)
    split_hashes = (
        df.withColumn("cut", F.explode(F.sequence(F.lit(0), 2 * length)))
        .select(id_col, *group_by, prefix.alias("head"), suffix.alias("tail"))
        .select(
            F.col(id_col).alias("source"),
            F.xxhash64(*group_by, "head", "tail").alias("high"),
            F.xxhash64("tail", "head", *group_by, F.lit(0)).alias("low"),
        )
    )
    min_id = F.min("source").over(Window.partitionBy("high", "low"))
    return split_hashes.select("source", min_id.alias("target")).filter(
        "source != target"
    )
