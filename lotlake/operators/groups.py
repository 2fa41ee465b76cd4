"""Per-group operations that keep tasks balanced under heavy key skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.quoting import identifier
from lotlake.session import materialize

# An (aggregate function, input column) pair. The function must be able to merge its own partial
# results (sum, min or max).
Measure = tuple[Callable[[Column | str], Column], Column | str]

_SALTS_PER_PARTITION = 4
_LOOKUP_SALTS = 64
# Minimum support accepted by Spark's `freqItems`.
_HOT_KEY_MIN_FRACTION = 1e-4


def partial_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Return expressions that aggregate the measures over raw rows."""
    return [agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()]


def merged_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Return expressions that merge the results of `partial_aggregates` or an earlier merge."""
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), every map task limits
    each group to `limit` rows before the shuffle, so no task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def dedupe_sort_order(columns: Sequence[str]) -> list[Column]:
    """Return the tie-breaking order for deduplication: each column ascending, nulls last."""
    return [F.asc_nulls_last(identifier(name)) for name in columns]


def survivor_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key whose minimum is the first row in `dedupe_sort_order`."""
    fields = (f"{name} IS NULL, {name}" for name in map(identifier, columns))
    return F.expr(f"struct({', '.join(fields)})")


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep one row per key, treating null keys as equal.

    By default, ties are broken by the non-key columns in `dedupe_sort_order`, so the result doesn't
    depend on input partitioning or row order.
    """
    order_by = order_by or dedupe_sort_order(
        [name for name in df.columns if name not in keys]
    )
    if not order_by:
        return df.distinct()
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def dedupe_in_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `dedupe_by_key`, leaving the output range-partitioned and sorted by key.

    A table partitioned by the first key can then be written without a second shuffle. Hot keys that
    may hold at least half a partition's rows are deduplicated map-side first. The input is scanned
    several times, so it should be materialized.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    support = max(0.5 / num_partitions, _HOT_KEY_MIN_FRACTION)
    (frequent_hashes,) = (
        df.select(key_hash.alias("key")).freqItems(["key"], support).first()
    )
    may_be_hot = key_hash.isin(frequent_hashes)
    reduced_df = df.filter(~may_be_hot).unionByName(
        dedupe_by_key(df.filter(may_be_hot), keys)
    )
    return dedupe_by_key(reduced_df.repartitionByRange(*keys), keys)


def with_stable_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a row id that is unique even for duplicate rows and stable across reads.

    Parquet rows use their file path hash and row index. Other inputs get generated ids and are
    materialized.
    """
    try:
        row_id = F.struct(
            F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
        )
        return df.withColumn(id_col, row_id)
    except AnalysisException:
        return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def with_duplicate_flag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep every row and add `is_duplicate`, which is false only for the first row of each key.

    Rows are ranked within their input partition first, and only each partition's top row is ranked
    globally, so even millions of identical rows stay distributed. The input must be partitioned
    deterministically on recomputation, as scans and hash shuffles are.
    """

    def is_duplicate_within(*subkeys: Column | str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*keys, *subkeys).orderBy(*order_by))
            > 1
        )

    flag = F.col("is_duplicate")
    return (
        df.withColumn("_split", F.spark_partition_id())
        .withColumn("is_duplicate", is_duplicate_within("_split"))
        .withColumn(
            "is_duplicate", flag | is_duplicate_within(F.when(flag, F.col("_split")))
        )
        .drop("_split")
    )


def filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Keep rows whose key is in `other` ("semi") or not ("anti"), using null-safe equality."""
    keys_df = other.select(*(F.col(key).alias(f"_{key}") for key in keys))
    return df.join(
        keys_df, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], how
    )


def salt(df: DataFrame, spread_by: Sequence[str]) -> Column:
    """Return a salt with enough buckets to spread a group across all shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*spread_by), F.lit(_SALTS_PER_PARTITION * num_partitions))


def join_salted_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a unique-key lookup, replicated per salt. Suited to a few, possibly hot, keys."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(_LOOKUP_SALTS - 1)))
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(_LOOKUP_SALTS)))
    return salted_df.join(
        lookup.withColumn("_salt", salts), [*keys, "_salt"], "left"
    ).drop("_salt")


def collect_salt_bitmask(spread_by: str) -> Column:
    """Aggregate the salts that a group uses in `salted_join` into a bitmask named `salts`."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _lookup_salt(spread_by))
    return F.bit_or(bit).alias("salts")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup with one row per key, replicating each row only for the salts its key uses.

    `lookup` must have the `salts` column from `collect_salt_bitmask`. A hot key is spread across
    64 tasks, which adaptive query execution splits further.
    """
    salts = F.filter(
        F.lit(list(range(_LOOKUP_SALTS))), lambda bit: F.bit_get("salts", bit) == 1
    )
    salted_lookup = lookup.withColumn("_salt", F.explode(salts)).drop("salts")
    salted_df = df.withColumn("_salt", _lookup_salt(spread_by))
    return salted_df.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def join_large_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run `salted_join` on any lookup with one row per key, computing the salts in a first pass."""
    lookup_with_salts = (
        df.groupBy(key).agg(collect_salt_bitmask(spread_by)).join(lookup, key)
    )
    return salted_join(df, lookup_with_salts, key, spread_by, how)


def with_group_totals(
    df: DataFrame,
    group_by: Sequence[str],
    spread_by: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Add group-level aggregates to every row, as a skew-resistant alternative to a window.

    Groups are salted by a hash of `spread_by`, which should distinguish rows within a group. Only
    the per-bucket subtotals are merged in one task; the totals are then joined back by bucket.
    """
    bucket = F.struct(
        F.struct(*group_by).alias("group"), salt(df, spread_by).alias("salt")
    )
    salted_df = df.withColumn("_cell", bucket)
    group_window = Window.partitionBy("_cell.group")
    totals = (
        salted_df.groupBy("_cell")
        .agg(*partial_aggregates(measures))
        .withColumns(
            {
                name: merge(name).over(group_window)
                for name, (merge, _) in measures.items()
            }
        )
    )
    return salted_df.join(totals, "_cell").drop("_cell")


def _lookup_salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(_LOOKUP_SALTS)).cast("int")
