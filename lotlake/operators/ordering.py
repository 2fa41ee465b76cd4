"""Order-dependent calculations for groups that are too large for one task.

A regular window sorts each group in a single task. These operators split a group into consecutive
blocks, process them in parallel and exchange only summaries or boundary rows between blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.operators.groups import Measure, salt
from lotlake.session import materialize

BLOCK = "_block"


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition into evenly sized blocks and add the partition id as `BLOCK`.

    Spark samples the range boundaries, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())
    )


def with_preceding_weight(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    **measures: Measure,
) -> DataFrame:
    """Add group aggregates and `rows_before`, the weight of the group's strictly preceding rows.

    This is the basis for exact ranks and quantiles. Tied rows get the same value and share a task,
    so pre-aggregate large ties and pass their count as `weight`.
    """
    # A struct makes the join null-safe; the literal allows `group_by` to be empty.
    group = F.struct(F.lit(0), *group_by).alias("group")
    blocks = with_range_blocks(df, [*group_by, *order_by]).withColumn(
        BLOCK, F.struct(group, BLOCK)
    )

    group_window = Window.partitionBy(f"{BLOCK}.group")
    weight_sum = F.sum(weight)
    offsets = blocks.groupBy(BLOCK).agg(
        (F.sum(weight_sum).over(group_window.orderBy(BLOCK)) - weight_sum).alias(
            "rows_before"
        ),
        *(
            agg_fn(agg_fn(value)).over(group_window).alias(name)
            for name, (agg_fn, value) in measures.items()
        ),
    )

    running_window = Window.partitionBy(BLOCK).orderBy(*order_by)
    ties = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        blocks.withColumn(
            "_before_in_block", weight_sum.over(running_window) - weight_sum.over(ties)
        )
        .join(offsets, BLOCK)
        .withColumn("rows_before", F.col("rows_before") + F.col("_before_in_block"))
        .drop(BLOCK, "_before_in_block")
    )


def with_rank(
    df: DataFrame, column: str, spread_by: Sequence[str], name: str
) -> DataFrame:
    """Add each row's descending rank (as in SQL `RANK`) by `column`, which must not be null.

    Rows are salted by `spread_by`, so a large number of ties doesn't end up in one task.
    """
    df = materialize(df.withColumn("_salt", salt(df, spread_by)))
    counts = df.groupBy(column, "_salt").agg(F.count("*").alias("_rows"))
    ranks = with_preceding_weight(counts, [], [F.desc(column)], F.col("_rows")).select(
        column, "_salt", (F.col("rows_before") + 1).alias(name)
    )
    return df.join(ranks, [column, "_salt"]).select(*df.columns, name).drop("_salt")


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    name: str = "previous",
) -> DataFrame:
    """Add a struct of `columns` from the previous row in the group, or null for the first row.

    `df` must have a `BLOCK` column that splits the sort order into consecutive ranges, and no ties.
    Only the first and last row of each block go through the group-wide window.
    """
    value = F.struct(*columns)
    block_window = Window.partitionBy(*group_by, BLOCK).orderBy(*order_by)
    group_window = Window.partitionBy(*group_by).orderBy(*order_by)
    lagged_df = df.withColumns(
        {
            name: F.lag(value).over(block_window),
            "_last": F.lead(BLOCK).over(block_window).isNull(),
        }
    )
    is_boundary = F.col(name).isNull() | F.col("_last")
    cross_block_lag = F.coalesce(name, F.lag(value).over(group_window))
    boundary_df = lagged_df.filter(is_boundary).withColumn(name, cross_block_lag)
    return lagged_df.filter(~is_boundary).unionByName(boundary_df).drop(BLOCK, "_last")


def with_lookback_blocks(
    df: DataFrame, position: Column, reach: Column, width: int
) -> DataFrame:
    """Add `BLOCK`, a range of `width` positions, for windows with a bounded lookback.

    Each row affects the next `reach` (at most `width`) positions and is replicated into the next
    block if they extend into it. Replicas are flagged as `borrowed`; drop them after the window.
    """
    base_block = F.floor(position / width)
    blocks = F.sequence(base_block, F.floor((position + reach) / width))
    return df.withColumn(BLOCK, F.explode(blocks)).withColumn(
        "borrowed", F.col(BLOCK) != base_block
    )
