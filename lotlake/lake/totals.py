"""Aggregate tables that each batch updates incrementally, without a full rebuild."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from lotlake.lake import partitions
from lotlake.lake.tables import Lake


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table with one row of totals per key.

    `merges` maps each column to the aggregate function that combines its subtotals, such as `sum`
    or `max`. `finish` can derive rates from the totals and drop empty groups. `partition_by` must
    be one of the keys.
    """

    table: str
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]
    finish: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None

    def add(self, lake: Lake, subtotals_df: DataFrame, batch: str) -> None:
        """Merge in subtotals, rewriting only the affected partitions. Idempotent per batch name."""
        if lake.has_batch(self.table, batch):
            return
        affected_partitions = set()
        df = subtotals_df.select(*self.keys, *self.merges)
        if lake.exists(self.table):
            existing_df = lake.read(self.table).select(*df.columns)
            if self.partition_by:
                affected_partitions = partitions.get_affected_partitions(
                    df, self.partition_by
                )
                existing_df = existing_df.filter(
                    partitions.partition_filter(self.partition_by, affected_partitions)
                )
            df = df.unionByName(existing_df)
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.merges.items()
        )
        totals_df = self.finish(df.groupBy(*self.keys).agg(*agg_exprs))
        lake.rewrite(
            totals_df, self.table, batch, self.partition_by, affected_partitions
        )
