"""Materialized reports that refresh incrementally by reading only changed source partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.lake.partitions import partition_filter
from lotlake.lake.tables import Lake

_SOURCE_PARTITION_COLUMN = "source_partition"


@dataclass(frozen=True)
class MaterializedReport:
    """A report derived from stored per-partition subtotals of a `source` table.

    `subtotals` takes the source and any `lookups` as DataFrames, and returns sums grouped by `keys`
    and the columns in its `by` argument. `finish` builds the report from the totals per `keys`.
    Changed partitions are fully recomputed, so updates and deletes work as well as inserts.
    """

    table: str
    source: str
    keys: Sequence[str]
    subtotals: Callable[..., DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    lookups: Sequence[str] = ()

    @property
    def subtotal_table(self) -> str:
        return f"{self.table}_subtotals"

    def refresh(self, lake: Lake) -> None:
        """Refresh the report if it is stale. Rerunning completes an interrupted refresh.

        The source is fully scanned only on the first run, after it is replaced or compacted, or
        after a lookup table changes.
        """
        versions = [lake.version(table) for table in (self.source, *self.lookups)]
        batch = ".".join(map(str, versions))
        if lake.has_batch(self.table, batch):
            return
        if not lake.has_batch(self.subtotal_table, batch):
            lake.replace(
                self._current_subtotals(lake, versions),
                self.subtotal_table,
                batch=batch,
            )
        subtotals_df = lake.read(self.subtotal_table)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in subtotals_df.drop(_SOURCE_PARTITION_COLUMN, *self.keys).columns
        )
        lake.rewrite(
            self.finish(subtotals_df.groupBy(*self.keys).agg(*sum_exprs)),
            self.table,
            batch,
        )

    def _current_subtotals(self, lake: Lake, versions: list[int]) -> DataFrame:
        source = lake.entry(self.source)
        partition_columns = source.partition_columns()
        source_partition = (
            (F.col(partition_columns[0]) if partition_columns else F.lit(None))
            .cast("string")
            .alias(_SOURCE_PARTITION_COLUMN)
        )

        def compute_subtotals(df: DataFrame) -> DataFrame:
            return self.subtotals(
                df, *map(lake.read, self.lookups), by=[source_partition]
            )

        changed_values = self._changed_partitions(lake, versions)
        if changed_values is None:
            return compute_subtotals(source.rows())
        unchanged_df = lake.read(self.subtotal_table).filter(
            ~partition_filter(_SOURCE_PARTITION_COLUMN, changed_values).eqNullSafe(True)
        )
        return unchanged_df.unionByName(
            compute_subtotals(
                source.rows().filter(
                    partition_filter(partition_columns[0], changed_values)
                )
            )
        )

    def _changed_partitions(
        self, lake: Lake, versions: list[int]
    ) -> set[str | None] | None:
        """Return the source partitions to recompute, or None if a full refresh is needed.

        The subtotal table has one batch, whose name encodes the input versions it was built from.
        """
        for batch in lake.batches(self.subtotal_table):
            source_version, *lookup_versions = map(int, batch.split("."))
            if lookup_versions == versions[1:]:
                return lake.changed_partitions(self.source, source_version)
        return None
