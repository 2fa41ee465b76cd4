"""Catalog DDL and metadata operations for lake tables. None of them moves or deletes data files."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotlake.functions.quoting import identifier, quote_literal
from lotlake.lake.partitions import clause

# Table name suffixes for the staging and backup definitions during a table swap.
NEXT, PREVIOUS = "__next", "__previous"


@dataclass(frozen=True)
class Entry:
    """Catalog entry for an external Parquet table, which may not exist yet."""

    spark: SparkSession
    database: str
    table: str

    def __str__(self) -> str:
        return f"{identifier(self.database)}.{identifier(self.table)}"

    @property
    def previous(self) -> "Entry":
        """The backup entry that holds the old definition during `redefine`."""
        return replace(self, table=self.table + PREVIOUS)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def is_managed(self) -> bool:
        """Return whether the table exists and is managed, so dropping it would delete its files."""
        return (
            self.exists()
            and self.spark.catalog.getTable(str(self)).tableType != "EXTERNAL"
        )

    def rows(self) -> DataFrame:
        """Read the table, refreshing it first so the session doesn't use a stale file listing."""
        self.spark.catalog.refreshTable(str(self))
        return self.spark.table(str(self))

    def alter(self, action: str) -> None:
        self.spark.sql(f"ALTER TABLE {self} {action}")

    def create(
        self, schema: StructType, partition_columns: Sequence[str], location: str
    ) -> None:
        """Register the table. A partitioned table starts with no registered partitions."""
        partition_sql = ", ".join(map(identifier, partition_columns))
        self.spark.sql(
            f"CREATE TABLE {self} ({schema.toNullable().toDDL()}) USING parquet"
            + (f" PARTITIONED BY ({partition_sql})" if partition_sql else "")
            + f" LOCATION {quote_literal(location)}"
        )

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect())

    def get_property(self, key: str) -> str | None:
        """Return a table property, or None if the table or property doesn't exist.

        Spark reports a missing property with a message in the value column.
        """
        if not self.exists():
            return None
        (row,) = self.spark.sql(
            f"SHOW TBLPROPERTIES {self} ({quote_literal(key)})"
        ).collect()
        return None if "does not have property" in row.value else row.value

    def set_properties(self, properties: Mapping[str, str]) -> None:
        assignments = [
            f"{quote_literal(key)} = {quote_literal(value)}"
            for key, value in properties.items()
        ]
        if assignments:
            self.alter(f"SET TBLPROPERTIES ({', '.join(assignments)})")

    def partition_columns(self) -> list[str]:
        """Return the partition column names.

        `DESCRIBE TABLE` repeats them under a header that only partitioned tables have.
        """
        names = [
            row.col_name for row in self.spark.sql(f"DESCRIBE TABLE {self}").collect()
        ]
        return names[names.index("# col_name") + 1 :] if "# col_name" in names else []

    def partitions(self) -> set[str]:
        return {name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self}").collect()}

    def add_columns(self, schema: StructType) -> None:
        """Add any columns in `schema` that are missing from the table."""
        existing_columns = self.rows().columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self.alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")

    def add_partitions(self, locations: Mapping[str, str]) -> None:
        """Register partitions from a mapping of partition name to location."""
        if specs := [
            f"{clause(name)} LOCATION {quote_literal(path)}"
            for name, path in locations.items()
        ]:
            self.alter(f"ADD {' '.join(specs)}")

    def drop_partitions(self, names: Collection[str]) -> None:
        if names:
            self.alter(f"DROP IF EXISTS {', '.join(map(clause, names))}")

    def redefine(
        self,
        schema: StructType,
        partition_columns: Sequence[str],
        location: str,
        partitions: Mapping[str, str],
        properties: Mapping[str, str],
    ) -> None:
        """Replace the table definition by creating a staging table and renaming it into place.

        If interrupted between the two renames, the old definition remains intact as `previous`.
        """
        self._restore()
        existed = self.exists()
        if self.is_managed():
            raise ValueError(
                f"{self} is not an external table; replacing it would delete its data"
            )
        staging = replace(self, table=self.table + NEXT)
        staging._forget()
        staging.create(schema, partition_columns, location)
        staging.add_partitions(partitions)
        staging.set_properties(properties)
        if existed:
            self.alter(f"RENAME TO {self.previous}")
        staging.alter(f"RENAME TO {self}")
        self.previous._forget()

    def _restore(self) -> None:
        """Recover from an interrupted `redefine` by dropping or restoring the backup entry."""
        if self.exists():
            self.previous._forget()
        elif self.previous.exists():
            self.previous.alter(f"RENAME TO {self}")

    def _forget(self) -> None:
        if self.exists():
            self.spark.sql(f"DROP TABLE {self}")
