"""Publish tables for other engines to query, in any catalog and format the session supports."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotlake.functions.quoting import identifier, quote_literal
from lotlake.session import create_small_dataframe

SESSION_CATALOG = "spark_catalog"


class CatalogTarget:
    """A catalog namespace and table format to publish to. The namespace is created if missing.

    An unknown catalog fails immediately; an unknown format fails on the first write.
    """

    def __init__(
        self, spark: SparkSession, catalog: str, namespace: str, table_format: str
    ) -> None:
        plugin = spark.conf.get(f"spark.sql.catalog.{catalog}", None)
        if not plugin and catalog != SESSION_CATALOG:
            raise ValueError(f"the session has no catalog {catalog!r}")
        self.spark = spark
        self.table_format = table_format
        self.namespace = ".".join(map(identifier, [catalog, *namespace.split(".")]))
        self._is_built_in = plugin in (None, "builtin")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")

    def name(self, table: str) -> str:
        """Return the fully qualified table name."""
        return f"{self.namespace}.{identifier(table)}"

    def replace_unless_empty(self, df: DataFrame, table: str) -> bool:
        """Create a table or replace its data, schema and format, unless `df` is empty.

        Returns whether the table was written.
        """
        if self._is_built_in:
            return self._replace_files(df, table)
        if df.isEmpty():
            return False
        df.writeTo(self.name(table)).using(self.table_format).createOrReplace()
        return True

    def inventory(self) -> DataFrame:
        """Return the format, row count and sorted column names of each table in the namespace."""
        records = []
        for table_info in self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect():
            if not table_info.isTemporary:
                table = table_info.tableName
                df = self.spark.table(self.name(table))
                provider = self._details(table).get("Provider", "").lower()
                records.append(
                    (table, provider, df.count(), ",".join(sorted(df.columns)))
                )
        schema = (
            "table_name string, format string, row_count bigint, column_names string"
        )
        return create_small_dataframe(self.spark, records, schema)

    def _replace_files(self, df: DataFrame, table: str) -> bool:
        """Write the files, then recreate the table, as the built-in catalog has no atomic replace.

        The old files are preserved. Dropping a managed table would delete them, so it is first
        pointed at an unused location. Partitioned managed tables are rejected.
        """
        spark, name = self.spark, self.name(table)
        root = spark.catalog.getDatabase(self.namespace).locationUri
        folder = f"{root}/{table}-{uuid.uuid4().hex}"
        df.write.save(folder, self.table_format)
        if spark.read.load(folder, self.table_format, df.schema).isEmpty():
            return False
        if spark.catalog.tableExists(name):
            details = self._details(table)
            if details.get("Type") == "MANAGED":
                if "# Partition Information" in details:
                    raise ValueError(
                        f"replacing {name} would delete its files; drop it first"
                    )
                spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {quote_literal(f'{folder}-unused')}"
                )
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(
            name, folder, self.table_format, df.schema.toNullable()
        )
        return True

    def _details(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return {row.col_name: row.data_type for row in rows}
