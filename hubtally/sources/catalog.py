"""Register output directories as external tables in the session catalog."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hubtally.sources.warehouse import CATALOG_PREFIX

_TABLE_COMMENT = "Published by hubtally"


class CatalogEntry:
    """An external Parquet table, `catalog:<database>.<name>`, stored under its database's location.

    Creates the database if needed. Raises `ValueError` if the name belongs to a table or view that this library
    did not create.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        if not (match := re.fullmatch(rf"{CATALOG_PREFIX}(\w+)\.(\w+)", target)):
            raise ValueError(
                f"a table in the catalog is named {CATALOG_PREFIX}<database>.<name>, not {target}"
            )
        database, name = match.groups()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self._spark = spark
        self._name = f"`{database}`.`{name}`"
        self.location = (
            f"{spark.catalog.getDatabase(f'`{database}`').locationUri}/{name.lower()}"
        )
        if (
            spark.catalog.tableExists(self._name)
            and spark.catalog.getTable(self._name).description != _TABLE_COMMENT
        ):
            raise ValueError(
                f"{database}.{name} exists, and wasn't published by this library"
            )

    def register(self, schema: StructType, part_col: str | None) -> None:
        """Register or refresh the table so that its schema and partitions match the files at its location."""
        catalog = self._spark.catalog
        columns = sorted(
            ((f.name, f.dataType.simpleString(), f.name == part_col) for f in schema),
            key=lambda c: c[2],
        )
        existing_columns = (
            catalog.listColumns(self._name) if catalog.tableExists(self._name) else []
        )
        if columns != [
            (column.name, column.dataType, column.isPartition)
            for column in existing_columns
        ]:
            # Dropping an external table does not delete its data files.
            self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
            columns_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype, _ in columns)
            partition_clause = f"PARTITIONED BY (`{part_col}`)" if part_col else ""
            self._spark.sql(
                f"CREATE TABLE {self._name} ({columns_ddl}) USING parquet {partition_clause} "
                f"COMMENT '{_TABLE_COMMENT}' LOCATION '{self.location}'"
            )
        if part_col:
            self._spark.sql(f"REPAIR TABLE {self._name} SYNC PARTITIONS")
        catalog.refreshTable(self._name)
