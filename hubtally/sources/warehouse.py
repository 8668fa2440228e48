"""Read and validate the source tables.

Every job takes a `source`, which is one of:

* a directory containing `<table>.parquet` entries, each a file or a (partitioned) directory;
* `catalog:<database>` for tables in the session catalog;
* a mapping from table name to DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hubtally.sources.schemas import SCHEMAS, get_schema_ddl

CATALOG_PREFIX = "catalog:"

Tables = Mapping[str, DataFrame]
Source = str | Tables


class InvalidSourceError(ValueError):
    """Raised when source tables are missing or don't match their declared schemas."""


def get_table_path(source: Source, table_name: str) -> str | None:
    """Return the table's Parquet path, or None if the source is not a directory."""
    is_directory = not isinstance(source, Mapping) and not str(source).startswith(
        CATALOG_PREFIX
    )
    return f"{source}/{table_name}.parquet" if is_directory else None


def read_table(
    spark: SparkSession, source: Source, table_name: str, *, as_stored: bool = False
) -> DataFrame:
    """Read a source table with its declared columns, or with its stored schema if `as_stored` is set."""
    if path := get_table_path(source, table_name):
        df = (
            spark.read if as_stored else spark.read.schema(get_schema_ddl(table_name))
        ).parquet(path)
    elif isinstance(source, Mapping):
        df = source[table_name]
    else:
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table_name}")
    return df if as_stored else df.selectExpr(*SCHEMAS[table_name])


class Warehouse(Tables):
    """A lazy mapping from table name to DataFrame. Each table is a snapshot as of its first access."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name not in self._opened:
            self._opened[table_name] = read_table(self._spark, self._source, table_name)
        return self._opened[table_name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def validate_source(
    spark: SparkSession, source: Source, table_names: Iterable[str]
) -> None:
    """Raise `InvalidSourceError` listing any missing tables, missing columns and type mismatches."""
    errors = [
        error
        for table_name in table_names
        for error in _find_schema_errors(spark, source, table_name)
    ]
    if errors:
        raise InvalidSourceError("; ".join(errors))


def _find_schema_errors(
    spark: SparkSession, source: Source, table_name: str
) -> Iterator[str]:
    try:
        actual_types = dict(
            read_table(spark, source, table_name, as_stored=True).dtypes
        )
    except (AnalysisException, KeyError):
        yield f"table {table_name} is missing"
        return
    for column, expected_type in SCHEMAS[table_name].items():
        if column not in actual_types:
            yield f"{table_name}.{column} is missing"
        elif actual_types[column] != expected_type:
            yield f"{table_name}.{column} is {actual_types[column]}, not {expected_type}"
