"""Read input tables, and read and write Parquet tables as full snapshots."""

from __future__ import annotations

import re
from collections.abc import Sequence
from threading import Lock

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.errors import InputError
from riskframe.functions.sql_text import quote_identifiers
from riskframe.sources import folders
from riskframe.sources.csv_files import read_csv

_USER_ERROR_PATTERN = re.compile(r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE", re.DOTALL)


def find_input(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """Return the first existing table path, trying ``name.parquet``, ``name.csv`` and ``name`` (Parquet) for each name."""
    for path in (
        f"{folder}/{name}{suffix}"
        for name in names
        for suffix in (".parquet", ".csv", "")
    ):
        if folders.exists(spark, path):
            return path
    raise InputError(f"No table {names[0]} in {folder}")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder, in any format supported by ``find_input``."""
    path = find_input(spark, folder, [name])
    return read_csv(spark, path) if path.endswith(".csv") else read_table(spark, path)


def load_csv(
    spark: SparkSession, path: str, folder: str, schema: str | None = None
) -> DataFrame:
    """Convert CSV with a header to a Parquet table in ``folder``, so repeated scans do not reparse it."""
    try:
        return write_table(read_csv(spark, path, schema), folder)
    except PySparkException as error:
        if error_match := _USER_ERROR_PATTERN.search(str(error)):
            raise InputError(error_match[1]) from error
        raise


class ParsedCsvCache:
    """A cache of parsed CSV tables in the shared folder, deleted on context exit.

    Jobs that share a cache parse each table once per declared schema, even when running concurrently.
    They all see the same snapshot of the files, taken at parse time.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[folders.ScratchFolder] = []
        self._tables: dict[tuple, DataFrame] = {}
        self._parsing: dict[tuple, Lock] = {}

    def __enter__(self) -> ParsedCsvCache:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def load(self, path: str, schema: str | None = None) -> DataFrame:
        """Return the cached table for this path and schema, parsing the CSV on a cache miss."""
        types = {
            field.name.lower(): field.dataType
            for field in (StructType.fromDDL(schema) if schema else ())
        }
        cache_key = path, frozenset(types.items())
        with self._parsing.setdefault(cache_key, Lock()):
            if cache_key not in self._tables:
                self._folders.append(
                    scratch_folder := folders.ScratchFolder(self._spark, "parsed-csv")
                )
                self._tables[cache_key] = load_csv(
                    self._spark, path, scratch_folder.path, schema
                )
            return self._tables[cache_key]

    def discard(self) -> None:
        """Clear the cache and delete its files."""
        self._tables.clear()
        while self._folders:
            self._folders.pop().discard()


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table."""
    return spark.read.parquet(folders.resolve_current_path(spark, folder))


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a DataFrame as the next version of a table, and return it as read from storage."""
    with folders.publish_version(df.sparkSession, folder) as version:
        df.write.parquet(version.path, partitionBy=list(partition_by))
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(version.path)
        .selectExpr(*quote_identifiers(df.columns))
    )
