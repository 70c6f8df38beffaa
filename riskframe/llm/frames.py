"""Helpers for adding results to a document DataFrame while preserving its other columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.sql_text import quote_identifier
from riskframe.llm.texts import Texts, iter_text_batches
from riskframe.operators.joins import is_broadcastable, salted_join
from riskframe.session import materialize
from riskframe.sources.folders import ScratchFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(quote_identifier(col_name)).cast("string"), F.lit(""))


def row_identity(id_col: str, text_col: str) -> Column:
    """Build a null-safe struct join key of id and text hash, to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col(quote_identifier(id_col)).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("content"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row, and add its fields as columns."""
    temp_col = temp_column_name()
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)


def compute_text_metrics(
    text: Column, func: Callable[[Texts], Sequence[np.ndarray | list]], schema: str
) -> Column:
    """Build a struct column by applying ``func``, which returns one array per field, to batches of texts."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_batch(texts: Texts) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(func(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(return_type)
    def measure_texts(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_batch(texts) for texts in iter_text_batches(batch)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return measure_texts.asNondeterministic()(text)


def join_on_identity(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a narrow ``lookup_df`` by matching its first column to ``join_key``, adding its remaining columns.

    The lookup table is broadcast if its measured size allows. Otherwise, hot keys are salted to handle skew.
    """
    key_col = temp_column_name()
    values_col = temp_column_name()
    lookup_df = materialize(lookup_df)
    lookup_key, *other_cols = lookup_df.columns
    packed = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*other_cols).alias(values_col)
    )
    if is_broadcastable(lookup_df):
        joined = df.join(F.broadcast(packed), join_key == F.col(key_col), how).drop(
            key_col
        )
    else:
        joined = salted_join(
            df.withColumn(key_col, join_key), packed, [key_col], how
        ).drop(key_col)
    return (
        flatten_struct(joined, values_col) if values_col in joined.columns else joined
    )


@contextmanager
def temp_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes DataFrames to shared storage, where they are retained until the context exits.

    Each table's shuffle files are released right after the write, so they do not accumulate on executor
    disks across the steps of a job.
    """
    scratch = ScratchFolder(spark, purpose)
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch.path}/{next(table_ids)}"
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with scratch:
        yield store


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and immediately release its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return materialize(df.select("*"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
