"""Operators on DataFrames with a feature vector: an array column ``features`` with nulls for missing values.

The ``place`` column holds a feature's zero-based index in the vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.sql_text import (
    quote_identifiers,
    quote_identifier,
    text_literal,
)
from riskframe.functions.values import to_nullable_double_array

FEATURES = "features"


def non_feature_columns(vectors: DataFrame) -> list[str]:
    """Return the quoted names of all columns except ``features``."""
    return quote_identifiers(name for name in vectors.columns if name != FEATURES)


def assemble_vectors(
    df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Assemble the numeric ``columns`` into a ``features`` array, keeping ``passthrough_cols``."""
    return df.selectExpr(
        *quote_identifiers(passthrough_cols),
        f"{to_nullable_double_array(quote_identifiers(columns))} AS {FEATURES}",
    )


def as_columns(vectors: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Expand the vector into one named column per feature."""
    feature_exprs = (
        f"{FEATURES}[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(feature_names)
    )
    return vectors.selectExpr(*non_feature_columns(vectors), *feature_exprs)


def explode_vectors(
    vectors: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per vector element, with ``passthrough_cols``, its index (``place``) and its ``value``."""
    return vectors.selectExpr(
        *quote_identifiers(passthrough_cols),
        f"posexplode_outer({FEATURES}) AS (place, value)",
    )


def to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch's vectors to a float64 matrix of shape (n_features, n_rows), with NaN for missing values."""
    values = batch.column(FEATURES).flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(batch.num_rows, -1).T, np.float64)


def with_feature_names(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the index column ``place`` with a ``feature`` column holding the feature name."""
    feature_expr = (
        f"array({', '.join(map(text_literal, feature_names))})[place] AS feature"
    )
    return df.selectExpr(
        *(
            feature_expr if name == "place" else quote_identifier(name)
            for name in df.columns
        )
    )


def to_single_precision(vectors: DataFrame) -> DataFrame:
    """Cast vectors to float32, so that averages that differ only by summation order compare equal."""
    return vectors.withColumn(FEATURES, F.expr(f"CAST({FEATURES} AS ARRAY<FLOAT>)"))


def map_vectors(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    output_ddl: str,
    keep_features: bool = False,
) -> DataFrame:
    """Replace ``features`` with the array column declared by ``output_ddl``, such as ``bins array<int>``.

    ``batch_fn`` takes a batch's feature matrix and the batch, and returns a matrix with one column per input row.
    """
    (output_field,) = StructType.fromDDL(output_ddl)
    output_col = output_field.name
    drop_cols = [] if keep_features else [FEATURES]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch_fn(to_feature_matrix(batch), batch)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(values)
            arrays = pa.ListArray.from_arrays(
                offsets, pa.array(values.T.ravel(), from_pandas=True)
            )
            yield batch.drop_columns(drop_cols).append_column(output_col, arrays)

    passthrough_fields = [
        field for field in vectors.schema if field.name not in drop_cols
    ]
    return vectors.mapInArrow(
        map_batches, StructType([*passthrough_fields, output_field])
    )
