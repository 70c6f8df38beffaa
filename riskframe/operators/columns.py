"""Schema-driven helpers for selecting columns by type, filling missing values, unpivoting and unioning."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskframe.errors import InputError
from riskframe.functions.sql_text import (
    quote_identifiers,
    quote_identifier,
    text_literal,
)
from riskframe.functions.values import MISSING_NUMBER

ORIGIN = "origin"


def _columns_of_type(
    rows: DataFrame, data_type: type | tuple[type, ...], exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def text_columns(rows: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return _columns_of_type(rows, StringType, exclude)


def numeric_columns(rows: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns. Booleans count as neither string nor numeric."""
    return _columns_of_type(rows, NumericType, exclude)


def feature_columns(rows: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the column names not in ``exclude``, validating that each is string, numeric or boolean."""
    supported = _columns_of_type(rows, (StringType, NumericType, BooleanType), exclude)
    if unsupported := [
        name for name in rows.columns if name not in supported and name not in exclude
    ]:
        raise InputError(
            f"Features must be text, numbers or booleans; cast or drop {', '.join(unsupported)}"
        )
    return supported


def replace_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions in one projection, preserving column order."""
    if not expressions:
        return rows
    return rows.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quote_identifier(name)}"
                if name in expressions
                else quote_identifier(name)
            )
            for name in rows.columns
        )
    )


def fill_missing_numeric(
    rows: DataFrame, exclude: Collection[str] = (), value: int = MISSING_NUMBER
) -> DataFrame:
    """Fill null and NaN in numeric columns with a sentinel value. String and boolean columns are unchanged."""
    columns = numeric_columns(rows, exclude)
    return rows.fillna(value, quote_identifiers(columns)) if columns else rows


def melt(
    rows: DataFrame,
    id_columns: Sequence[str],
    expressions: Mapping[str, str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot to one row per input row and named SQL expression, in a single pass over the input."""
    stack_args = ", ".join(
        f"{text_literal(label)}, {expression}"
        for label, expression in expressions.items()
    )
    stack_expr = f"stack({len(expressions)}, {stack_args}) AS ({quote_identifier(name)}, {quote_identifier(value)})"
    return rows.selectExpr(*quote_identifiers(id_columns), stack_expr)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, tables)


def union_train_test(train_df: DataFrame, test_df: DataFrame, label: str) -> DataFrame:
    """Union the train and test sets so that they can share category codes.

    Columns are matched by name, ``origin`` records each row's source, and test rows have a null label.
    A column that is a string on either side is cast to string on both, because an all-empty CSV column
    is read as numeric.
    """
    if ORIGIN in (*train_df.columns, *test_df.columns):
        raise InputError(f"Rename the column {ORIGIN}: stacking adds one of that name")
    string_columns = {*text_columns(train_df), *text_columns(test_df)}

    def align_schema(rows: DataFrame, origin: str) -> DataFrame:
        casts = {
            name: f"CAST({quote_identifier(name)} AS STRING)"
            for name in string_columns.difference(text_columns(rows))
        }
        return replace_columns(rows, casts).select(F.lit(origin).alias(ORIGIN), "*")

    return align_schema(train_df, "train").unionByName(
        align_schema(test_df.drop(label), "test"), allowMissingColumns=True
    )


def split_train_test(combined_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_train_test`` back into train and test sets."""
    return combined_df.where(f"{ORIGIN} = 'train'"), combined_df.where(
        f"{ORIGIN} = 'test'"
    )
