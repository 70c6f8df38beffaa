"""Read and write RFC 4180 CSV files with headers, using declared or inferred types and preserving values on write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.errors import InputError
from riskframe.functions.csv_text import null_if_missing, parse_value
from riskframe.functions.sql_text import quote_identifier, text_literal
from riskframe.operators.columns import replace_columns
from riskframe.sources.csv_records import raise_error_sql, read_records
from riskframe.sources.folders import resolve_current_path, publish_version

# Escape quotes by doubling them, and preserve backslashes and whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WIDENED_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of files with the same header. Missing-value tokens become null.

    ``schema`` declares types by case-insensitive column name. The read fails if a value does not match its
    type's format or if ``read_records`` rejects the input. The types of undeclared columns are
    inferred from all their values. ``columns`` selects a subset of columns.
    """
    schema_fields = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or StructType()
    )
    declared_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema_fields
    }

    def should_infer_type(name: str) -> bool:
        return name.lower() not in declared_types and (
            not columns or name.lower() in map(str.lower, columns)
        )

    header, records_df, inferred_types = read_records(
        spark, resolve_current_path(spark, path), should_infer_type
    )
    positions = {name.lower(): index for index, name in enumerate(header)}
    if missing_columns := [
        name for name in columns or () if name.lower() not in positions
    ]:
        raise InputError(f"{path} lacks the columns {', '.join(missing_columns)}")
    records_df = records_df.selectExpr(
        "file",
        *(f"{null_if_missing(f'fields[{i}]')} AS text_{i}" for i in positions.values()),
    )
    raw_columns = {
        name: f"text_{positions[name.lower()]}" for name in columns or header
    }
    types = declared_types | {
        name.lower(): type_name for name, type_name in inferred_types.items()
    }
    return records_df.selectExpr(
        *(
            _strict_cast(name, raw_col, types[name.lower()])
            for name, raw_col in raw_columns.items()
        )
    )


def _strict_cast(name: str, raw_col: str, type_name: str) -> str:
    """Build a SQL cast that raises on invalid values. Floating-point types also accept the infinities ``write_csv`` emits."""
    value_expr = parse_value(raw_col, _WIDENED_TYPES.get(type_name, type_name))
    if type_name in ("float", "double"):
        value_expr = f"IF({raw_col} IN ('Infinity', '-Infinity'), CAST({raw_col} AS DOUBLE), {value_expr})"
    error_expr = f"IF({raw_col} IS NULL, NULL, {raise_error_sql(f'Not a {type_name} in column {name}', raw_col)})"
    return f"coalesce(try_cast({value_expr} AS {type_name}), {error_expr}) AS {quote_identifier(name)}"


def write_csv(df: DataFrame, folder: str, nan_text: str | None = None) -> str:
    """Publish a DataFrame as CSV files with headers in the folder's next version, and return that version's path.

    Null is written as an empty field, and so is NaN unless ``nan_text`` is set.
    """
    nan_sql = "NULL" if nan_text is None else text_literal(nan_text)
    float_cols = [
        name for name, type_name in df.dtypes if type_name in ("float", "double")
    ]
    exprs = {
        col: f"IF(isnan({quote_identifier(col)}), {nan_sql}, CAST({quote_identifier(col)} AS STRING))"
        for col in float_cols
    }
    with publish_version(df.sparkSession, folder) as version:
        replace_columns(df, exprs).write.options(**_CSV_OPTIONS).csv(version.path)
    return version.path
