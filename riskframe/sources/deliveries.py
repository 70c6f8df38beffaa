"""Parse delivered CSV files stored as a table with one row per record.

The table has ``line_id``, ``file_id``, ``line_no``, ``line_text`` and ``received_at``. Line 1 of each
file is its header, and headers differ between files. Lines are joined to their header and parsed
without grouping by file, so a file of any length is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.csv_text import (
    compatible_type_mask,
    infer_type,
    is_well_quoted,
    null_if_missing,
    parse_value,
    split_record,
)
from riskframe.functions.sql_text import (
    quote_identifiers,
    quote_identifier,
    text_literal,
)
from riskframe.operators.joins import fits_broadcast, salted_join

LINE_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, line_text string, received_at timestamp"
LINE_COLUMNS = ["line_id", "file_id", "received_at", "line_text"]


def parse_lines(df: DataFrame, schema: str, key: str, label: str) -> DataFrame:
    """Parse and validate each data line into ``LINE_COLUMNS``, ``problem`` and the typed columns of ``schema``.

    ``problem`` is the first failed check among ``quoting``, ``fields`` (more than the header has),
    ``type``, ``key`` (missing) and ``label`` (not 0, 1 or missing). Invalid lines have null in
    every typed column. Columns missing from a file and omitted trailing fields are null.
    """
    types = _parse_column_types(schema)
    cols = quote_identifiers(types)
    type_mismatches = [
        f"(_texts[{index}] IS NOT NULL AND {col} IS NULL)"
        for index, col in enumerate(cols)
    ]
    error_expr = (
        f"CASE WHEN problem IS NOT NULL THEN problem WHEN {' OR '.join(type_mismatches)} THEN 'type' "
        f"WHEN {quote_identifier(key)} IS NULL THEN 'key' WHEN {quote_identifier(label)} NOT IN (0, 1) THEN 'label' END"
    )
    parsed_df = _parse_typed_fields(df, _extract_headers(df), types).selectExpr(
        *LINE_COLUMNS, f"{error_expr} AS problem", *cols
    )
    value_exprs = (f"IF(problem IS NULL, {col}, NULL) AS {col}" for col in cols)
    return parsed_df.selectExpr(*LINE_COLUMNS, "problem", *value_exprs)


def scan_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select ``line_id`` and the columns of ``schema`` from the files that contain all of those columns.

    Malformed lines are skipped. Values that do not match their type become null, and other columns are ignored.
    """
    types = _parse_column_types(schema)
    headers_df = _extract_headers(df).where(
        " AND ".join(f"array_contains(header, {text_literal(name)})" for name in types)
    )
    return (
        _parse_typed_fields(df, headers_df, types)
        .where("problem IS NULL")
        .select("line_id", *quote_identifiers(types))
    )


def infer_file_schemas(df: DataFrame) -> DataFrame:
    """Return the inferred type and the non-null and missing counts per file and column, using all well-formed lines."""
    headers_df = _extract_headers(df)
    fields_df = _split_lines(
        df, headers_df.selectExpr("file_id", "size(header) AS _width"), 0
    ).where("problem IS NULL")
    padded_expr = "concat(_fields, array_repeat('', _width - size(_fields)))"
    exploded_df = fields_df.selectExpr(
        "file_id", f"posexplode({padded_expr}) AS (place, field)"
    )
    values_df = exploded_df.withColumn("field", F.expr(null_if_missing("field")))
    column_stats_df = values_df.groupBy("file_id", "place").agg(
        F.expr(f"{infer_type(compatible_type_mask('field'))} AS inferred_type"),
        F.expr("count(field) AS n_values"),
        F.expr("count_if(field IS NULL) AS n_missing"),
    )
    columns_df = headers_df.selectExpr(
        "file_id", "posexplode_outer(header) AS (place, column_name)"
    )
    return columns_df.join(column_stats_df, ["file_id", "place"], "left").selectExpr(
        "file_id",
        "place + 1 AS column_no",
        "column_name",
        "coalesce(inferred_type, 'double') AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_missing, 0) AS n_missing",
    )


def _parse_column_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def _extract_headers(df: DataFrame) -> DataFrame:
    return df.where("line_no = 1").selectExpr(
        "file_id", f"{split_record('line_text')} AS header"
    )


def _split_lines(
    lines_df: DataFrame, files_df: DataFrame, bytes_per_file: int
) -> DataFrame:
    """Join data lines to ``files_df``, split them into ``_fields`` and flag malformed lines in ``problem``."""
    records_df = lines_df.where("line_no <> 1 AND line_text <> ''")
    n_files = files_df.count()
    if fits_broadcast(n_files, n_files * bytes_per_file):
        records_df = records_df.join(F.broadcast(files_df), "file_id")
    else:
        records_df = salted_join(records_df, files_df, ["file_id"], "inner")
    has_invalid_quoting = f"NOT {is_well_quoted('line_text')}"
    error_expr = f"CASE WHEN {has_invalid_quoting} THEN 'quoting' WHEN size(_fields) > _width THEN 'fields' END"
    return records_df.withColumn(
        "_fields", F.expr(split_record("line_text"))
    ).withColumn("problem", F.expr(error_expr))


def _parse_typed_fields(
    lines_df: DataFrame, headers_df: DataFrame, types: dict[str, str]
) -> DataFrame:
    """Return data lines with the requested fields as raw strings (``_texts``) and as typed columns."""
    positions_sql = ", ".join(
        f"CAST(array_position(header, {text_literal(name)}) AS INT) - 1"
        for name in types
    )
    files_df = headers_df.selectExpr(
        "file_id", "size(header) AS _width", f"array({positions_sql}) AS _places"
    )
    raw_values_expr = f"transform(_places, place -> {null_if_missing('get(_fields, place)')}) AS _texts"
    value_exprs = [
        f"{parse_value(f'_texts[{index}]', type_name)} AS {quote_identifier(name)}"
        for index, (name, type_name) in enumerate(types.items())
    ]
    raw_df = _split_lines(lines_df, files_df, 4 * len(types)).selectExpr(
        *LINE_COLUMNS, "problem", raw_values_expr
    )
    return raw_df.selectExpr("*", *value_exprs)
