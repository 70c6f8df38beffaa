"""Parse CSV files with headers into validated fields, in parallel even when quoted fields contain newlines.

A newline ends a record only if it is preceded by an even number of quotes. Quotes are counted per
file split, and the total over the preceding splits determines whether a split starts inside a quoted field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.csv_text import (
    compatible_type_mask,
    infer_type,
    is_well_quoted,
    null_if_missing,
    split_record,
)
from riskframe.functions.sql_text import text_literal
from riskframe.session import materialize

_SPLIT_KEY = ["file", "split"]
_RECORD_EXPR = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"


def read_records(
    spark: SparkSession, path: str, should_infer_type: Callable[[str], bool]
) -> tuple[list[str], DataFrame, dict[str, str]]:
    """Read a file or folder and return its column names, records (``file`` and a ``fields`` array) and inferred types.

    Empty lines are skipped. Mismatched headers, malformed quoting and incorrect field counts raise an
    error that names the file, since guessing could shift values into other rows or columns.

    Types for the columns selected by ``should_infer_type`` are inferred in the scan that counts quotes.
    An extra scan is needed only if lines do not map one-to-one to records.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 AS odd""",
    )
    row = (
        lines_df.where("split = 0")
        .selectExpr(
            _RECORD_EXPR, split_record(_RECORD_EXPR), is_well_quoted(_RECORD_EXPR)
        )
        .first()
    )
    header, names, has_valid_quoting = row or ("", [], False)
    if not has_valid_quoting or len({name.lower() for name in names}) < len(names):
        raise InputError(f"{path} must begin with one line of distinct column names")

    lines_df = lines_df.withColumn(
        "is_header", F.expr(f"{_RECORD_EXPR} = {text_literal(header)}")
    )
    untyped_indices = [
        index for index, name in enumerate(names) if should_infer_type(name)
    ]
    split_stats_df = materialize(
        _summarize_splits(lines_df, len(names), untyped_indices)
    )
    is_single_line = _check_single_line_records(split_stats_df)
    df = (
        lines_df.where("NOT is_header")
        if is_single_line
        else _merge_multiline_records(lines_df, split_stats_df)
    )
    records_df = _split_and_validate_fields(
        df.selectExpr("file", f"{_RECORD_EXPR} AS record").where("record <> ''"),
        len(names),
    )
    if not untyped_indices:
        return names, records_df, {}

    type_exprs = [infer_type(f"fitting_{i}") for i in untyped_indices]
    all_lines_parsed, *types = split_stats_df.selectExpr(
        "every(all_split)", *type_exprs
    ).first()
    if not (is_single_line and all_lines_parsed):
        types = (
            _with_compatible_types(records_df, untyped_indices)
            .selectExpr(*type_exprs)
            .first()
        )
    return (
        names,
        records_df,
        {
            names[i]: type_name
            for i, type_name in zip(untyped_indices, types, strict=True)
        },
    )


def raise_error_sql(message: str, content_expr: str) -> str:
    """Build a SQL expression that raises an error with the message, the offending content and the file path."""
    return f"raise_error(concat({text_literal(f'{message}: ')}, left({content_expr}, 200), ' (', file, ')'))"


def _summarize_splits(
    lines_df: DataFrame, n_fields: int, untyped_indices: Sequence[int]
) -> DataFrame:
    """Aggregate quote and header counts per split, plus compatible types for untyped fields assuming one record per line."""
    agg_exprs = [
        "sum(odd) AS n_odd",
        "count_if(is_header) AS n_headers",
        "min_by(is_header, place) AS starts_well",
    ]
    if untyped_indices:
        fields_expr = f"IF(NOT is_header AND {is_well_quoted('record')}, {split_record('record')}, NULL)"
        df = lines_df.selectExpr("*", f"{_RECORD_EXPR} AS record").selectExpr(
            "*", f"explode(array({fields_expr})) AS fields"
        )
        lines_df = _with_compatible_types(df, untyped_indices)
        agg_exprs.append(
            f"every(is_header OR record = '' OR size(fields) <=> {n_fields}) AS all_split"
        )
        agg_exprs += [f"bit_and(fitting_{i}) AS fitting_{i}" for i in untyped_indices]
    return lines_df.groupBy(*_SPLIT_KEY).agg(*map(F.expr, agg_exprs))


def _with_compatible_types(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Add a ``fitting_<index>`` column per index, holding the bitmask of types compatible with ``fields[index]``."""
    text_df = df.selectExpr(
        "*", *(f"{null_if_missing(f'get(fields, {i})')} AS text_{i}" for i in indices)
    )
    return text_df.selectExpr(
        *df.columns,
        *(f"{compatible_type_mask(f'text_{i}')} AS fitting_{i}" for i in indices),
    )


def _check_single_line_records(split_stats_df: DataFrame) -> bool:
    """Validate headers and quote counts, and return whether every file has one header line and no multiline records."""
    file_stats_df = split_stats_df.groupBy("file").agg(
        F.expr("sum(n_odd) AS n_odd"),
        F.expr("sum(n_headers) AS n_headers"),
        F.expr("min_by(starts_well, split) AS starts_well"),
    )
    unclosed_quote_file, header_mismatch_file, is_single_line = (
        file_stats_df.selectExpr(
            "min(IF(n_odd % 2 = 1, file, NULL))",
            "min(IF(starts_well, NULL, file))",
            "every(n_odd = 0 AND n_headers = 1)",
        ).first()
    )
    if unclosed_quote_file:
        raise InputError(
            f"Broken quoting: a quote is never closed ({unclosed_quote_file})"
        )
    if header_mismatch_file:
        raise InputError(
            f"The files of one table must have the same header ({header_mismatch_file})"
        )
    return is_single_line


def _merge_multiline_records(
    lines_df: DataFrame, split_stats_df: DataFrame
) -> DataFrame:
    """Drop each file's header line and concatenate the lines of each multiline record.

    Only the first and last lines of a multiline record contain an odd number of quotes.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    offsets_df = split_stats_df.select(
        *_SPLIT_KEY, (F.sum("n_odd").over(file_window) - F.col("n_odd")).alias("before")
    )
    offset = F.coalesce(
        "before",
        F.raise_error("The files were split differently in two scans; read them again"),
    )
    split_window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts_df = (
        lines_df.join(offsets_df, _SPLIT_KEY, "left")
        .withColumns(
            {
                "n_odd": offset + F.sum("odd").over(split_window),
                "place": F.count("*").over(split_window),
            }
        )
        .where("split > 0 OR place > 1")
    )
    is_single_line = F.expr("odd = 0 AND n_odd % 2 = 0")
    merged_line = F.expr(
        r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n') AS line"
    )
    multiline_df = (
        counts_df.where(~is_single_line)
        .groupBy("file", F.expr("(n_odd + 1) div 2"))
        .agg(merged_line)
    )
    return (
        counts_df.where(is_single_line)
        .select("file", "line")
        .union(multiline_df.select("file", "line"))
    )


def _split_and_validate_fields(records_df: DataFrame, n_fields: int) -> DataFrame:
    """Split and validate records. ``explode`` ensures this runs once per record, regardless of the fields used downstream."""
    fields_expr = f"IF({is_well_quoted('record')}, {split_record('record')}, {raise_error_sql('Broken quoting', 'record')})"
    validated_expr = f"IF(size(fields) = {n_fields}, fields, {raise_error_sql(f'Not {n_fields} fields', 'record')})"
    fields_df = records_df.selectExpr(
        "file", "record", f"explode(array({fields_expr})) AS fields"
    )
    return fields_df.selectExpr("file", f"explode(array({validated_expr})) AS fields")
