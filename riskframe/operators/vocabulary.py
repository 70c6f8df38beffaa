"""Label encoding for string columns: fitting category codes, applying them, and detecting drift."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier, text_literal
from riskframe.functions.values import UNSEEN_CODE, to_category
from riskframe.operators.columns import melt, text_columns, union_all
from riskframe.operators.joins import fits_broadcast, salted_join
from riskframe.operators.ordering import add_row_numbers
from riskframe.operators.skew import find_hot_keys
from riskframe.session import create_literal_df, materialize

log = logging.getLogger(__name__)

COLUMN_KEY = ["source_table", "source_column"]
ENTRY_KEY = [*COLUMN_KEY, "category"]

# Columns with at most this many short categories are encoded with a map literal to avoid a join.
MAX_INLINE_CODES = 64
_MAX_INLINE_TEXT_BYTES = 256


class _ColumnCodes(NamedTuple):
    n_codes: int
    text_bytes: int
    inline: dict[str, int]


def count_categories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table, string column and category, scanning each table once."""
    melted_dfs = [
        melt(
            df,
            [],
            {name: to_category(quote_identifier(name)) for name in columns},
            "source_column",
            "category",
        ).withColumn("source_table", F.lit(table))
        for table, df in tables.items()
        if (columns := text_columns(df))
    ]
    if not melted_dfs:
        spark = next(iter(tables.values())).sparkSession
        melted_dfs = [
            create_literal_df(
                spark, [], "source_table string, source_column string, category string"
            )
        ]
    return union_all(melted_dfs).groupBy(*ENTRY_KEY).agg(F.expr("count(*) AS n_rows"))


def _assign_codes(categories: DataFrame) -> DataFrame:
    """Add ``code``, the category's zero-based rank in its column. UTF-8 byte order matches code point order."""
    return add_row_numbers(categories, COLUMN_KEY, ["category"]).selectExpr(
        *categories.columns, "position - 1 AS code"
    )


def fit_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build vocabulary entries by numbering the distinct values of each string column in sorted order."""
    return _assign_codes(count_categories(tables).drop("n_rows"))


class Vocabulary:
    """Category codes per table and column, stored as a DataFrame with the ``ENTRY_KEY`` columns and ``code``."""

    def __init__(self, entries: DataFrame):
        self.entries = entries.select(*ENTRY_KEY, "code")
        self._sizes: dict[tuple[str, str], _ColumnCodes] | None = None
        self._measuring = Lock()

    @classmethod
    def fit(cls, tables: Mapping[str, DataFrame]) -> Vocabulary:
        """Fit category codes on all rows of the given tables."""
        return cls(materialize(fit_codes(tables)))

    def encode(
        self, rows: DataFrame, table: str, exclude: Collection[str] = ()
    ) -> DataFrame:
        """Replace each string column with its category codes, using -1 for unseen categories.

        A column's vocabulary size determines the lookup strategy: a map literal, a broadcast join,
        or a salted join. All columns share one broadcast size budget. A row's codes never depend
        on other rows.
        """
        column_codes = self._column_codes()
        string_cols = text_columns(rows)
        joined_df, select_exprs = rows, []
        broadcast_rows = broadcast_bytes = 0
        for index, name in enumerate(rows.columns):
            if name in exclude or (
                name not in string_cols and (table, name) not in column_codes
            ):
                select_exprs.append(quote_identifier(name))
                continue
            category_expr = to_category(quote_identifier(name))
            if (table, name) not in column_codes:
                log.warning(
                    "%s.%s holds text but has no codes, so all its values count as unseen",
                    table,
                    name,
                )
            codes = column_codes.get((table, name), _ColumnCodes(0, 0, {}))
            if len(codes.inline) == codes.n_codes:
                code_expr = _inline_lookup(codes.inline, category_expr)
            else:
                join_key = f"_category_{index}"
                code_expr = f"_code_{index}"
                joined_df = joined_df.withColumn(join_key, F.expr(category_expr))
                lookup_df = self._entries_of(table, name).toDF(join_key, code_expr)
                if fits_broadcast(
                    broadcast_rows + codes.n_codes, broadcast_bytes + codes.text_bytes
                ):
                    broadcast_rows = broadcast_rows + codes.n_codes
                    broadcast_bytes = broadcast_bytes + codes.text_bytes
                    joined_df = joined_df.join(F.broadcast(lookup_df), join_key, "left")
                else:
                    joined_df = salted_join(
                        joined_df,
                        lookup_df,
                        [join_key],
                        "left",
                        find_hot_keys(rows, [category_expr]),
                    )
            select_exprs.append(
                f"CAST(coalesce({code_expr}, {UNSEEN_CODE}) AS BIGINT) AS {quote_identifier(name)}"
            )
        return joined_df.selectExpr(*select_exprs)

    def columns(self, table: str) -> list[str]:
        """Return the columns of ``table`` that have category codes."""
        return [
            column
            for source_table, column in self._column_codes()
            if source_table == table
        ]

    def new_entries(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return entries for unseen categories, with codes starting after each column's current maximum."""
        unseen_df = (
            count_categories(tables)
            .drop("n_rows")
            .join(self.entries, ENTRY_KEY, "left_anti")
        )
        # Small enough to broadcast: one row per string column.
        offsets_df = self.entries.groupBy(*COLUMN_KEY).agg(
            F.expr("max(code) + 1 AS start")
        )
        numbered_df = _assign_codes(unseen_df).join(
            F.broadcast(offsets_df), COLUMN_KEY, "left"
        )
        return numbered_df.selectExpr(*ENTRY_KEY, "code + coalesce(start, 0) AS code")

    def drift(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Count the categories per string column that are new, are retired, or would change code on a refit."""
        stored_df = self.entries.withColumnRenamed("code", "stored")
        agg_exprs = [
            "count(stored) AS n_stored",
            "count(code) AS n_current",
            "count_if(stored IS NULL) AS n_new",
            "count_if(code IS NULL) AS n_retired",
            "count_if(code <> stored) AS n_shifted",
            "sum(IF(stored IS NULL, n_rows, 0)) AS new_rows",
            "sum(IF(code <> stored, n_rows, 0)) AS shifted_rows",
        ]
        comparison_df = _assign_codes(count_categories(tables)).join(
            stored_df, ENTRY_KEY, "full"
        )
        return comparison_df.groupBy(*COLUMN_KEY).agg(*map(F.expr, agg_exprs))

    def _entries_of(self, table: str, column: str) -> DataFrame:
        predicate = f"source_table = {text_literal(table)} AND source_column = {text_literal(column)}"
        return self.entries.where(predicate).select("category", "code")

    def _column_codes(self) -> dict[tuple[str, str], _ColumnCodes]:
        """Return each column's vocabulary size and inlinable codes, computed once and cached."""
        with self._measuring:
            if self._sizes is None:
                is_inline = f"code < {MAX_INLINE_CODES} AND octet_length(category) <= {_MAX_INLINE_TEXT_BYTES}"
                stats_df = self.entries.groupBy(*COLUMN_KEY).agg(
                    F.expr("count(*)"),
                    F.expr("sum(octet_length(category))"),
                    F.expr(
                        f"collect_list(IF({is_inline}, struct(category, code), NULL))"
                    ),
                )
                self._sizes = {
                    (table, column): _ColumnCodes(
                        n_codes,
                        text_bytes,
                        {category: code for category, code in inline},
                    )
                    for table, column, n_codes, text_bytes, inline in stats_df.collect()
                }
            return self._sizes


def _inline_lookup(codes: Mapping[str, int], category_expr: str) -> str:
    if not codes:
        return "NULL"
    map_args = ", ".join(
        f"{text_literal(category)}, {code}" for category, code in sorted(codes.items())
    )
    return f"try_element_at(map({map_args}), {category_expr})"


def label_encode(rows: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace each string with its rank among the distinct values of its column in this DataFrame."""
    if not text_columns(rows, exclude):
        return rows
    return Vocabulary.fit({"table": rows.drop(*exclude)}).encode(rows, "table", exclude)
