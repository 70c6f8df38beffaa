"""Join helpers that handle skewed keys."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.sql_text import quote_identifiers, quote_identifier
from riskframe.operators.columns import text_columns
from riskframe.operators.skew import HotKeys, find_hot_keys
from riskframe.session import create_literal_df, get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
# Estimated size of a row with a few fixed-width columns in a broadcast hash table.
ROW_BYTES = 64
SUFFIXES = ("_x", "_y")


def fits_broadcast(n_rows: int, text_bytes: int = 0) -> bool:
    """Return whether a narrow table with this many rows and bytes of text is small enough to broadcast."""
    return n_rows * ROW_BYTES + text_bytes <= BROADCAST_BYTES


def is_broadcastable(keys_df: DataFrame) -> bool:
    """Measure a table of key columns and return whether it is small enough to broadcast."""
    length_exprs = [
        f"coalesce(sum(octet_length({name})), 0)"
        for name in quote_identifiers(text_columns(keys_df))
    ]
    ((n_rows, *text_bytes),) = keys_df.selectExpr("count(*)", *length_exprs).collect()
    return fits_broadcast(n_rows, sum(text_bytes))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join with a lookup table that is too large to broadcast.

    Rows with a hot key are spread across all tasks, and only the lookup rows for hot keys are replicated.
    The salt is based on the input partition ID, so it also spreads identical rows and stays the same
    when a task is retried. If there are too many hot keys to list, all keys are salted.
    """
    hot_keys = (
        find_hot_keys(df, quote_identifiers(on)) if hot_keys is None else hot_keys
    )
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    salt_col = f"_salt_{uuid.uuid4().hex}"
    n_salts = get_shuffle_partitions(df.sparkSession)
    dtypes = dict(df.dtypes)
    is_hot = (
        hot_keys.condition(
            [f"try_cast({quote_identifier(key)} AS {dtypes[key]})" for key in on]
        )
        if hot_keys.complete
        else "true"
    )
    salted_df = df.selectExpr(
        "*", f"IF({is_hot}, spark_partition_id() % {n_salts}, 0) AS {salt_col}"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0))) AS {salt_col}"
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def make_semi_join_filter(
    lookup_df: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``semi_join`` filter. The key table's size is measured once and only affects the plan."""
    keys_df = lookup_df.select(*quote_identifiers(on))
    can_broadcast = is_broadcastable(keys_df)

    def apply_filter(df: DataFrame) -> DataFrame:
        if can_broadcast:
            matched_df = df.join(F.broadcast(keys_df), list(on), "left_semi")
        else:
            matched_df = salted_join(df, keys_df.distinct(), on, "left_semi")
        return matched_df.selectExpr(*quote_identifiers(df.columns))

    return apply_filter


def semi_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys ``on`` appear in ``lookup_df``. Null keys never match."""
    return make_semi_join_filter(
        lookup_df.select(*quote_identifiers(on)).distinct(), on
    )(df)


def resolve_join_column_names(
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    suffixes: tuple[str, str] = SUFFIXES,
) -> list[str]:
    """Return a join's output column names, adding each side's suffix to names that appear on both sides."""
    shared_cols = set(left_cols) & set(right_cols)
    output_cols = [
        name + suffix if name in shared_cols else name
        for columns, suffix in zip((left_cols, right_cols), suffixes, strict=True)
        for name in columns
    ]
    if duplicates := [
        name for name, count in Counter(output_cols).items() if count > 1
    ]:
        raise InputError(
            f"The suffixes {suffixes} would give two columns the name {', '.join(duplicates)}"
        )
    return output_cols


def join_features(
    base_df: DataFrame,
    profiles: Iterable[DataFrame],
    key: str,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Left-join tables that have one row per key, in order, appending their columns.

    Profiles grow with the base table, so they get no broadcast hint. Their aggregation already
    partitions them by the join key, and the whole chain of joins shuffles the base table only once.
    """
    key_index = base_df.columns.index(key)
    for profile_df in profiles:
        left_cols, right_cols = (
            [name for name in df.columns if name != key] for df in (base_df, profile_df)
        )
        output_cols = resolve_join_column_names(left_cols, right_cols, suffixes)
        base_df = base_df.join(profile_df, key, "left")
        if output_cols != left_cols + right_cols:
            base_df = base_df.toDF(key, *output_cols)
    non_key_cols = [name for name in base_df.columns if name != key]
    return base_df.selectExpr(
        *quote_identifiers([*non_key_cols[:key_index], key, *non_key_cols[key_index:]])
    )


def fill_missing_groups(
    report_df: DataFrame,
    column: str,
    expected_values: Iterable[object],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return a report row for each expected value of ``column``, zero-filling ``count_cols`` for missing groups."""
    expected_df = create_literal_df(
        report_df.sparkSession,
        zip(expected_values),
        f"{quote_identifier(column)} {dict(report_df.dtypes)[column]}",
    )
    return expected_df.join(report_df, column, "left").fillna(0, list(count_cols))


def join_scores(
    df: DataFrame, scores_df: DataFrame, key: str, score_col: str
) -> DataFrame:
    """Left-join ``score_col`` from ``scores_df``, replacing it in place if it exists. Unmatched rows get null."""
    output_cols = df.columns if score_col in df.columns else [*df.columns, score_col]
    return (
        df.drop(score_col)
        .join(
            scores_df.select(quote_identifier(key), quote_identifier(score_col)),
            key,
            "left",
        )
        .selectExpr(*quote_identifiers(output_cols))
    )
