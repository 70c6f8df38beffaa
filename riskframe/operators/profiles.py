"""Per-key profiles: the mean, count, exact median and maximum of every column in a history table.

An exact median needs all of a group's values. Regular groups are collected and sorted in one
shuffle. Hot groups are never sent to a single task: their values are counted before the shuffle, and
the medians are derived from running totals of those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers, quote_identifier
from riskframe.functions.values import all_not_null, double_array, array_mean, to_double
from riskframe.operators.columns import feature_columns
from riskframe.operators.joins import fits_broadcast
from riskframe.operators.ordering import add_running_totals
from riskframe.operators.skew import HotKeys, find_hot_keys
from riskframe.operators.vocabulary import label_encode
from riskframe.session import run_concurrently

STATISTICS = ("mean", "count", "median", "max")
MERGEABLE_STATISTICS = ("mean", "count", "max")

Encoder = Callable[[DataFrame], DataFrame]

_PACKED_COLUMN = "_statistics"
_MERGEABLE_EXPRS = {"mean": "avg({})", "count": "count({})", "max": "max({})"}
_SORTED_ARRAY_EXPRS = {
    "mean": array_mean("sorted"),
    "count": "size(sorted)",
    "median": "(get(sorted, shiftright(size(sorted) - 1, 1)) + get(sorted, shiftright(size(sorted), 1))) / 2",
    "max": "get(sorted, size(sorted) - 1)",
}
_IS_MEDIAN_ROW = "2 * _n_through >= _n_total AND 2 * (_n_through - _n) <= _n_total"
_CHECKED_CELL = (
    "IF(_cell <> _max, raise_error('A median lies outside its bracket'), _cell)"
)
_VALUE_COUNT_EXPRS = {
    "mean": "try_divide(sum(_sum), sum(_n))",
    "count": "sum(_n)",
    "median": f"avg(IF({_IS_MEDIAN_ROW}, {_CHECKED_CELL}, NULL))",
    "max": "max(_max)",
}
# The sketch's rank error is at most 0.1%, so these percentiles always bound the middle values.
_MEDIAN_BOUNDS_EXPR = "percentile_approx({}, array(0.497D, 0.503D), 1000)"


def statistic_name(column: str, statistic: str) -> str:
    """Return the profile column name for a source column and statistic."""
    return f"{column}_{statistic}"


def max_count_sql(columns: Sequence[str]) -> str:
    """Return SQL for the largest per-column count in a packed profile of ``columns`` with all ``STATISTICS``."""
    count_indices = [
        index
        for index, (_, statistic) in enumerate(product(columns, STATISTICS))
        if statistic == "count"
    ]
    return f"array_max({double_array(f'{_PACKED_COLUMN}[{index}]' for index in count_indices)})"


@dataclass(frozen=True)
class Profile:
    """One row per key, with the (column, statistic) pairs of ``contents`` packed into one array.

    Packing keeps the schema narrow and the generated code identical for every table, so query
    planning and compilation do not slow down as history tables get wider.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    contents: tuple[tuple[str, str], ...]
    is_averaged: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        statistics: Sequence[str] = STATISTICS,
        encode: Encoder | None = None,
        hot: HotKeys | None = None,
    ) -> Profile:
        """Compute statistics for every non-key column; see ``profile``. Passing the ``hot`` keys avoids a scan."""
        if unknown := set(statistics).difference(STATISTICS):
            raise ValueError(f"Unknown statistics: {', '.join(sorted(unknown))}")
        columns = feature_columns(df, exclude=keys)
        group_cols = quote_identifiers(keys)
        value_cols = quote_identifiers(columns)
        has_key = all_not_null(group_cols)

        def prepare_values() -> DataFrame:
            encoded_df = encode(df) if encode else label_encode(df, keys)
            return encoded_df.where(has_key).selectExpr(
                *group_cols, *(f"{to_double(name)} AS {name}" for name in value_cols)
            )

        def get_hot_keys() -> HotKeys:
            return find_hot_keys(df.where(has_key), group_cols) if hot is None else hot

        if "median" in statistics and columns:
            values_df, hot_keys = run_concurrently(
                df.sparkSession, prepare_values, get_hot_keys
            )
            packed_df = _aggregate_with_medians(
                values_df, keys, value_cols, statistics, hot_keys
            )
        else:
            stats_expr = double_array(
                _MERGEABLE_EXPRS[statistic].format(name)
                for name in value_cols
                for statistic in statistics
            )
            packed_df = (
                prepare_values()
                .groupBy(*group_cols)
                .agg(F.expr(f"{stats_expr} AS {_PACKED_COLUMN}"))
            )
        return cls(packed_df, tuple(keys), tuple(product(columns, statistics)))

    def averaged(self, key: str) -> Profile:
        """Group by ``key`` and take the unweighted mean of each statistic, ignoring nulls."""
        means_expr = double_array(
            f"avg({_PACKED_COLUMN}[{index}])" for index in range(len(self.contents))
        )
        averaged_df = self.rows.groupBy(quote_identifier(key)).agg(
            F.expr(f"{means_expr} AS {_PACKED_COLUMN}")
        )
        return replace(self, rows=averaged_df, keys=(key,), is_averaged=True)

    def as_array(
        self, contents: Sequence[tuple[str, str]], output_col: str
    ) -> DataFrame:
        """Return the keys and an array column of the requested (column, statistic) pairs, in order."""
        selected_expr = double_array(
            f"{_PACKED_COLUMN}[{self.contents.index(pair)}]" for pair in contents
        )
        array_expr = (
            _PACKED_COLUMN if tuple(contents) == self.contents else selected_expr
        )
        return self.rows.selectExpr(
            *quote_identifiers(self.keys),
            f"{array_expr} AS {quote_identifier(output_col)}",
        )

    def as_columns(self) -> DataFrame:
        """Return the keys and one ``<column>_<statistic>`` column per pair. Counts are integers unless averaged."""
        select_exprs = []
        for index, (column, statistic) in enumerate(self.contents):
            dtype = (
                "BIGINT" if statistic == "count" and not self.is_averaged else "DOUBLE"
            )
            select_exprs.append(
                f"CAST({_PACKED_COLUMN}[{index}] AS {dtype}) AS {quote_identifier(statistic_name(column, statistic))}"
            )
        return self.rows.selectExpr(*quote_identifiers(self.keys), *select_exprs)


def profile(
    df: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str] = STATISTICS,
    encode: Encoder | None = None,
) -> DataFrame:
    """Return one row per key, with ``<column>_<statistic>`` for every non-key column.

    String columns are encoded first, with ``encode`` or by label encoding over the whole table. Rows with a null key
    are then dropped. Nulls and NaNs are ignored; if no values remain, the count is 0 and other statistics are null.
    """
    return Profile.of(df, keys, statistics, encode).as_columns()


def merge_profiles(
    profiles: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge the unioned ``MERGEABLE_STATISTICS`` of multiple batches into one profile per key."""
    agg_exprs = []
    for column in columns:
        mean_col, count_col, max_col = (
            quote_identifier(statistic_name(column, statistic))
            for statistic in MERGEABLE_STATISTICS
        )
        agg_exprs += [
            f"try_divide(sum({mean_col} * {count_col}), sum({count_col})) AS {mean_col}",
            f"sum({count_col}) AS {count_col}",
            f"max({max_col}) AS {max_col}",
        ]
    return profiles.groupBy(*quote_identifiers(keys)).agg(*map(F.expr, agg_exprs))


def build_nested_profile(
    df: DataFrame,
    inner_key: str,
    key: str,
    statistics: Sequence[str] = STATISTICS,
    encode: Encoder | None = None,
) -> DataFrame:
    """Profile each (inner key, key) pair, then average per key so that every loan has equal weight."""
    return (
        Profile.of(df, [inner_key, key], statistics, encode).averaged(key).as_columns()
    )


def approximate_medians(
    df: DataFrame, key: str, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count and a median within ``rank_error`` in rank, per non-null key and column.

    The sketches have bounded size and are merged before the shuffle, so hot keys need no special handling.
    """
    agg_exprs = []
    for name in quote_identifiers(columns):
        median_expr = (
            f"percentile_approx({to_double(name)}, 0.5D, {round(1 / rank_error)})"
        )
        agg_exprs.append(
            F.expr(
                f"struct(count({to_double(name)}) AS n_values, {median_expr} AS approx_median) AS {name}"
            )
        )
    wide_df = (
        df.where(f"{quote_identifier(key)} IS NOT NULL")
        .groupBy(quote_identifier(key))
        .agg(*agg_exprs)
    )
    long_df = wide_df.unpivot(
        [quote_identifier(key)], quote_identifiers(columns), "column_name", "estimate"
    )
    return long_df.select(quote_identifier(key), "column_name", "estimate.*")


def _aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    statistics: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Aggregate each group by sorting or by value counts, depending on its size."""
    group_cols = quote_identifiers(keys)
    if not hot:
        return _aggregate_by_sorting(df, group_cols, value_cols, statistics)
    if not hot.complete:
        return _aggregate_by_value_counts(
            df, keys, value_cols, statistics, few_groups=False
        )
    is_hot = F.expr(hot.condition(group_cols))
    regular_stats_df = _aggregate_by_sorting(
        df.where(~is_hot), group_cols, value_cols, statistics
    )
    few_groups = fits_broadcast(len(hot.fingerprints) * len(value_cols))
    return regular_stats_df.union(
        _aggregate_by_value_counts(
            df.where(is_hot), keys, value_cols, statistics, few_groups
        )
    )


def _aggregate_by_sorting(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    """Profile groups that are known to be small by collecting and sorting each column's values.

    Collecting lists before the shuffle would not reduce its size, so the raw rows are shuffled first.
    Spark then aggregates with a slow sort, which a radix pre-sort on the first key makes cheap. Summing
    in sorted order makes the mean independent of the input row order.
    """
    sorted_arrays = ", ".join(
        f"sort_array(collect_list({name}))" for name in value_cols
    )
    stats_expr = double_array(
        _SORTED_ARRAY_EXPRS[statistic] for statistic in statistics
    )
    packed_expr = f"flatten(transform(array({sorted_arrays}), sorted -> {stats_expr})) AS {_PACKED_COLUMN}"
    return (
        df.repartition(*group_cols)
        .sortWithinPartitions(group_cols[0])
        .groupBy(*group_cols)
        .agg(F.expr(packed_expr))
    )


def _aggregate_by_value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    statistics: Sequence[str],
    few_groups: bool,
) -> DataFrame:
    """Profile groups of any size from their value counts.

    If there are few enough groups to broadcast, a quantile sketch first bounds each median. The 99% of
    values outside the bounds only need to be counted, so they collapse into two buckets before the shuffle.
    """
    group_cols = quote_identifiers(keys)
    bucket_expr = "_value"
    if few_groups:
        bounds_expr = f"array({', '.join(map(_MEDIAN_BOUNDS_EXPR.format, value_cols))}) AS _brackets"
        df = df.join(
            F.broadcast(df.groupBy(*group_cols).agg(F.expr(bounds_expr))),
            list(keys),
            "left",
        )
        bucket_expr = (
            "CASE WHEN _value < _brackets[_column][0] THEN DOUBLE('-inf') "
            "WHEN _value > _brackets[_column][1] THEN DOUBLE('inf') ELSE _value END"
        )
    counts_df = (
        df.selectExpr(
            "*", f"posexplode(array({', '.join(value_cols)})) AS (_column, _value)"
        )
        .groupBy(*group_cols, "_column", F.expr(f"{bucket_expr} AS _cell"))
        .agg(
            F.expr("count(_value) AS _n"),
            F.expr("sum(_value) AS _sum"),
            F.expr("max(_value) AS _max"),
        )
    )
    stats_expr = double_array(_VALUE_COUNT_EXPRS[statistic] for statistic in statistics)
    return (
        add_running_totals(counts_df, [*keys, "_column"], ["_cell"], ["_n"])
        .groupBy(*group_cols, "_column")
        .agg(F.expr(f"{stats_expr} AS _results"))
        .repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr(
                f"flatten(sort_array(collect_list(struct(_column, _results)))._results) AS {_PACKED_COLUMN}"
            )
        )
    )
