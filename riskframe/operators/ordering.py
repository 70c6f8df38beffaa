"""Ranks and running totals over groups that are too large for one task.

A regular window function sends a whole group to one task. These operators range-partition the rows
instead, sum each range independently, and offset the results by the totals of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers
from riskframe.session import materialize

RANGE_ID_COLUMN = "_range"


def add_range_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``_range``. Equal sort keys share a range.

    Range boundaries are sampled, so the result must be materialized if it is used more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_through`` and ``<measure>_total`` for each integer measure.

    These hold the running total including the current row and the group total, respectively.
    ``order_by`` must have no ties within a group.
    """
    group_cols = quote_identifiers(group_by)
    ranged_df = materialize(add_range_id(df, [*group_cols, *order_by]))
    n_ranges = ranged_df.rdd.getNumPartitions()
    # Only groups that cross a range boundary need an offset, so there are at most two offsets per range.
    offsets_df = F.broadcast(
        _compute_range_offsets(ranged_df, group_cols, measures).where(
            F.lit(n_ranges > 1)
        )
    )
    joined_df = ranged_df.repartitionById(max(n_ranges, 1), RANGE_ID_COLUMN).join(
        offsets_df, _group_range_key(group_cols) == F.col("_piece"), "left"
    )

    window = Window.partitionBy(RANGE_ID_COLUMN, *group_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return joined_df.select(
        *quote_identifiers(df.columns),
        *(
            (F.sum(name).over(running_window) + F.zeroifnull(f"_{name}_before")).alias(
                f"{name}_through"
            )
            for name in measures
        ),
        *(
            F.coalesce(f"_{name}_total", F.sum(name).over(full_window)).alias(
                f"{name}_total"
            )
            for name in measures
        ),
    )


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` (the 1-based row number within each group) and ``group_size``."""
    numbered_df = add_running_totals(
        df.withColumn("_rows", F.lit(1)), group_by, order_by, ["_rows"]
    ).drop("_rows")
    return numbered_df.withColumnsRenamed(
        {"_rows_through": "position", "_rows_total": "group_size"}
    )


def _group_range_key(group_cols: Sequence[str]) -> Column:
    """Build a join key from the range ID and group columns. Using a struct makes the comparison null-safe."""
    return F.struct(RANGE_ID_COLUMN, *group_cols)


def _compute_range_offsets(
    ranged_df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For groups that span multiple ranges, compute the totals preceding each range and the group totals."""
    window = Window.partitionBy(*group_cols).orderBy(RANGE_ID_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = ranged_df.groupBy(RANGE_ID_COLUMN, *group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return subtotals_df.select(
        _group_range_key(group_cols).alias("_piece"),
        F.count("*").over(full_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"_{name}_total") for name in measures),
    ).where("_pieces > 1")
