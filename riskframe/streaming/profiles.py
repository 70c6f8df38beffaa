"""Maintain history profiles from statement streams. Strings are encoded with a stored vocabulary that new rows never change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from riskframe.operators.profiles import MERGEABLE_STATISTICS, merge_profiles, profile
from riskframe.operators.vocabulary import Vocabulary
from riskframe.plans.refresh import NestedProfileTable
from riskframe.sources.incremental import KeyedTable
from riskframe.streaming.job import StreamJob


def maintain_profile(
    statements_df: DataFrame, table: str, key: str, vocabulary: Vocabulary, folder: str
) -> StreamJob:
    """Build a job that maintains each column's mean, count and maximum, with one state row per applicant.

    Each micro-batch is encoded separately, so its skewed categories are detected and distributed across tasks.
    """
    encode_fn = partial(vocabulary.encode, table=table, exclude=[key])
    profile_table = KeyedTable(statements_df.sparkSession, f"{folder}/result", [key])
    merge_fn = partial(
        merge_profiles, keys=[key], columns=statements_df.drop(key).columns
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        profile_table.merge(
            profile(batch_df, [key], MERGEABLE_STATISTICS, encode_fn),
            batch_id,
            merge_fn,
        )

    return StreamJob(statements_df, folder, process_batch, profile_table.read)


def maintain_nested_profile(
    statements_df: DataFrame,
    table: str,
    inner_key: str,
    key: str,
    vocabulary: Vocabulary,
    folder: str,
) -> StreamJob:
    """Build a job that maintains the two-level profile with exact medians.

    An exact median requires an unbounded number of values, so they are stored in a table rather than in per-key state.
    """
    profile_table = NestedProfileTable(
        statements_df.sparkSession, folder, table, inner_key, key, vocabulary
    )
    return StreamJob(statements_df, folder, profile_table.apply, profile_table.read)
