"""Data skew detection: finds hot keys that have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 100_000
MAX_LISTED_KEYS = 20_000
# Expected number of sampled rows for a key at the hot-key threshold.
_MIN_SAMPLE_HITS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys in a table, stored as 64-bit fingerprints.

    A key whose fingerprint collides with a hot key's is also treated as hot, which does not affect results.
    ``complete`` is false if there were too many hot keys to list.
    """

    fingerprints: tuple[int, ...] = ()
    complete: bool = True

    def __bool__(self) -> bool:
        return bool(self.fingerprints)

    def condition(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that checks whether the key expressions match a listed hot key."""
        return f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in self.fingerprints)})"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the values of the SQL expressions ``keys`` that occur more than about ``HOT_KEY_ROWS`` times.

    The result only affects the query plan, so counts are estimated from a sample to within a few percent.
    This avoids shuffling every distinct key. Streams are measured per micro-batch.
    """
    fraction = min(_MIN_SAMPLE_HITS / HOT_KEY_ROWS, 1.0)
    sample_df = df.selectExpr(f"{_key_hash_sql(keys)} AS fingerprint").sample(
        fraction, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("fingerprint")
        .count()
        .where(F.col("count") > HOT_KEY_ROWS * fraction)
    )
    top_keys = hot_keys_df.orderBy(F.desc("count")).limit(MAX_LISTED_KEYS).collect()
    return HotKeys(
        tuple(row.fingerprint for row in top_keys),
        complete=len(top_keys) < MAX_LISTED_KEYS,
    )


def find_hot_keys_by_size(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> HotKeys:
    """Find hot keys in pre-aggregated input that has one row per key and its row count in ``count_col``."""
    hot_keys_df = (
        counts_df.where(F.col(count_col) > HOT_KEY_ROWS)
        .orderBy(F.desc(count_col))
        .limit(MAX_LISTED_KEYS)
    )
    fingerprints = tuple(
        value for (value,) in hot_keys_df.selectExpr(_key_hash_sql(keys)).collect()
    )
    return HotKeys(fingerprints, complete=len(fingerprints) < MAX_LISTED_KEYS)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
