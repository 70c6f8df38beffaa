"""Repeatable shuffles: cross-validation folds and label permutations.

Rows are shuffled by a seeded hash of their key, so no result depends on row order or partitioning.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier, text_literal
from riskframe.session import create_literal_df

FOLD = "fold"
N_FOLDS = 5
SEED = 123456

# Hashes are counted by this many more hex digits at each step of a search: 4,096 counts per prefix.
_DIGITS_PER_STEP = 3
_HASH_DIGITS = 32


def shuffle_hash(key: str, seed: int | str) -> str:
    """SQL for a row's place in the shuffle: the MD5 hex of ``<seed>:<key>``."""
    return f"md5(concat({text_literal(f'{seed}:')}, CAST({quote_identifier(key)} AS STRING)))"


def assign_folds(
    rows: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold``: shuffled, unstratified folds from 1, the first ``n mod n_folds`` one row larger.

    Keys must be unique. Only the hashes at which folds end are looked up, after which a row's fold
    is a comparison: the table itself is neither sorted nor shuffled.
    """
    return rows.withColumn(FOLD, F.expr(fold_rule(rows, key, n_folds, seed)))


def fold_rule(
    rows: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> str:
    """SQL that gives each key of ``rows`` its fold, for use on any table that has those keys."""
    shuffle = _ShuffleRankIndex(rows, key, seed)
    size, extra = divmod(shuffle.n_rows, n_folds)
    ends = (
        [fold * size + min(fold, extra) for fold in range(1, n_folds)]
        if shuffle.n_rows
        else []
    )
    passed = [
        f"CAST({shuffle.hash} > '{last}' AS INT)" for last in shuffle.hashes_at(ends)
    ]
    return " + ".join(["1", *passed])


def assign_stable_folds(
    rows: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` that depends on the key alone. Sizes are only nearly equal, but no row ever moves."""
    number = (
        f"CAST(conv(substring({shuffle_hash(key, seed)}, 1, 15), 16, 10) AS BIGINT)"
    )
    return rows.withColumn(FOLD, F.expr(f"CAST({number} % {n_folds} + 1 AS INT)"))


def split_train_valid(rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """The training rows and the held-out rows of one fold."""
    return rows.where(f"{FOLD} <> {fold}"), rows.where(f"{FOLD} = {fold}")


def describe_folds(
    rows: DataFrame, key: str, label: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """The size, label balance and key range of each fold's ``train`` and ``valid`` set."""
    folds = range(1, n_folds + 1)
    roles = [
        (fold, "valid" if part == fold else "train", part)
        for fold in folds
        for part in folds
    ]
    parts = rows.groupBy(F.expr(f"{FOLD} AS part")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({quote_identifier(label)} = 1) AS n_positive"),
        F.expr(f"min({quote_identifier(key)}) AS min_key"),
        F.expr(f"max({quote_identifier(key)}) AS max_key"),
    )
    sets = create_literal_df(
        rows.sparkSession, roles, f"{FOLD} int, role string, part int"
    ).join(parts, "part", "left")
    return sets.groupBy(FOLD, "role").agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.expr("coalesce(sum(n_positive), 0) AS n_positive"),
        F.expr("sum(n_positive) / sum(n_rows) AS default_rate"),
        F.expr("min(min_key) AS min_key"),
        F.expr("max(max_key) AS max_key"),
    )


def permute_labels(
    rows: DataFrame, key: str, label: str, name: str, seed: int = SEED
) -> DataFrame:
    """Add ``name``: the 0/1 labels dealt out again at random, independently of the folds.

    The ones go to the first rows of a shuffle of its own, which is a uniform permutation.
    """
    n_positive = rows.where(f"{quote_identifier(label)} = 1").count()
    shuffle = _ShuffleRankIndex(rows, key, f"labels-{seed}")
    (last,) = shuffle.hashes_at([n_positive]) if n_positive else [""]
    return rows.withColumn(name, F.expr(f"CAST({shuffle.hash} <= '{last}' AS BIGINT)"))


class _ShuffleRankIndex:
    """Finds the hashes at given positions of a shuffle by counting ever longer hash prefixes."""

    def __init__(self, rows: DataFrame, key: str, seed: int | str):
        self.hash = shuffle_hash(key, seed)
        self._hashes = rows.where(f"{quote_identifier(key)} IS NOT NULL").selectExpr(
            f"{self.hash} AS hash"
        )
        self._top_buckets = self._buckets([""], 0)
        self.n_rows = sum(bucket.n_rows for bucket in self._top_buckets)

    def hashes_at(self, positions: Sequence[int]) -> list[str]:
        """The hash of the row at each position, counted from 1."""
        found = {}
        # Per position still sought: the prefix its hash has, and its position among that prefix's rows.
        sought = {position: ("", position) for position in positions}
        buckets = self._top_buckets
        for digits in range(
            _DIGITS_PER_STEP, _HASH_DIGITS + _DIGITS_PER_STEP, _DIGITS_PER_STEP
        ):
            for position, (prefix, rank) in list(sought.items()):
                inside = [
                    bucket for bucket in buckets if bucket.lowest.startswith(prefix)
                ]
                ends = list(accumulate(bucket.n_rows for bucket in inside))
                index = bisect_left(ends, rank)
                bucket = inside[index]
                rank -= ends[index] - bucket.n_rows
                sought[position] = (bucket.lowest[:digits], rank)
                if rank in (1, bucket.n_rows) or bucket.lowest == bucket.highest:
                    found[position] = bucket.lowest if rank == 1 else bucket.highest
                    del sought[position]
            if not sought:
                break
            buckets = self._buckets([prefix for prefix, _ in sought.values()], digits)
        return [found[position] for position in positions]

    def _buckets(self, prefixes: Sequence[str], digits: int) -> list:
        wanted = self._hashes.where(
            f"left(hash, {digits}) IN ({', '.join(map(text_literal, prefixes))})"
        )
        buckets = wanted.groupBy(
            F.expr(f"left(hash, {digits + _DIGITS_PER_STEP})")
        ).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(hash) AS lowest"),
            F.expr("max(hash) AS highest"),
        )
        return sorted(buckets.collect())
