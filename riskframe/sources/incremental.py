"""Incremental Parquet tables whose append and upsert costs scale with batch size rather than table size.

Each batch (delivery) is a version of the table's folder. When there are too many versions, the newest
are compacted into one that supersedes them. An older version is included only if it is no larger than
the others combined, so each row is rewritten a logarithmic number of times.

Large versions are bucketed and sorted by key. A lookup reads only the buckets containing its keys,
and small key sets are also pushed down to the scan as a filter.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.sql_text import quote_identifiers, quote_identifier
from riskframe.operators.joins import semi_join, make_semi_join_filter
from riskframe.session import materialize
from riskframe.sources import folders

BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 2**16
MAX_VERSIONS = 16
MAX_PUSHDOWN_KEYS = 1_000

_VERSION, _BUCKET = "_version", "_bucket"
_COMPACTED_TAG_PATTERN = re.compile(r"since-(\d+)-buckets-(\d+)")


class _ActiveVersion(NamedTuple):
    """An active version covering all versions from ``since`` to its own. ``n_buckets`` is 0 if it is unbucketed."""

    path: str
    since: int
    n_buckets: int


class KeySet:
    """Rows that are unique on ``join_keys``, materialized and sized once for reuse across lookups."""

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        self.rows = materialize(rows)
        self.keep = make_semi_join_filter(self.rows, join_keys)


class AppendTable:
    """An append-only table whose writes are idempotent per batch ID.

    Rows can be looked up by the ``keys`` columns, the last of which is the bucket key. Bucketing does not help
    lookups as large as a bulk load, which touch every bucket. Up to ``bulk_deliveries`` consecutive large batches
    are therefore left unbucketed, then bucketed together when a small batch arrives or the limit is exceeded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        max_versions: int = MAX_VERSIONS,
        bulk_deliveries: int = 0,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.max_versions = max_versions
        self.bulk_deliveries = bulk_deliveries

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return folders.get_latest_version(self.spark, self.folder) is not None

    def holds(self, batch_id: str) -> bool:
        """Return whether the given batch has been committed."""
        return (
            folders.get_latest_version(self.spark, self.folder, _delivery_tag(batch_id))
            is not None
        )

    def add(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Write a batch unless it is already committed, and return its rows as read from storage."""
        version = folders.get_latest_version(
            self.spark, self.folder, _delivery_tag(batch_id)
        )
        if version is None:
            with folders.publish_version(
                self.spark, self.folder, _delivery_tag(batch_id)
            ) as version:
                rows.withColumn(_VERSION, F.lit(version.number)).write.parquet(
                    version.path
                )
        self._compact()
        return self.spark.read.schema(rows.schema).parquet(version.path)

    def read(self, matching: DataFrame | KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching`` on the key columns it contains."""
        versions = self._live()
        if not versions:
            raise InputError(f"Nothing is stored in {self.folder}")
        stored_df = (
            self._scan([version.path for version in versions])
            if matching is None
            else self._look_up(versions, matching)
        )
        return self._current(stored_df).drop(_VERSION)

    def candidates(self, matching: DataFrame) -> DataFrame:
        """Return the rows a lookup scans, before any shuffle. May include superseded rows and non-matching keys."""
        return self._scan_for(self._live(), matching).drop(_VERSION)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that have not been superseded."""
        return stored_df

    def _live(self) -> list[_ActiveVersion]:
        """List active versions, newest first. Versions superseded by compaction are skipped without a marker check."""
        active_versions, since = [], math.inf
        for version in reversed(folders.list_all_versions(self.spark, self.folder)):
            if version.number < since and folders.is_complete(self.spark, version):
                tag_match = _COMPACTED_TAG_PATTERN.fullmatch(version.tag)
                since, n_buckets = (
                    map(int, tag_match.groups()) if tag_match else (version.number, 0)
                )
                active_versions.append(_ActiveVersion(version.path, since, n_buckets))
        return active_versions

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*paths, recursiveFileLookup=True)

    def _bucket(self, n_buckets: int) -> Column:
        """Build the bucket ID column. Bucket counts are powers of two, so IDs map to any smaller count by modulo."""
        bucket_key = (
            F.col(quote_identifier(self.keys[-1])).cast("string")
            if n_buckets > 1
            else F.lit("")
        )
        return F.pmod(F.xxhash64(bucket_key), F.lit(n_buckets)).alias(_BUCKET)

    def _look_up(
        self, versions: Sequence[_ActiveVersion], matching: DataFrame | KeySet
    ) -> DataFrame:
        if isinstance(matching, KeySet):
            return matching.keep(self._scan_for(versions, matching.rows))
        join_keys = [key for key in self.keys if key in matching.columns]
        return semi_join(self._scan_for(versions, matching), matching, join_keys)

    def _scan_for(
        self, versions: Sequence[_ActiveVersion], matching: DataFrame
    ) -> DataFrame:
        """Scan the stored rows, applying bucket pruning and predicate pushdown where possible."""
        n_buckets = max(version.n_buckets for version in versions)
        if n_buckets <= 1 or self.keys[-1] not in matching.columns:
            return self._scan([version.path for version in versions])

        bucket_ids = [
            bucket
            for (bucket,) in matching.select(self._bucket(n_buckets))
            .distinct()
            .collect()
        ]
        paths = [version.path for version in versions if not version.n_buckets]
        for version in (version for version in versions if version.n_buckets):
            bucket_dirs = {
                f"{_BUCKET}={bucket % version.n_buckets}" for bucket in bucket_ids
            }
            paths += [
                f"{version.path}/{name}"
                for name in folders.list_entries(self.spark, version.path)
                if name in bucket_dirs
            ]
        stored_df = self._scan(paths or [version.path for version in versions])
        bucket_key = F.col(quote_identifier(self.keys[-1]))
        key_values = [
            value
            for (value,) in matching.select(bucket_key)
            .distinct()
            .take(MAX_PUSHDOWN_KEYS + 1)
        ]
        return (
            stored_df.where(bucket_key.isin(key_values))
            if len(key_values) <= MAX_PUSHDOWN_KEYS
            else stored_df
        )

    def _compact(self) -> None:
        """Compact the newest versions if there are too many, or if large batches need bucketing."""
        versions = self._live()
        n_to_compact = max(len(versions) - self.max_versions, 0) + 1
        large_batch_positions = [
            position
            for position, version in enumerate(versions[: self.bulk_deliveries + 1], 1)
            if not version.n_buckets
            and self._n_buckets(folders.get_size_bytes(self.spark, version.path)) > 1
        ]
        can_defer_bucketing = (
            1 in large_batch_positions
            and len(large_batch_positions) <= self.bulk_deliveries
        )
        if n_to_compact == 1 and (can_defer_bucketing or not large_batch_positions):
            return
        n_to_compact = max([n_to_compact, *large_batch_positions])
        n_bytes = sum(
            folders.get_size_bytes(self.spark, version.path)
            for version in versions[:n_to_compact]
        )
        while (
            n_to_compact < len(versions)
            and (
                size := folders.get_size_bytes(self.spark, versions[n_to_compact].path)
            )
            <= n_bytes
        ):
            n_to_compact, n_bytes = n_to_compact + 1, n_bytes + size

        df = self._current(
            self._scan([version.path for version in versions[:n_to_compact]])
        )
        n_buckets = 0 if df.isEmpty() else self._n_buckets(n_bytes)
        tag = f"since-{versions[n_to_compact - 1].since}-buckets-{n_buckets}"
        with folders.publish_version(self.spark, self.folder, tag) as compacted_version:
            if n_buckets:
                bucketed_df = df.select("*", self._bucket(n_buckets)).hint(
                    "rebalance", _BUCKET
                )
                df = bucketed_df.sortWithinPartitions(
                    _BUCKET, *quote_identifiers(self.keys[::-1])
                )
            df.write.parquet(
                compacted_version.path, partitionBy=_BUCKET if n_buckets else None
            )

    def _n_buckets(self, n_bytes: int) -> int:
        return (
            min(1 << (n_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
            if self.keys
            else 1
        )


class KeyedTable(AppendTable):
    """An upsert table with one row per key. Each batch has at most one row per key, which replaces the stored row."""

    def merge(
        self, rows: DataFrame, batch_id: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union a batch with the stored rows for its keys, apply ``merge_fn`` and upsert the result."""
        if self.holds(batch_id):
            return
        if self.exists():
            rows = materialize(rows)
            rows = rows.unionByName(self.read(matching=rows))
        self.add(merge_fn(rows), batch_id)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*quote_identifiers(self.keys)).orderBy(
            F.desc(_VERSION)
        )
        return (
            stored_df.withColumn("_age", F.row_number().over(newest_first))
            .where("_age = 1")
            .drop("_age")
        )


def _delivery_tag(batch_id: str) -> str:
    return f"delivery-{batch_id}"
