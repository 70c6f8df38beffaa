"""Exact quantiles for every feature of a vector, using histogram refinement instead of a global sort.

Each pass splits the value ranges that still contain a target rank into buckets and counts the values per
bucket. Buckets containing a target rank become the next pass's ranges. Counts are pre-aggregated within tasks,
so shuffle size scales with the bucket count rather than the row count, and each feature's buckets are packed
into one binary value. Once few values remain, each distinct value gets its own bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.vectors import FEATURES, to_feature_matrix

# Per feature and pass: the number of buckets, and the maximum number of values one task sorts directly.
N_BUCKETS = 2**13
SORTED_VALUES = 2**18
# Maximum number of tasks whose counts for a feature are merged in one step.
FAN_IN = 256

_SIGN_BIT = np.uint64(2**63)
_BUCKET_DTYPE = np.dtype(
    [("name", "<u8"), ("n", "<i8"), ("lowest", "<f8"), ("highest", "<f8")]
)
_PACKED_SCHEMA = "place int, cells binary"
_RANK_BUCKET_SCHEMA = "place int, rank long, n long, lowest double, highest double"


def exact_quantiles(
    vectors: DataFrame, n_features: int, n_quantiles: int
) -> list[np.ndarray]:
    """Return each feature's distinct values at ranks ``ceil(k * m / n_quantiles)``, where ``m`` is its value count.

    ``k`` runs from 1 to ``n_quantiles``. Nulls and NaNs are ignored, and negative zero is treated as zero. The
    input is scanned several times and must not change between scans, so materialize computed vectors first.
    Each scan collects at most ``n_quantiles`` rows per feature.
    """
    task_ids_df = vectors.select(F.spark_partition_id().alias("task"))
    n_rows, n_tasks = task_ids_df.selectExpr(
        "count(*)", "coalesce(max(task), 0) + 1"
    ).first()
    initial_search = _QuantileSearch.of(
        np.array([-np.inf]), np.array([np.inf]), n_rows, None
    )
    searches = dict.fromkeys(range(n_features), initial_search)
    quantiles = [np.empty(0)] * n_features
    while searches:
        packed_df = vectors.select(FEATURES).mapInArrow(
            partial(_compute_bucket_counts, searches), _PACKED_SCHEMA
        )
        n_partials = n_tasks
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            merge_groups = packed_df.withColumn(
                "team", F.spark_partition_id() % n_partials
            ).groupBy("place", "team")
            packed_df = merge_groups.applyInArrow(_merge_bucket_counts, _PACKED_SCHEMA)
        rank_buckets = (
            _locate_ranks(packed_df, searches, n_quantiles).toArrow().to_pandas()
        )
        searches = {}
        for feature_index, feature_buckets in rank_buckets.groupby("place"):
            rank, n, lowest, highest = (
                feature_buckets[name].to_numpy()
                for name in ("rank", "n", "lowest", "highest")
            )
            is_pending = (lowest < highest) & (1 < rank) & (rank < n)
            quantiles[feature_index] = np.union1d(
                quantiles[feature_index],
                np.where(rank == 1, lowest, highest)[~is_pending],
            )
            if is_pending.any():
                searches[feature_index] = _QuantileSearch.within(
                    rank[is_pending],
                    n[is_pending],
                    lowest[is_pending],
                    highest[is_pending],
                )
    return quantiles


@dataclass(frozen=True, eq=False)
class _QuantileSearch:
    """Disjoint, ascending ranges of sort keys, each split into buckets of ``2 ** shifts`` keys.

    ``ranks`` holds the 1-based target ranks among all values in the ranges. It is ``None`` until the
    first pass has counted the values.
    """

    lows: np.ndarray
    highs: np.ndarray
    shifts: np.ndarray
    ranks: np.ndarray | None
    is_coarse: bool

    @classmethod
    def of(
        cls,
        lowest: np.ndarray,
        highest: np.ndarray,
        n_values: int,
        ranks: np.ndarray | None,
    ) -> _QuantileSearch:
        """Create a search over value ranges that contain at most ``n_values`` values in total."""
        lows = _keys(lowest)
        highs = _keys(highest)
        is_coarse = n_values > SORTED_VALUES
        bucket_bits = (
            max((N_BUCKETS // len(lows)).bit_length() - 1, 1) if is_coarse else 64
        )
        shifts = [
            max(width.bit_length() - bucket_bits, 0)
            for width in (highs - lows).tolist()
        ]
        return cls(lows, highs, np.array(shifts, np.uint64), ranks, is_coarse)

    @classmethod
    def within(
        cls, rank: np.ndarray, n: np.ndarray, lowest: np.ndarray, highest: np.ndarray
    ) -> _QuantileSearch:
        """Create a search for a rank within each given bucket. A bucket may be repeated for multiple ranks."""
        _, unique_indices, bucket_indices = np.unique(
            lowest, return_index=True, return_inverse=True
        )
        offsets = np.cumsum(n[unique_indices]) - n[unique_indices]
        return cls.of(
            lowest[unique_indices],
            highest[unique_indices],
            n[unique_indices].sum(),
            offsets[bucket_indices] + rank,
        )

    def cells(self, values: np.ndarray) -> bytes:
        """Bucket the values and return the packed ID, count, minimum and maximum of each non-empty bucket."""
        values = np.sort(values[~np.isnan(values)] + 0.0)
        keys = _keys(values)
        range_indices = np.searchsorted(self.lows, keys, side="right") - 1
        in_range = (range_indices >= 0) & (keys <= self.highs[range_indices])
        values = values[in_range]
        lows = self.lows[range_indices[in_range]]
        shifts = self.shifts[range_indices[in_range]]
        bucket_ids = lows + ((keys[in_range] - lows) >> shifts << shifts)
        starts = _find_group_starts(bucket_ids)
        counts = np.diff(starts, append=len(values))
        return _pack_buckets(
            bucket_ids[starts], counts, values[starts], values[starts + counts - 1]
        )


def _find_group_starts(sorted_ids: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_ids), bool)
    is_first[1:] = sorted_ids[1:] != sorted_ids[:-1]
    return np.flatnonzero(is_first)


def _pack_buckets(*fields: np.ndarray) -> bytes:
    buckets = np.empty(len(fields[0]), _BUCKET_DTYPE)
    for name, values in zip(_BUCKET_DTYPE.names, fields, strict=True):
        buckets[name] = values
    return buckets.tobytes()


def _added(packed_buckets: Iterable[bytes]) -> bytes:
    """Merge buckets that share an ID and return them packed in ascending order."""
    buckets = np.frombuffer(b"".join(packed_buckets), _BUCKET_DTYPE)
    buckets = buckets.take(np.argsort(buckets["name"], kind="stable"))
    starts = _find_group_starts(buckets["name"])
    reducers = {"n": np.add, "lowest": np.minimum, "highest": np.maximum}
    return _pack_buckets(
        buckets["name"][starts],
        *(
            reducer.reduceat(buckets[name], starts)
            for name, reducer in reducers.items()
        ),
    )


def _keys(values: np.ndarray) -> np.ndarray:
    """Convert doubles to order-preserving unsigned integer sort keys."""
    bits = values.view(np.uint64)
    return np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def _to_record_batch(packed_buckets: Mapping[int, bytes]) -> pa.RecordBatch:
    non_empty = {
        feature_index: buckets
        for feature_index, buckets in packed_buckets.items()
        if buckets
    }
    columns = [
        pa.array(list(non_empty), pa.int32()),
        pa.array(list(non_empty.values()), pa.binary()),
    ]
    return pa.record_batch(columns, ["place", "cells"])


def _compute_bucket_counts(
    searches: Mapping[int, _QuantileSearch], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bucket counts. Coarse buckets are few, so they are merged per task; single values are emitted per batch."""
    totals = {
        feature_index: b""
        for feature_index, search in searches.items()
        if search.is_coarse
    }
    for batch in batches:
        feature_matrix = to_feature_matrix(batch)
        packed_buckets = {
            feature_index: search.cells(feature_matrix[feature_index])
            for feature_index, search in searches.items()
        }
        for feature_index, total in totals.items():
            totals[feature_index] = _added([total, packed_buckets.pop(feature_index)])
        yield _to_record_batch(packed_buckets)
    yield _to_record_batch(totals)


def _merge_bucket_counts(team: pa.Table) -> pa.Table:
    return pa.table(
        _to_record_batch({team["place"][0].as_py(): _added(team["cells"].to_pylist())})
    )


def _locate_ranks(
    packed_df: DataFrame, searches: Mapping[int, _QuantileSearch], n_quantiles: int
) -> DataFrame:
    """Return the bucket containing each target rank, along with the ``rank`` within that bucket."""
    target_ranks = {
        feature_index: search.ranks for feature_index, search in searches.items()
    }

    def locate_feature_ranks(feature_table: pa.Table) -> pa.Table:
        feature_index = feature_table["place"][0].as_py()
        buckets = np.frombuffer(
            _added(feature_table["cells"].to_pylist()), _BUCKET_DTYPE
        )
        counts = buckets["n"]
        ranks = target_ranks[feature_index]
        cumulative_counts = np.cumsum(counts)
        if ranks is None:
            ranks = np.unique(
                -(-np.arange(1, n_quantiles + 1) * cumulative_counts[-1] // n_quantiles)
            )
        bucket_indices = np.searchsorted(cumulative_counts, ranks)
        rank_columns = {
            "place": np.full(len(ranks), feature_index, np.int32),
            "rank": ranks - (cumulative_counts - counts)[bucket_indices],
        }
        return pa.table(
            rank_columns
            | {
                name: buckets[name][bucket_indices]
                for name in ("n", "lowest", "highest")
            }
        )

    return packed_df.groupBy("place").applyInArrow(
        locate_feature_ranks, _RANK_BUCKET_SCHEMA
    )
