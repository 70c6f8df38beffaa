"""Partition documents into blocks and compute corpus-wide frequencies for each block's fingerprints.

Deduplication hashes far more fragments than it needs to compare, because most occur only once. Each
block pre-aggregates its fingerprints and shuffles one packed six-byte record per distinct fingerprint
to the bucket that sums its counts. The bucket returns one byte per record. No matter how many documents
share a fingerprint, its bucket receives at most one record for it per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import join_on_identity
from riskframe.operators.ordering import add_row_numbers
from riskframe.session import materialize

BLOCK_BYTES = 4 * 2**20
BUCKET_RECORDS = 2**20
# Estimated per-row overhead in a block, excluding the text.
_ROW_BYTES = 64
_COUNT_DTYPE = np.dtype([("residue", "<u4"), ("count", "<u2")])
_LEVELS_PER_DOUBLING = 4

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.arange(len(sorted_keys[0])) == 0
    for keys in sorted_keys:
        is_start[1:] |= keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def pack(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array at ``starts`` and serialize each slice as one binary value."""
    offsets = pa.array(np.append(starts, len(records)) * records.itemsize).cast(
        pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_all(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize a packed binary column into a single array of records, preserving order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


@dataclass(frozen=True)
class Blocks:
    """Rows with ``block``, ``id``, ``text`` and the text hash ``content``, shuffled once and reused across passes."""

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Blocks:
        """Hash-partition documents into blocks by id, so that duplicate texts are distributed across blocks.

        Rows with the same id, including null, are also split across blocks if they exceed the block size.
        Within each id, ``block`` is non-decreasing when ordered by ``content``.
        """
        lengths = docs.select(
            "id", F.zeroifnull(F.octet_length("text")).alias("length")
        )
        id_stats = lengths.groupBy("id").agg(
            F.count("*").alias("n_rows"), F.sum("length").alias("length")
        )
        size = F.col("length") + F.col("n_rows") * _ROW_BYTES
        is_hot = (F.col("n_rows") > 1) & (size > BLOCK_BYTES)
        total, text_bytes, n_hot = (
            id_stats.select(F.sum(size), F.sum("length"), F.count_if(is_hot))
            .fillna(0)
            .first()
        )
        n_blocks = max(math.ceil(total / BLOCK_BYTES), 1)

        assigned = docs.withColumns(
            {
                "content": F.xxhash64("text"),
                "block": F.pmod(F.xxhash64("id"), F.lit(n_blocks)),
            }
        )
        if n_hot:
            hot_ids = materialize(
                id_stats.where(is_hot).select(F.struct("id").alias("hot"))
            )
            hot, cold = (
                join_on_identity(assigned, F.struct("id"), hot_ids, how)
                for how in ("left_semi", "left_anti")
            )
            assigned = cold.unionByName(_assign_ordered_blocks(hot, n_blocks))
        return cls(assigned.repartition("block"), n_blocks, text_bytes)

    def with_frequencies(
        self,
        fingerprint_fn: Callable[[pa.Table], np.ndarray],
        bytes_per_fingerprint: float,
        block_fn: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit fingerprints from ``fingerprint_fn`` across all blocks, then apply ``block_fn`` per block.

        ``block_fn`` receives a lookup that maps the block's full set of fingerprints, in any order, to their
        corpus frequencies. Frequencies are rounded, and colliding fingerprints share a count. However, equal
        fingerprints get the same frequency in every block, and a frequency of 1 is always exact.
        """
        bucket_bits = int(
            self.text_bytes / bytes_per_fingerprint / BUCKET_RECORDS
        ).bit_length()
        shift = 32 - bucket_bits

        def count_locally(block: pa.Table) -> pa.Table:
            prefixes, counts = np.unique(
                fingerprint_fn(block) >> shift, return_counts=True
            )
            records = np.empty(len(prefixes), _COUNT_DTYPE)
            records["residue"], records["count"] = prefixes, np.minimum(
                counts, 2**16 - 1
            )
            buckets = (prefixes >> 32).astype(np.int64)
            starts = group_starts(buckets)
            block_ids = np.full(len(starts), block["block"][0].as_py())
            return pa.table(
                {
                    "bucket": buckets[starts],
                    "sender": block_ids,
                    "records": pack(records, starts),
                }
            )

        def process_block(block: pa.Table, log_counts: pa.Table) -> pa.Table:
            levels = unpack_all(log_counts.sort_by("bucket")["levels"], np.uint8)
            frequencies = np.exp2(levels / _LEVELS_PER_DOUBLING, dtype=np.float32)
            return block_fn(
                block,
                lambda hashes: frequencies[
                    np.unique(hashes >> shift, return_inverse=True)[1]
                ],
            )

        partials = self.rows.groupBy("block").applyInArrow(
            count_locally, "bucket long, sender long, records binary"
        )
        totals = partials.groupBy("bucket").applyInArrow(
            _compute_log_counts, "bucket long, sender long, levels binary"
        )
        return (
            self.rows.groupBy("block")
            .cogroup(totals.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )


def _assign_ordered_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    """Split each id's rows evenly across blocks in ``content`` order. Identical rows may also span blocks."""
    numbered = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    ranked = add_row_numbers(numbered, ["id"], ["content", "serial"])
    block = F.expr(f"(position - 1) * {n_blocks} div group_size")
    return materialize(ranked.withColumn("block", block).select(df.columns))


def _compute_log_counts(bucket: pa.Table) -> pa.Table:
    """Return the quantized log of the total count for each record in a bucket, preserving input order."""
    chunks = bucket["records"].to_pylist()
    records = np.frombuffer(b"".join(chunks), _COUNT_DTYPE)
    _, group_ids = np.unique(records["residue"], return_inverse=True)
    levels = np.ceil(
        _LEVELS_PER_DOUBLING * np.log2(np.bincount(group_ids, records["count"]))
    ).astype(np.uint8)
    starts = np.cumsum([0, *map(len, chunks[:-1])]) // _COUNT_DTYPE.itemsize
    return bucket.select(["bucket", "sender"]).append_column(
        "levels", pack(levels[group_ids], starts)
    )
