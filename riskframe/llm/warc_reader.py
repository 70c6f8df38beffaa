"""Read WARC files in parallel, validating record boundaries by reachability from the start of each file.

A task that starts mid-file cannot rely on the ``WARC/1.1`` marker, because an archived page may contain
complete records. Tasks therefore emit only candidates, each pointing to the next record's offset. A
candidate is valid if it is reachable from offset 0. Path compression is applied within each split
first, and pointer jumping then traverses a file's splits in a logarithmic number of rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.errors import InputError
from riskframe.llm.warc_format import Archive
from riskframe.session import materialize, get_shuffle_partitions

SPLIT_BYTES = 16 * 2**20

_BATCH_BYTES = 4 * 2**20
_RECORD_SCHEMA = "path string, offset long, headers map<string, string>, payload binary"


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from uncompressed or per-record gzipped files at a local, HDFS, S3 or GCS path.

    Returns ``path``, ``offset``, ``headers`` (keyed by lowercase name) and ``payload``. Empty files are
    skipped. A broken record chain indicates a corrupt file and fails the job, reporting the file and offset.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    n_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = files.select(
        F.zeroifnull(F.sum(n_splits)), F.zeroifnull(F.max(n_splits))
    ).first()
    n_partitions = max(min(total_splits, get_shuffle_partitions(spark)), 1)
    splits = files.select(
        "path", F.explode(F.sequence(F.lit(0), n_splits - 1)).alias("split")
    ).repartition(n_partitions)

    start_offsets = _find_reachable_offsets(
        materialize(_find_candidate_offsets(splits, split_bytes)), max_splits
    )
    return _read_split_records(start_offsets.repartition(n_partitions), split_bytes)


@contextmanager
def _open(hadoop_path: str) -> Iterator[Archive]:
    file_system, path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", hadoop_path), safe="/:@")
    )
    with file_system.open_input_file(path) as file:
        yield Archive(file)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _find_candidate_offsets(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Find each candidate record's ``offset`` and the ``target`` offset where its chain exits the split or ends."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, split in _iter_rows(batches):
            targets = {}
            with _open(path) as archive:
                for offset in reversed(
                    list(
                        archive.magic_offsets(
                            split * split_bytes, (split + 1) * split_bytes
                        )
                    )
                ):
                    if record := archive.record_at(offset, with_block=False):
                        targets[offset] = targets.get(
                            record.successor, record.successor
                        )
            if split == 0:
                targets.setdefault(0, 0)
            if targets:
                columns = [[path] * len(targets), list(targets), list(targets.values())]
                yield pa.record_batch(columns, ["path", "offset", "target"])

    return splits.mapInArrow(scan_splits, "path string, offset long, target long")


def _find_reachable_offsets(candidates: DataFrame, max_chain_length: int) -> DataFrame:
    """Find the offsets reachable from offset 0, one for each split that the valid record chain enters.

    After ``n`` rounds of pointer jumping, a pointer spans ``2 ** n`` splits and the first ``2 ** n`` offsets are known.
    """
    reachable = candidates.where("offset = 0").select("path", "offset")
    entry_offsets = (
        candidates.select("path", "target")
        .union(reachable)
        .toDF("path", "offset")
        .distinct()
    )
    pointers = candidates.join(entry_offsets, ["path", "offset"], "left_semi")
    for _ in range(max_chain_length.bit_length()):
        pointers = materialize(pointers)
        reachable = materialize(
            reachable.union(
                reachable.join(pointers, ["path", "offset"]).select("path", "target")
            )
        )
        next_hops = pointers.toDF("path", "target", "beyond")
        pointers = pointers.join(next_hops, ["path", "target"]).select(
            "path", "offset", F.col("beyond").alias("target")
        )
    return reachable


def _read_split_records(start_offsets: DataFrame, split_bytes: int) -> DataFrame:
    """Read the records from each validated offset to the end of its split."""
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset in _iter_rows(batches):
            rows, n_bytes = [], 0
            with _open(path) as archive:
                end = min((offset // split_bytes + 1) * split_bytes, archive.size)
                while offset < end:
                    if not (record := archive.record_at(offset)):
                        raise InputError(
                            f"{path} is damaged: no whole record begins at offset {offset}"
                        )
                    rows.append(
                        {
                            "path": path,
                            "offset": offset,
                            "headers": record.fields,
                            "payload": record.payload,
                        }
                    )
                    offset, n_bytes = record.successor, n_bytes + len(record.block)
                    if n_bytes >= _BATCH_BYTES or offset >= end:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0

    return start_offsets.mapInArrow(read_splits, _RECORD_SCHEMA)
