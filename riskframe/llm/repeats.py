"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Sample the suffixes of each block of documents (see ``suffixes``). A suffix whose prefix is unique
   in the corpus cannot be a duplicate, so it is not shuffled.
2. Sort and deduplicate the remaining suffixes within the block, then shuffle the first occurrences
   as front-coded sorted runs. Suffixes with a common prefix go to the same task.
3. Merge each task's runs with a loser tree, which also yields the longest common prefix (LCP) of
   adjacent suffixes, and use the LCPs to find duplicates. A merge reads runs from at most ``FAN_IN``
   upstream tasks. Larger corpora use more merge levels, each forwarding only first occurrences.
4. Send the duplicate spans back to their source blocks and remove them.

A hot prefix, shared by very many suffixes, would skew its partition. In that case each window is
shuffled as a separate suffix, partitioned by a hash of all its bytes.

The runs of a repetitive corpus can be several times the size of its text. Blocks are therefore stored
once, compressed, and steps 2 and 3 run in waves. Each wave handles a subset of the routing keys,
shuffles roughly as many bytes as the input text, and leaves only its spans on disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.sql_text import quote_identifier
from riskframe.llm.blocks import Blocks, FrequencyLookup, group_starts, pack, unpack_all
from riskframe.llm.frames import (
    materialize_and_release,
    flatten_struct,
    temp_column_name,
)
from riskframe.llm.suffixes import MAX_WINDOW, Suffixes, anchor_width, find_anchors
from riskframe.llm.texts import Texts
from riskframe.operators.columns import union_all

FAN_IN = 1024
# A prefix is hot if its frequency exceeds both this count and this fraction of the expected suffixes per task.
CROWDED_PREFIX = 256
CROWDED_SHARE = 1 / 16
RUN_BYTES = 6 * 2**20
# Minimum shuffle budget per wave, in bytes. Applies even if the input text is smaller.
WAVE_BYTES = 2**27

_SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])
# A lane is a sub-partition of a target block. Single windows can far outnumber sampled suffixes, so they get more lanes.
_SPAN_LANE = 0
_SAMPLED_LANES = range(1, 2)
_WINDOW_LANES = range(2, 10)
_MESSAGE_SCHEMA = (
    "target long, lane long, heads binary, shared binary, tails binary, leads binary"
)
_MESSAGE_COLUMNS = [field.split()[0] for field in _MESSAGE_SCHEMA.split(", ")]
# Corpus-wide frequency class of a sampled suffix's prefix.
_UNIQUE, _SHARED, _CROWDED = range(3)
_STORED_BLOCK_SCHEMA = "block long, rows binary, kinds binary, run_bytes long"
_RESULT_SCHEMA = "struct<removed_spans array<struct<start long, end long>>, kept_bytes binary, kept_text string>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that has an earlier occurrence.

    Occurrences are ordered by integer document id, then by start offset. Substrings are matched against
    the original input, may overlap, and never cross document boundaries. Adds these columns:

    - ``removed_spans``: the maximal removed ranges, as UTF-8 offsets from ``start`` to ``end`` (exclusive),
    - ``kept_bytes``: the remaining bytes,
    - ``kept_text``: the remaining text, without partial characters left at span boundaries.

    Nothing is removed from null or short texts. Null ids sort last. Rows with the same id are treated as
    separate documents, ordered by the ``xxhash64`` of their text, so only one duplicate row keeps its content.
    """
    result_col = temp_column_name()
    return flatten_struct(
        _with_dedup_result(docs, result_col, min_bytes, key, text), result_col
    )


def strip_repeats(
    docs: DataFrame, min_bytes: int = 100, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace each text with its ``kept_text`` from ``remove_repeats``, dropping rows whose text was fully removed.

    Texts with nothing to remove are left unchanged, including null and empty ones.
    """
    result_col = temp_column_name()
    has_repeats = F.size(F.col(result_col).removed_spans) > 0
    kept_text = F.col(result_col).kept_text
    remaining = _with_dedup_result(docs, result_col, min_bytes, key, text).where(
        ~has_repeats | (kept_text != "")
    )
    return remaining.withColumn(
        text, F.when(has_repeats, kept_text).otherwise(F.col(quote_identifier(text)))
    ).drop(result_col)


def _with_dedup_result(
    docs: DataFrame, result_col: str, min_bytes: int, key: str, text: str
) -> DataFrame:
    """Add the result as the struct column ``result_col``. Blocks carry all input columns to avoid a join."""
    if not 0 < min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW}")
    aliases = [
        "text" if name == text else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    sort_key = F.coalesce(F.col(quote_identifier(key)).cast("long"), F.lit(2**63 - 1))
    blocks = Blocks.of(docs.select("*", sort_key).toDF(*aliases, "id"))

    spacing = (min_bytes - anchor_width(min_bytes)) / 2 + 1
    suffixes_per_task = blocks.text_bytes / spacing / blocks.count
    level = _MergeLevel(
        min_bytes,
        blocks.count,
        FAN_IN,
        max(CROWDED_PREFIX, int(CROWDED_SHARE * suffixes_per_task)),
    )
    stored = materialize_and_release(
        blocks.with_frequencies(
            level.fingerprints, spacing, level.store_block, _STORED_BLOCK_SCHEMA
        )
    )
    shuffle_bytes = (stored.agg(F.sum("run_bytes")).first()[0] or 0) * len(
        level.later_levels()
    )
    n_waves = max(math.ceil(shuffle_bytes / max(blocks.text_bytes, WAVE_BYTES)), 1)
    waves = [replace(level, wave=wave, n_waves=n_waves) for wave in range(n_waves)]
    spans = union_all(
        [materialize_and_release(wave.find_spans(stored)) for wave in waves]
    )

    schema = StructType(
        [*docs.toDF(*aliases).schema, *StructType.fromDDL(f"result {_RESULT_SCHEMA}")]
    ).toNullable()
    cogrouped = (
        stored.select("block", "rows").groupBy("block").cogroup(spans.groupBy("target"))
    )
    return cogrouped.applyInArrow(_remove_block_spans, schema).toDF(
        *docs.columns, result_col
    )


def _sort_block(block: pa.Table) -> tuple[pa.Table, Texts]:
    block = block.sort_by([("id", "ascending"), ("content", "ascending")])
    return block, Texts.of(block["text"])


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(value: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        value.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


@dataclass(frozen=True)
class _MergeLevel:
    """One merge level of a wave. Runs are shuffled within groups of ``reach`` adjacent blocks; the last level emits none."""

    window: int
    n_blocks: int
    reach: int
    crowded_prefix: int
    wave: int = 0
    n_waves: int = 1

    def later_levels(self) -> list[_MergeLevel]:
        """Return the downstream levels that merge this level's runs."""
        if not self.reach:
            return []
        next_level = replace(
            self, reach=self.reach * FAN_IN if self.reach < self.n_blocks else 0
        )
        return [next_level, *next_level.later_levels()]

    def fingerprints(self, block: pa.Table) -> np.ndarray:
        """Return the prefix hash of each sampled suffix."""
        return find_anchors(_sort_block(block)[1], self.window)[2]

    def store_block(
        self, block: pa.Table, lookup_frequencies: FrequencyLookup
    ) -> pa.Table:
        """Serialize a block to one row, with each sampled suffix's frequency class and an upper bound on run bytes."""
        block, texts = _sort_block(block)
        heads, fingerprints = self._heads(block, texts)
        frequencies = lookup_frequencies(fingerprints)
        kinds = np.select(
            [frequencies > self.crowded_prefix, frequencies > 1],
            [_CROWDED, _SHARED],
            _UNIQUE,
        )
        shared_heads = heads[kinds == _SHARED]
        n_records = len(shared_heads) + sum(
            is_first.sum()
            for _, is_first, _ in self._sort(texts, heads[kinds == _CROWDED])
        )
        run_bytes = (
            n_records * (heads.itemsize + self.window)
            + (shared_heads["far"] - shared_heads["near"]).sum()
        )
        serialized = {
            "rows": [_serialize_table(block)],
            "kinds": [_serialize_table(pa.table({"kind": kinds.astype(np.int8)}))],
        }
        return pa.table(
            {"block": block["block"][:1], **serialized, "run_bytes": [int(run_bytes)]}
        )

    def find_spans(self, stored: DataFrame) -> DataFrame:
        """Find this wave's duplicate spans in the stored blocks, returning one message per block."""

        def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, kinds in zip(batch["rows"], batch["kinds"]):
                    yield from self.sort_block(
                        _deserialize_table(rows),
                        _deserialize_table(kinds)["kind"].to_numpy(),
                    ).to_batches()

        messages = stored.mapInArrow(sort_blocks, _MESSAGE_SCHEMA)
        for level in self.later_levels():
            messages = level.merge(messages)
        return (
            messages.select("target", "heads")
            .groupBy("target")
            .applyInArrow(_merge_overlapping_spans, "target long, heads binary")
        )

    def sort_block(self, block: pa.Table, kinds: np.ndarray) -> pa.Table:
        """Return a block's sorted runs for this wave, along with the duplicate spans found within the block."""
        texts = Texts.of(block["text"])
        heads, _ = self._heads(block, texts)
        messages = [
            _build_span_messages(heads[:0], np.zeros((0, 1), bool), self.window)
        ]
        for suffixes, is_first, spans in self._sort(
            texts, self._of_wave(heads[kinds == _SHARED])
        ):
            messages += [spans, self._runs(suffixes, is_first, _SAMPLED_LANES)]
        for hot_suffixes, is_unresolved, local_spans in self._sort(
            texts, heads[kinds == _CROWDED]
        ):
            if self.wave == 0:
                messages.append(local_spans)
            windows = _single_window_heads(hot_suffixes, is_unresolved)
            for chunk in self._parts(windows):
                starts = chunk["anchor"].astype(np.int64)
                chunk["route"] = texts.hash_ranges(starts, starts + self.window)
            for suffixes, is_first, spans in self._sort(texts, self._of_wave(windows)):
                messages += [spans, self._runs(suffixes, is_first, _WINDOW_LANES)]
        return pa.concat_tables(messages)

    def merge(self, messages: DataFrame) -> DataFrame:
        """Merge the sorted runs in each lane. Spans found by earlier levels pass through unchanged."""

        def merge_lane(lane_messages: pa.Table) -> pa.Table:
            lane_id = lane_messages["lane"][0].as_py()
            if lane_id == _SPAN_LANE:
                return lane_messages
            suffixes, is_first, spans = self._settle(
                *Suffixes.merge(lane_messages, self.window)
            )
            if not self.reach:
                return spans
            lanes = _SAMPLED_LANES if lane_id in _SAMPLED_LANES else _WINDOW_LANES
            return pa.concat_tables([spans, self._runs(suffixes, is_first, lanes)])

        return messages.groupBy("target", "lane").applyInArrow(
            merge_lane, _MESSAGE_SCHEMA
        )

    def _heads(self, block: pa.Table, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        heads, rows, fingerprints = find_anchors(texts, self.window)
        heads["id"], heads["block"] = (
            block["id"].to_numpy()[rows],
            block["block"][0].as_py(),
        )
        return heads, fingerprints

    def _of_wave(self, heads: np.ndarray) -> np.ndarray:
        return heads[heads["route"] % self.n_waves == self.wave]

    def _parts(self, heads: np.ndarray) -> Iterator[np.ndarray]:
        chunk_size = max(RUN_BYTES // self.window, 1)
        return (
            heads[start : start + chunk_size]
            for start in range(0, len(heads), chunk_size)
        )

    def _sort(
        self, texts: Texts, heads: np.ndarray
    ) -> Iterator[tuple[Suffixes, np.ndarray, pa.Table]]:
        return (
            self._settle(*Suffixes.cut(texts, chunk, self.window).sort())
            for chunk in self._parts(heads)
        )

    def _settle(
        self, suffixes: Suffixes, lcp_lengths: np.ndarray
    ) -> tuple[Suffixes, np.ndarray, pa.Table]:
        """Return the sorted suffixes, a mask of their first-occurrence windows, and span messages for the duplicates."""
        is_duplicate = suffixes.repeated_windows(lcp_lengths)
        return (
            suffixes,
            suffixes.windows() & ~is_duplicate,
            _build_span_messages(suffixes.heads, is_duplicate, self.window),
        )

    def _runs(self, suffixes: Suffixes, is_first: np.ndarray, lanes: range) -> pa.Table:
        """Build front-coded runs, range-partitioned by routing key to limit each target's fan-out at the next level."""
        suffixes = suffixes.take(is_first.any(axis=1))
        routing_keys = suffixes.heads["route"].astype(np.int64)
        first_target = (
            suffixes.heads["block"].astype(np.int64) // self.reach * self.reach
        )
        n_targets = -(
            -np.minimum(self.reach, self.n_blocks - first_target) // self.n_waves
        )
        target = first_target + (routing_keys * n_targets >> 32)
        lane = lanes.start + routing_keys // self.n_waves % len(lanes)
        order = np.lexsort((lane, target))
        starts = group_starts(target[order], lane[order])
        shuffle_keys = [target[order][starts], lane[order][starts]]
        return pa.table(
            [*shuffle_keys, *suffixes.take(order).front_coded(starts)], _MESSAGE_COLUMNS
        )


def _single_window_heads(suffixes: Suffixes, window_mask: np.ndarray) -> np.ndarray:
    """Build a separate suffix header for each selected window, anchored at the window's start."""
    record_indices, lead_offsets = np.nonzero(window_mask)
    heads = suffixes.heads[record_indices]
    heads["anchor"] -= lead_offsets
    heads["near"] = heads["far"] = 0
    return heads


def _build_span_messages(
    heads: np.ndarray, is_duplicate: np.ndarray, window_size: int
) -> pa.Table:
    """Build messages with the byte ranges covered by duplicate windows, keyed by source block."""
    record_indices, lead_offsets = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    heads = heads[record_indices[::2]]
    spans = np.empty(len(heads), _SPAN_DTYPE)
    spans["start"], spans["end"] = (
        heads["anchor"] - lead_offsets[1::2] + 1,
        heads["anchor"] - lead_offsets[::2] + window_size,
    )
    order = np.argsort(heads["block"], kind="stable")
    targets = heads["block"][order].astype(np.int64)
    starts = group_starts(targets)
    shuffle_keys = [targets[starts], np.full(len(starts), _SPAN_LANE)]
    nulls = pa.nulls(len(starts), pa.binary())
    return pa.table(
        [*shuffle_keys, pack(spans[order], starts), nulls, nulls, nulls],
        _MESSAGE_COLUMNS,
    )


def _merge_overlapping_spans(messages: pa.Table) -> pa.Table:
    """Merge a block's overlapping spans. Adjacent spans stay separate because they may be in different documents."""
    spans = unpack_all(messages["heads"], _SPAN_DTYPE)
    spans = spans[np.argsort(spans["start"])]
    running_max_end = np.maximum.accumulate(spans["end"])
    first_indices = group_starts(
        np.cumsum(spans["start"] >= np.roll(running_max_end, 1))
    )
    merged_spans = spans[first_indices]
    merged_spans["end"] = running_max_end[np.roll(first_indices, -1) - 1]
    return pa.table(
        {"target": messages["target"][:1], "heads": [merged_spans.tobytes()]}
    )


def _remove_block_spans(stored: pa.Table, messages: pa.Table) -> pa.Table:
    """Merge each document's duplicate spans and remove them from its text."""
    block = _deserialize_table(stored["rows"][0])
    texts = Texts.of(block["text"])
    spans = unpack_all(messages["heads"], _SPAN_DTYPE)
    spans = spans[np.argsort(spans["start"])]
    running_max_end = np.maximum.accumulate(spans["end"])
    rows = texts.rows_at(spans["start"])
    first_indices = group_starts(
        rows, np.cumsum(spans["start"] > np.roll(running_max_end, 1))
    )
    span_bounds = np.stack(
        [
            spans["start"][first_indices],
            running_max_end[np.roll(first_indices, -1) - 1],
        ],
        axis=1,
    )
    list_offsets = np.searchsorted(rows[first_indices], np.arange(len(texts) + 1))

    kept_bytes, kept_texts = [], []
    for (start, end), (low, high) in zip(
        pairwise(texts.bounds.tolist()), pairwise(list_offsets.tolist())
    ):
        boundaries = [start, *span_bounds[low:high].ravel().tolist(), end]
        segments = [
            texts.raw[left:right]
            for left, right in zip(boundaries[::2], boundaries[1::2])
        ]
        kept_bytes.append(b"".join(segments))
        kept_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    removed_spans = pa.StructArray.from_arrays(
        list(span_bounds.T - texts.bounds[rows[first_indices]]), ["start", "end"]
    )
    result = pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(list_offsets, removed_spans),
            pa.array(kept_bytes),
            pa.array(kept_texts),
        ],
        ["removed_spans", "kept_bytes", "kept_text"],
    )
    return block.drop_columns(["block", "id", "content"]).append_column(
        "result", result
    )
