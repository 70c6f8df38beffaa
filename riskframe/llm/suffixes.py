"""Sample, sort and front-code suffixes, and use their sort order to detect duplicate substrings.

A *window* is a substring of the minimum duplicate length. Its *anchor* is a position chosen from its
content alone (a minimizer), so equal windows have their anchors at the same offset. Adjacent windows
usually share an anchor and are stored as one record: the suffix from the anchor to the end of the
last window, and the *lead*, the reversed left context from the anchor to the start of the first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from riskframe.llm.blocks import group_starts, pack, unpack_all
from riskframe.llm.loser_tree import merge_runs
from riskframe.llm.texts import Texts

# The windows of a record start between ``near`` and ``far`` bytes before its anchor. ``route`` is the
# partition key: records with the same value are shuffled to the same task.
HEAD_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("block", "<i4"),
        ("anchor", "<i4"),
        ("route", "<u4"),
        ("near", "<i2"),
        ("far", "<i2"),
    ]
)
MAX_WINDOW = 2**12

_CODEC = "zstd"
_CHUNK_SIZE = 2**16 - MAX_WINDOW
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def anchor_width(window: int) -> int:
    """Return the number of bytes, starting at the anchor, that are guaranteed to lie inside a window."""
    return max(2 * window // 5, 1)


def find_anchors(
    texts: Texts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the headers, row indices and fingerprints of records that cover every window exactly once."""
    width = anchor_width(window)
    anchors, first_starts = np.concatenate(
        [np.empty((2, 0), np.int64), *_minimizers(texts, window, width)], axis=1
    )
    last_starts = np.append(first_starts, len(texts.raw) - window + 1)[1:] - 1
    rows = texts.rows_at(anchors)
    first_starts = np.maximum(first_starts, texts.bounds[rows])
    last_starts = np.minimum(last_starts, texts.bounds[rows + 1] - window)
    is_valid = first_starts <= last_starts
    anchors = anchors[is_valid]
    fingerprints = texts.hash_ranges(anchors, anchors + width)
    headers = np.zeros(len(anchors), HEAD_DTYPE)
    headers["anchor"], headers["route"] = anchors, fingerprints
    headers["near"], headers["far"] = (
        anchors - last_starts[is_valid],
        anchors - first_starts[is_valid],
    )
    return headers, rows[is_valid], fingerprints


def _minimizers(texts: Texts, window: int, width: int) -> Iterator[np.ndarray]:
    """Yield, per chunk, the minimizers (leftmost minimum-hash positions) and the first window to select each."""
    n_candidates = window - width + 1
    n_windows = len(texts.raw) - window + 1
    multiplier = _ODD_MULTIPLIER << np.uint64(8 * max(8 - width, 0))
    positions = np.arange(2**16, dtype=np.uint32)
    for start in range(0, n_windows, _CHUNK_SIZE):
        octets = texts.octets[
            start : min(start + _CHUNK_SIZE, n_windows) + n_candidates - 1
        ]
        minima = ((octets * multiplier) >> 48).astype(np.uint32) << 16 | positions[
            : len(octets)
        ]
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        first_starts = group_starts(minima)
        yield np.stack([minima[first_starts] & 0xFFFF, first_starts]) + start


def _sorted_order(strings: np.ndarray) -> np.ndarray:
    return np.argsort(strings.view(f"S{strings.shape[1]}").ravel(), kind="stable")


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each row and the previous row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.int16)


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the first ``lengths[i]`` elements of each row ``i``."""
    return np.arange(width, dtype=np.int16) < lengths[:, None]


def _compress(values: pa.Array) -> pa.Array:
    """Compress each value. Text fragments repeat too little for Spark's shuffle codec, but entropy coding helps."""
    codec = pa.Codec(_CODEC)
    return pa.array(
        [
            codec.compress(text, asbytes=True) if text else b""
            for text in values.to_pylist()
        ],
        pa.binary(),
    )


def _decompress(column: pa.ChunkedArray, n_bytes: int) -> bytes:
    return pa.decompress(b"".join(column.to_pylist()), n_bytes, _CODEC, asbytes=True)


@dataclass(frozen=True)
class Suffixes:
    """Record headers, with their suffixes and leads stored as zero-padded byte matrices."""

    heads: np.ndarray
    strings: np.ndarray
    leads: np.ndarray

    @classmethod
    def cut(cls, texts: Texts, headers: np.ndarray, window: int) -> Suffixes:
        """Extract the suffixes and leads of the given records from their block."""
        view = sliding_window_view(
            np.pad(np.frombuffer(texts.raw, np.uint8), window), window
        )
        lead_width = int(headers["far"].max(initial=1))
        strings = view[headers["anchor"] + window] * _prefix_mask(
            window - headers["near"], window
        )
        leads = view[headers["anchor"], : -lead_width - 1 : -1] * _prefix_mask(
            headers["far"], lead_width
        )
        return cls(headers, strings, leads)

    @classmethod
    def merge(cls, runs: pa.Table, window: int) -> tuple[Suffixes, np.ndarray]:
        """Merge front-coded runs and return the sorted records and their LCP array."""
        header_buffers = runs["heads"].to_pylist()
        headers = np.frombuffer(b"".join(header_buffers), HEAD_DTYPE)
        lcp = unpack_all(runs["shared"], np.int16)
        ends = np.cumsum(np.maximum(window - headers["near"] - lcp, 0))
        tails = _decompress(runs["tails"], ends[-1])
        encoded = zip(
            lcp.tolist(),
            (tails[start:end] for start, end in pairwise([0, *ends.tolist()])),
        )
        sources = [
            list(islice(encoded, len(buffer) // HEAD_DTYPE.itemsize))
            for buffer in header_buffers
        ]
        run_indices, merged_lcp, strings = zip(*merge_runs(sources, window))

        lead_bytes = _decompress(runs["leads"], headers["far"].sum())
        leads = np.zeros((len(headers), headers["far"].max(initial=1)), np.uint8)
        leads[_prefix_mask(headers["far"], leads.shape[1])] = np.frombuffer(
            lead_bytes, np.uint8
        )
        order = np.argsort(np.argsort(run_indices, kind="stable"))
        strings = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, window)
        return cls(headers[order], strings, leads[order]), np.array(
            merged_lcp, np.int16
        )

    def take(self, indexer: np.ndarray) -> Suffixes:
        """Select records by boolean mask or index array."""
        return Suffixes(self.heads[indexer], self.strings[indexer], self.leads[indexer])

    def sort(self) -> tuple[Suffixes, np.ndarray]:
        """Return the records sorted by suffix, and their LCP array."""
        sorted_suffixes = self.take(_sorted_order(self.strings))
        return sorted_suffixes, _common_prefix_lengths(sorted_suffixes.strings)

    def front_coded(self, starts: np.ndarray) -> Sequence[pa.Array]:
        """Front-code the sorted runs at ``starts`` into the columns ``heads``, ``shared``, ``tails`` and ``leads``."""
        window = self.strings.shape[1]
        lcp = _common_prefix_lengths(self.strings)
        lcp[starts] = 0
        tail_mask = _prefix_mask(window - self.heads["near"], window) & ~_prefix_mask(
            lcp, window
        )
        lead_mask = _prefix_mask(self.heads["far"], self.leads.shape[1])
        compressed_columns = [
            _compress(
                pack(matrix[mask], np.append(0, np.cumsum(mask.sum(axis=1)))[starts])
            )
            for matrix, mask in ((self.strings, tail_mask), (self.leads, lead_mask))
        ]
        return pack(self.heads, starts), pack(lcp, starts), *compressed_columns

    def windows(self) -> np.ndarray:
        """Return a mask where ``[i, n]`` is true if a window of record ``i`` starts ``n`` bytes before its anchor."""
        width = self.leads.shape[1] + 1
        return _prefix_mask(self.heads["far"] + 1, width) & ~_prefix_mask(
            self.heads["near"], width
        )

    def repeated_windows(self, lcp: np.ndarray) -> np.ndarray:
        """Return the ``windows`` mask restricted to duplicates of an earlier window. Records must be sorted.

        Two windows that start ``n`` bytes before their anchors are equal if their leads share ``n`` bytes
        and their suffixes share the rest. Each condition defines contiguous groups in its sort order.
        """
        n_records, window = self.strings.shape
        lead_order = _sorted_order(self.leads)
        lead_lcp = _common_prefix_lengths(self.leads[lead_order])
        lead_rank = np.argsort(lead_order)
        corpus_order = np.lexsort(
            (self.heads["anchor"], self.heads["block"], self.heads["id"])
        )
        window_mask = np.ascontiguousarray(self.windows()[corpus_order].T)
        is_duplicate = np.zeros_like(window_mask)
        for lead_length, has_window in enumerate(window_mask):
            indices = corpus_order[has_window]
            suffix_group = np.cumsum(lcp < window - lead_length)[indices]
            lead_group = np.cumsum(lead_lcp < lead_length)[lead_rank[indices]]
            is_duplicate[lead_length, indices] = pd.Index(
                suffix_group * (n_records + 1) + lead_group
            ).duplicated()
        return is_duplicate.T
