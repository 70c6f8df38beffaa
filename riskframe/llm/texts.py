"""Vectorized tokenization and hashing of a batch of texts stored in a single UTF-8 buffer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19
WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def byte_classes(classify: Callable[[int], int]) -> bytes:
    """Build a lookup table that maps each of the 256 byte values to its class."""
    return bytes(map(classify, range(256)))


WORD_BYTES = byte_classes(lambda byte: byte not in WHITE_SPACE)
LINE_BYTES = byte_classes(lambda byte: byte != ord("\n"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers that decorrelates similar inputs."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays: each index ``i`` repeated ``counts[i]`` times, and offsets 0 to ``counts[i] - 1``."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


class Tokens(NamedTuple):
    """The hashed tokens of a batch in document order, each with its row index and position."""

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    def grams(self, n: int) -> Tokens:
        """Return the n-grams within each text. An n-gram's position is the index of its first token."""
        count = max(len(self.hashes) - n + 1, 0)
        ngram_hashes = self.hashes[:count].copy()
        for offset in range(1, n):
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes += self.hashes[offset : offset + count]
        valid_starts = np.flatnonzero(self.rows[:count] == self.rows[n - 1 :])
        return Tokens(
            mix64(ngram_hashes[valid_starts]), self.rows[valid_starts], valid_starts
        )

    def where(self, indexer: np.ndarray) -> Tokens:
        """Select tokens by boolean mask or index array."""
        return Tokens(*(column[indexer] for column in self))

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of tokens duplicated within a text: all but one occurrence, and all occurrences."""
        keys = self.hashes + self.rows.astype(np.uint64) * _GOLDEN_GAMMA
        order = np.argsort(keys)
        pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
        is_redundant = np.zeros(len(keys), bool)
        is_redundant[order[pair_starts + 1]] = True
        has_duplicate = is_redundant.copy()
        has_duplicate[order[pair_starts]] = True
        return is_redundant, has_duplicate


@dataclass(frozen=True)
class Texts:
    """A batch of concatenated texts, where text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(b"".join(values), np.cumsum([0, *map(len, values)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each offset, as a little-endian integer."""
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte to its class using the lookup table."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds))
        )

    def tally(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the occurrences of each text's index in ``rows``, or sum their ``weights`` if given."""
        return np.bincount(rows, weights, minlength=len(self))

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count the bytes of class 1 in each text."""
        classes = self.raw.translate(table)
        return np.array(
            [
                classes.count(1, start, end)
                for start, end in pairwise(self.bounds.tolist())
            ],
            np.int64,
        )

    def runs(self, table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of runs of same-class bytes, skipping delimiters (class 0)."""
        classes = self.classes(table)
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        run_indices = np.flatnonzero(classes[boundaries[:-1]])
        return boundaries[run_indices], boundaries[run_indices + 1]

    def tokens(self, table: bytes = WORD_BYTES) -> Tokens:
        """Tokenize into hashed runs of same-class bytes (words by default). Positions are byte offsets."""
        starts, ends = self.runs(table)
        return Tokens(self.hash_ranges(starts, ends), self.rows_at(starts), starts)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each byte range."""
        lengths = ends - starts
        hashes = self._hash_octets(starts, lengths)
        long_ranges = np.flatnonzero(lengths > 8)
        range_ids, chunk_ids = enumerate_repeats((lengths[long_ranges] - 1) // 8)
        range_ids = long_ranges[range_ids]
        offsets = 8 * chunk_ids + 8
        np.add.at(
            hashes,
            range_ids,
            self._hash_octets(
                starts[range_ids] + offsets, lengths[range_ids] - offsets
            ),
        )
        return hashes

    def _hash_octets(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(content) + remaining.astype(np.uint64))


def iter_text_batches(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """Split a column at row boundaries into consecutive batches sized for the CPU cache."""
    batch_ids = (
        np.cumsum(pc.binary_length(column).fill_null(0).to_numpy()) // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(column)]
    return (Texts.of(column[start:end]) for start, end in pairwise(boundaries))
