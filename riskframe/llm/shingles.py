"""Per-document sets of word shingles, ordered by ascending corpus frequency."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.blocks import Blocks, FrequencyLookup, group_starts
from riskframe.llm.texts import Texts, Tokens, iter_text_batches, mix64

_BANDS, _MINIMA_PER_BAND = 4, 2
_BYTES_PER_WORD = 6
_SHINGLE_SET_SCHEMA = "id long, size long, digest binary, commonness double, signatures array<long>, tokens array<long>"


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per row of ``docs`` (``id``, ``text``), with the ``size`` of its shingle set.

    The other columns are null unless enough of the shingles occur in other documents to reach ``threshold``:

    - ``tokens``: the shingles that may also occur in other documents, in global frequency order,
    - ``digest``: a 128-bit hash that is identical for equal sets,
    - ``commonness``: the mean log frequency, which is highest at the centre of a near-duplicate cluster,
    - ``signatures``: MinHash bands, which similar sets are likely to share.
    """

    def build_block_sets(
        block: pa.Table, lookup_frequencies: FrequencyLookup
    ) -> pa.Table:
        hashes, rows = _block_shingles(block, shingle_words)
        frequencies = lookup_frequencies(hashes)
        sizes, n_shared = (
            np.bincount(indices, minlength=len(block))
            for indices in (rows, rows[frequencies > 1])
        )
        is_candidate = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        shingle_mask = is_candidate[rows]
        details = _compute_set_details(
            hashes[shingle_mask], rows[shingle_mask], frequencies[shingle_mask]
        )
        details = details.take(
            pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
        )
        return details.add_column(0, "id", block["id"]).add_column(
            1, "size", pa.array(sizes)
        )

    def hash_shingles(block: pa.Table) -> np.ndarray:
        return _block_shingles(block, shingle_words)[0]

    return Blocks.of(docs).with_frequencies(
        hash_shingles, _BYTES_PER_WORD, build_block_sets, _SHINGLE_SET_SCHEMA
    )


def _distinct_shingles(texts: Texts, shingle_words: int) -> list[Tokens]:
    """Return the distinct shingles of each text. A text with too few words becomes a single shingle."""
    words = texts.lowered().tokens()
    shingles = words.grams(shingle_words)
    lengths = texts.tally(words.rows)
    short_shingles = [
        words.where((lengths == n)[words.rows]).grams(n)
        for n in range(1, shingle_words)
        if n in lengths
    ]
    return [shingles.where(~shingles.repeats()[0]), *short_shingles]


def _block_shingles(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, rows, row_offset = [], [], 0
    for texts in iter_text_batches(block["text"]):
        for shingles in _distinct_shingles(texts, shingle_words):
            hashes.append(shingles.hashes)
            rows.append(shingles.rows + row_offset)
        row_offset += len(texts)
    return np.concatenate(hashes), np.concatenate(rows)


def _compute_set_details(
    hashes: np.ndarray, rows: np.ndarray, frequencies: np.ndarray
) -> pa.Table:
    """Compute the optional columns of ``build_shingle_sets`` for each document in ``rows``."""
    order = np.argsort(hashes)
    order = order[np.lexsort((frequencies[order], rows[order]))]
    hashes, frequencies, starts = (
        hashes[order],
        frequencies[order],
        group_starts(rows[order]),
    )
    hash_sums = np.stack(
        [np.add.reduceat(values, starts) for values in (hashes, mix64(hashes))], axis=1
    )

    signatures = np.zeros((len(starts), _BANDS), np.uint64)
    permuted = hashes
    for band in np.repeat(range(_BANDS), _MINIMA_PER_BAND):
        permuted = mix64(permuted)
        signatures[:, band] += mix64(np.minimum.reduceat(permuted, starts))

    bounds = np.append(starts, len(hashes))
    shared_indices = np.flatnonzero(frequencies > 1)
    return pa.table(
        {
            "digest": pa.array([digest.tobytes() for digest in hash_sums], pa.binary()),
            "commonness": np.add.reduceat(np.log(frequencies, dtype=float), starts)
            / np.diff(bounds),
            "signatures": pa.array(
                list(signatures.view(np.int64)), pa.list_(pa.int64())
            ),
            "tokens": pa.ListArray.from_arrays(
                np.searchsorted(shared_indices, bounds),
                hashes[shared_indices].view(np.int64),
            ),
        }
    )
