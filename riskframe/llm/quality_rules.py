"""Text quality filters: fixed thresholds and a hashed n-gram likelihood ratio (based on Xie et al., 2023).

The trusted documents and the raw corpus are each modelled as a multinomial over hashed unigrams and
bigrams. A document's score is the mean log-likelihood ratio of its n-grams. Text similar to the trusted
documents scores around zero or higher, while text with n-grams seen only in the raw corpus scores much lower.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifiers
from riskframe.llm.frames import compute_text_metrics, text_or_empty, with_struct_fields
from riskframe.llm.text_statistics import TextStatistics, compute_text_statistics
from riskframe.llm.texts import WHITE_SPACE, Texts, byte_classes, iter_text_batches
from riskframe.operators.joins import semi_join

N_BUCKETS = 2**16
PRIOR_COUNT = 3.0

_TOKEN_BYTE_CLASSES = byte_classes(
    lambda byte: 0 if byte in WHITE_SPACE else 1 + (byte >= 0x80 or chr(byte).isalnum())
)
_REPEATED_TOKEN_BUCKET = 0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds: minimum length, maximum repetition and minimum score in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, text: str = "text"
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in ``trusted_docs`` to that in ``raw_docs``.

    Observed and expected counts are both smoothed by adding ``PRIOR_COUNT``, so sparse buckets have a
    ratio near one. If either input has no words, every ratio is one.
    """
    observed = _bucket_counts(trusted_docs, text)
    background = _bucket_counts(raw_docs, text)
    expected = (
        background * (observed.sum() / background.sum())
        if background.any()
        else observed
    )
    return np.log((observed + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def fit_to_trusted_ids(
    docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text"
) -> np.ndarray:
    """Run ``fit_log_ratios``, treating documents whose ``key`` appears in ``trusted_ids`` as trusted."""
    return fit_log_ratios(
        semi_join(docs.select(*quote_identifiers([key, text])), trusted_ids, [key]),
        docs,
        text,
    )


def apply_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add the ``TextStatistics`` columns, the ``log_ratio`` score, and the ``base_failed`` and ``kept`` flags.

    A text fails the base rules if it is too short or too repetitive. It is kept if it passes them and
    its score meets the threshold. Null and empty texts get zero for every metric and fail. The result
    depends only on the row's text, so duplicate rows get the same result.
    """
    return with_struct_fields(docs, _evaluate_rules(text, log_ratios, rules))


def filter_by_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``apply_rules`` flags as ``kept``, without adding columns."""
    return docs.where(_evaluate_rules(text, log_ratios, rules)["kept"])


def _evaluate_rules(text: str, log_ratios: np.ndarray, rules: QualityRules) -> Column:
    def evaluate_batch(texts: Texts) -> list[np.ndarray]:
        stats = compute_text_statistics(texts, texts.tokens())
        buckets, rows = _hashed_ngrams(texts)
        score = texts.tally(rows, log_ratios[buckets]) / np.maximum(
            texts.tally(rows), 1
        )
        is_repetitive = (
            100 * stats.n_repeat_words > rules.max_repeat_percent * stats.n_words
        )
        base_failed = (stats.n_words < rules.min_words) | is_repetitive
        return [
            *stats,
            score,
            base_failed,
            ~base_failed & (score >= rules.min_log_ratio),
        ]

    stats_schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    schema = f"{stats_schema}, log_ratio double, base_failed boolean, kept boolean"
    return compute_text_metrics(text_or_empty(text), evaluate_batch, schema)


def _hashed_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram of words and punctuation runs.

    N-grams containing a token equal to its predecessor share one bucket, so repetition counts as a single feature.
    """
    tokens = texts.lowered().tokens(_TOKEN_BYTE_CLASSES)
    bigrams = tokens.grams(2)
    is_repeat = np.zeros(len(tokens.rows), bool)
    is_repeat[1:] = (np.diff(tokens.hashes) == 0) & (np.diff(tokens.rows) == 0)
    buckets = np.concatenate([tokens.hashes, bigrams.hashes]) & (N_BUCKETS - 1)
    buckets[
        np.concatenate([is_repeat, (is_repeat[:-1] | is_repeat[1:])[bigrams.places]])
    ] = _REPEATED_TOKEN_BUCKET
    return buckets.view(np.int64), np.concatenate([tokens.rows, bigrams.rows])


def _bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            for texts in iter_text_batches(batch[0]):
                counts += np.bincount(_hashed_ngrams(texts)[0], minlength=N_BUCKETS)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(text_or_empty(text).alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), minlength=N_BUCKETS
    )
