"""Quality classifier trained on pairwise preferences: a Bradley-Terry ranker thresholded at a corpus quantile.

A document's strength is a linear function of its text features, and one document is preferred to another
with probability ``sigmoid(strength difference)``. Preferences only determine differences, so the threshold
between high and low quality is set afterwards, at a quantile of the strengths of all documents.
"""

from __future__ import annotations

import math
import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier
from riskframe.llm.frames import compute_text_metrics, text_or_empty, with_struct_fields
from riskframe.llm.text_statistics import compute_text_statistics
from riskframe.llm.texts import WORD_BYTES, Texts, byte_classes
from riskframe.session import create_literal_df

MAX_EXAMPLES = 5_000
PAIRS_PER_EXAMPLE = 8
MAX_PAIRS = MAX_EXAMPLES * PAIRS_PER_EXAMPLE
MAX_STRENGTH = 100.0
QUANTILE_STEP = 0.01

_CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
]
_BYTE_TO_CLASS = byte_classes(
    lambda byte: next(
        (i for i, chars in enumerate(_CHARACTER_CLASSES) if chr(byte) in chars), 0
    )
)
_MAX_WORD_LENGTH = 16
_NEWTON_STEPS = 50


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one feature row per text: character class, word length and repetition ratios, plus text length.

    No feature depends on a language's vocabulary. Ratios are square-root transformed to stabilize their variance.
    """
    words = texts.tokens()
    stats = compute_text_statistics(texts, words)
    starts, ends = texts.runs(WORD_BYTES)
    n_bytes = np.diff(texts.bounds)

    def histogram(rows: np.ndarray, values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            rows * n_bins + values, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)

    char_hist = histogram(
        np.repeat(np.arange(len(texts)), n_bytes),
        texts.classes(_BYTE_TO_CLASS),
        len(_CHARACTER_CLASSES),
    )
    length_hist = histogram(
        words.rows, np.minimum(ends - starts, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH
    )
    adjacent_repeats = texts.tally(
        words.rows[1:][(np.diff(words.hashes) == 0) & (np.diff(words.rows) == 0)]
    )
    per_word = np.column_stack(
        [
            length_hist,
            adjacent_repeats,
            stats.n_repeat_words,
            stats.n_dup_lines,
            stats.n_symbols,
        ]
    )
    ratios = np.hstack(
        [
            char_hist / np.maximum(n_bytes, 1)[:, None],
            per_word / np.maximum(stats.n_words, 1)[:, None],
        ]
    )
    log_length = np.log1p(stats.n_words) / 10
    inv_sqrt_length = 1 / np.sqrt(1 + stats.n_words)
    return np.column_stack(
        [np.sqrt(np.minimum(ratios, 1)), log_length, inv_sqrt_length]
    )


def sample_labelled_examples(
    labels: DataFrame, label: str, key: str = "doc_id", max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` rows (``id``, ``label``) from each of classes 0 and 1, by id hash."""
    labelled = labels.select(
        F.col(quote_identifier(key)).alias("id"),
        F.col(quote_identifier(label)).cast("int").alias("label"),
    ).dropna()
    neg, pos = (
        labelled.where(F.col("label") == n)
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
        for n in (0, 1)
    )
    return neg.union(pos).distinct()


def build_preference_pairs(examples: DataFrame) -> DataFrame:
    """Build (``winner``, ``loser``) pairs by pairing each example with ``PAIRS_PER_EXAMPLE`` of the other class."""
    rows = examples.orderBy(F.xxhash64("id")).collect()
    neg, pos = ([row.id for row in rows if row.label == n] for n in (0, 1))
    indices = range(max(len(neg), len(pos)) if neg and pos else 0)
    pairs = {
        (pos[i % len(pos)], neg[(i + offset) % len(neg)])
        for i in indices
        for offset in range(PAIRS_PER_EXAMPLE)
    }
    id_type = dict(examples.dtypes)["id"]
    return create_literal_df(
        examples.sparkSession, sorted(pairs), f"winner {id_type}, loser {id_type}"
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-4,
    key: str = "doc_id",
    text: str = "text",
) -> np.ndarray:
    """Fit feature weights by minimizing the logistic loss on up to ``max_pairs`` (``winner``, ``loser``) pairs.

    Pairs with a null or unknown id are dropped. Features are averaged for ids with multiple texts.
    If there are no pairs, all weights are zero.
    """
    pairs = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    ids = pairs.select(F.explode(F.array("winner", "loser")).alias("id"))
    train = docs.select(
        F.col(quote_identifier(key)).alias("id"), text_or_empty(text).alias("text")
    )
    train = train.join(F.broadcast(ids), "id", "left_semi")
    features = compute_text_metrics(
        F.col("text"),
        lambda texts: [list(extract_text_features(texts))],
        "features array<double>",
    )
    n_features = extract_text_features(Texts(b"", np.zeros(1, int))).shape[1]
    means = (
        with_struct_fields(train, features)
        .groupBy("id")
        .agg(*(F.avg(F.col("features")[i]) for i in range(n_features)))
    )
    table = means.toArrow()
    matrix = np.column_stack(table.columns[1:])
    index = {doc_id: i for i, doc_id in enumerate(table["id"].to_pylist())}
    valid_pairs = [
        (index[winner], index[loser])
        for winner, loser in pairs.collect()
        if winner in index and loser in index
    ]
    winners, losers = np.array(valid_pairs, int).reshape(-1, 2).T
    return _fit_logistic_weights(matrix[winners] - matrix[losers], penalty)


def with_strength(
    docs: DataFrame, weights: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add a ``strength`` column computed from the text alone. Null and empty texts are scored too."""

    def compute_strength(texts: Texts) -> list[np.ndarray]:
        return [
            np.clip(
                (extract_text_features(texts) * weights).sum(axis=1),
                -MAX_STRENGTH,
                MAX_STRENGTH,
            )
        ]

    return with_struct_fields(
        docs,
        compute_text_metrics(text_or_empty(text), compute_strength, "strength double"),
    )


def estimate_low_quality_fraction(
    ranked: DataFrame, examples: DataFrame, key: str = "doc_id"
) -> float:
    """Estimate the fraction of ``ranked`` rows that would be labelled 0, for use as the threshold quantile.

    The examples from ``sample_labelled_examples`` give the class likelihood ratio at each strength. The fraction is
    the maximum-likelihood mixture weight, fitted by EM. If the examples have one class, all rows are assigned to it.
    """
    strengths = ranked.select(
        F.col(quote_identifier(key)).alias("id"), "strength"
    ).join(F.broadcast(examples), "id")
    rows = sorted(strengths.groupBy("id", "label").agg(F.avg("strength")).collect())
    neg, pos = (
        np.array([(strength, 1) for _, label, strength in rows if label == n])
        for n in (0, 1)
    )
    if not len(neg) or not len(pos):
        return float(len(neg) > 0)
    balanced = [
        np.resize(samples, (max(len(neg), len(pos)), 2)) for samples in (pos, -neg)
    ]
    slope, intercept = _fit_logistic_weights(np.concatenate(balanced), 1e-6)
    values, counts = _strength_histogram(ranked)
    odds = np.exp(np.clip(slope * values + intercept, -30, 30))
    fraction = 0.5
    for _ in range(200):
        fraction = np.average(
            fraction / (fraction + (1 - fraction) * odds), weights=counts
        )
    return float(fraction)


def classify(ranked: DataFrame, quantile: float, pass_score: float = 0.5) -> DataFrame:
    """Add ``score`` (between 0 and 1) and ``predicted`` (0 for the bottom ``quantile`` of rows by strength, else 1).

    The score increases with strength and equals ``pass_score`` at the threshold. The threshold falls between
    histogram bins of width ``QUANTILE_STEP``, so tied rows get the same prediction.
    """
    values, counts = _strength_histogram(ranked)
    threshold = 0.0
    if len(values):
        bin_edges = np.concatenate(
            [[values[0] - 1], (values[:-1] + values[1:]) / 2, [values[-1] + 1]]
        )
        threshold = bin_edges[
            np.abs(np.cumsum([0, *counts]) - quantile * counts.sum()).argmin()
        ]
    score = 1 / (
        1
        + F.exp(
            float(threshold)
            - F.col("strength")
            - math.log(pass_score / (1 - pass_score))
        )
    )
    return ranked.withColumns(
        {"score": score, "predicted": (score >= pass_score).cast("int")}
    )


def _strength_histogram(ranked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the binned strengths in ascending order, and their counts. ``MAX_STRENGTH`` bounds the number of bins."""
    rows = sorted(
        ranked.groupBy(F.round(F.col("strength") / QUANTILE_STEP).cast("long"))
        .count()
        .collect()
    )
    bins, counts = np.array(rows, int).reshape(-1, 2).T
    return bins * QUANTILE_STEP, counts


def _fit_logistic_weights(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the mean of ``log(1 + exp(-difference @ weights))`` plus a ridge penalty, using Newton's method."""
    n_rows = max(len(differences), 1)
    n_features = differences.shape[1]
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - differences.T @ error_prob / n_rows
        hessian = (
            differences.T * error_prob * (1 - error_prob)
        ) @ differences / n_rows + penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + math.sqrt(max(step @ gradient, 0)))
        if np.abs(step).max() < 1e-9:
            break
    return weights
