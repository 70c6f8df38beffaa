"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words score positive and tags negative. The magnitude depends on how often tokens with the same name
and zone are content in labelled pages. A single pass then finds the span with the highest total score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import text_or_empty
from riskframe.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    INLINE_TAGS,
    INSET,
    LINK_WORDS,
    MAIN,
    PLAIN,
    WORDS,
    Token,
    tokenize,
)

MAX_TRAINING_PAGES = 20_000
MAX_FEATURES = 5_000

_PRIOR_TOKENS = 20
_TAG_COST = 3.0
_MIN_WEIGHT = 0.001
# Zone features: _CONTENT is the <article> or <main> region; _UNMARKED is used for pages that have neither.
_CONTENT, _UNMARKED = "content", "unmarked"


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts from labelled pages, keyed by (name, zone)."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, name: str, zone: str) -> float:
        """Return the score of one word or tag. Rare features are smoothed towards a prior."""
        is_word = name in (WORDS, LINK_WORDS)
        priors = {
            _CONTENT: 1.0,
            INSET: float(not is_word),
            _UNMARKED: 0.2 if name == LINK_WORDS else 0.7,
        }
        n_content, n_tokens = self.counts.get((name, zone), (0, 0))
        content_prob = (n_content + _PRIOR_TOKENS * priors.get(zone, 0.0)) / (
            n_tokens + _PRIOR_TOKENS
        )
        return (
            max(content_prob, _MIN_WEIGHT)
            if is_word
            else -max(_TAG_COST * (1 - content_prob), _MIN_WEIGHT)
        )


def fit_token_weights(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, html: str = "html"
) -> TokenWeights:
    """Fit token weights on a sample of about ``max_pages`` pages, using <article> and <main> wrappers as labels.

    Each labelled page is counted again with its wrapper ignored, to learn weights for pages without one.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_content, n_total = Counter(), Counter()
        for batch in batches:
            for page in batch[0]:
                for feature, is_content, n_tokens in _label_tokens(
                    tokenize(page.as_py())
                ):
                    n_content[feature] += is_content * n_tokens
                    n_total[feature] += n_tokens
        rows = [
            dict(name=name, zone=zone, content=n_content[name, zone], seen=n)
            for (name, zone), n in n_total.items()
        ]
        yield from pa.Table.from_pylist(rows).to_batches()

    sample = pages.select(text_or_empty(html).alias("html"))
    sample = sample.where(
        F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < max_pages
    )
    partial_counts = sample.mapInArrow(
        count_features, "name string, zone string, content long, seen long"
    )
    totals = partial_counts.groupBy("name", "zone").agg(
        F.sum("content"), F.sum("seen").alias("seen")
    )
    top_features = (
        totals.orderBy(F.desc("seen"), "name", "zone").limit(MAX_FEATURES).collect()
    )
    return TokenWeights(
        {
            (name, zone): (n_content, n_total)
            for name, zone, n_content, n_total in top_features
        }
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to each row independently. Null pages give an empty string."""

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py(), weights) for page in batch),
            pa.string(),
            size=len(batch),
        )

    return pages.withColumn("text", extract.asNondeterministic()(text_or_empty(html)))


def main_text(page: str, weights: TokenWeights) -> str:
    """Return the text of a page's highest-scoring span, excluding embedded boilerplate such as ads.

    Character references are decoded, and blocks and the words within them are joined by single spaces.
    """
    tokens = tokenize(page)
    zones = _zone_feature_map(tokens)
    scores = {
        (name, zone): weights.weight(name, zones[zone])
        for name, zone in {token[:2] for token in tokens}
    }
    start, end = max_sum_span(
        scores[token[:2]] * _token_size(token) for token in tokens
    )
    parts = []
    for name, zone, text in tokens[start:end]:
        if not text:
            parts.append("" if name in INLINE_TAGS else " ")
        elif zone not in (FURNITURE, INSET):
            parts.append(text)
    return " ".join("".join(parts).split())


def max_sum_span(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, end) of the first maximum-sum span (Kadane's algorithm). It is empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
    return best_span


def _token_size(token: Token) -> int:
    return len(token.text.split()) if token.text else 1


def _zone_feature_map(tokens: list[Token]) -> dict[str, str]:
    zones_with_text = {token.zone for token in tokens if token.text.strip()}
    content_zone = next(
        (zone for zone in (ARTICLE, MAIN) if zone in zones_with_text), None
    )
    defaults = dict.fromkeys(
        (PLAIN, MAIN, ARTICLE), PLAIN if content_zone else _UNMARKED
    )
    return {**defaults, FURNITURE: FURNITURE, INSET: INSET, content_zone: _CONTENT}


def _label_tokens(tokens: list[Token]) -> Iterator[tuple[tuple[str, str], bool, int]]:
    """Yield (feature, label, size) for each token of a labelled page, both with and without its content wrapper."""
    zones = _zone_feature_map(tokens)
    if zones[PLAIN] == _UNMARKED:
        return
    for token in tokens:
        zone, size = zones[token.zone], _token_size(token)
        is_content = zone == _CONTENT or (zone == INSET and not token.text)
        yield (token.name, zone), is_content, size
        if zone in (_CONTENT, PLAIN):
            yield (token.name, _UNMARKED), is_content, size
