"""Text quality statistics that distinguish prose from lists, markup and repetitive text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskframe.llm.texts import LINE_BYTES, WHITE_SPACE, Texts, Tokens, byte_classes

REPEAT_WINDOW = 3

_SYMBOLS = byte_classes(lambda byte: byte in b"#*$%&|<>")
_CHARACTER_STARTS_IN_WORDS = byte_classes(
    lambda byte: byte not in WHITE_SPACE and not 0x80 <= byte < 0xC0
)


class TextStatistics(NamedTuple):
    """Counts with one value per text. Words are delimited by ASCII whitespace.

    - ``word_chars``: code points in words
    - ``n_symbols``: occurrences of ``# * $ % & | < >``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def compute_text_statistics(texts: Texts, words: Tokens) -> TextStatistics:
    """Compute statistics for a batch of texts, given their word tokens."""
    lines = texts.tokens(LINE_BYTES)
    word_offsets = np.searchsorted(
        words.places, np.append(lines.places, len(texts.raw))
    )
    lines = lines.where(np.diff(word_offsets) > 0)

    ngrams = words.grams(REPEAT_WINDOW)
    in_repeated_ngram = np.zeros(len(words.rows), bool)
    in_repeated_ngram[
        ngrams.places[ngrams.repeats()[1], None] + np.arange(REPEAT_WINDOW)
    ] = True
    return TextStatistics(
        texts.tally(words.rows),
        texts.count_bytes(_CHARACTER_STARTS_IN_WORDS),
        texts.count_bytes(_SYMBOLS),
        texts.tally(lines.rows[lines.repeats()[0]]),
        texts.tally(words.rows[in_repeated_ngram]),
    )
