import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.text_statistics import compute_text_statistics
from riskframe.llm.texts import Texts, iter_text_batches
from tests.llm.samples import EDGE_CASE_TEXTS

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = [
    "a",
    "b",
    "abcdefgh",
    "é",
    "😀",
    "#",
    "\0",
    " ",
    " ",
    "\n",
    "\r",
    "\x0b",
    "\xa0",
    "a b a ",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


def compute_expected_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_statistics(texts):
    batches = iter_text_batches(pa.array(texts, pa.string()))
    actual = [
        row
        for batch in batches
        for row in zip(*compute_text_statistics(batch, batch.tokens()))
    ]
    assert actual == [compute_expected_statistics(text or "") for text in texts]


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_statistics_match_python_reference(texts):
    assert_statistics(texts)


def test_statistics_handle_edge_case_texts_across_batches():
    assert_statistics([*EDGE_CASE_TEXTS, "long " * 300_000, *EDGE_CASE_TEXTS])


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_token_hashes_are_consistent_and_collision_free(texts):
    tokens = Texts.of(pa.array(texts, pa.string())).tokens()
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts)
        for word in WORD_PATTERN.findall(text or "")
    ]
    assert tokens.rows.tolist() == [row_index for row_index, _ in expected]
    words = [word for _, word in expected]
    hashes = tokens.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
