import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.html_tokens import LINK_WORDS, WORDS
from riskframe.llm.main_text import (
    TokenWeights,
    max_sum_span,
    extract_main_text,
    fit_token_weights,
    main_text,
)
from riskframe.llm.queries import extract_page_texts
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    with_clashing_columns,
    generate_words,
)
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, html string"


def generate_page(seed, wrapper_tag):
    """Return a page and its main text. No tag or class name marks the menu, teaser or footer as boilerplate."""
    blocks = [
        generate_text(seed + index / 8, length)
        for index, length in enumerate((5, 60, 3, 40))
    ]
    menu = "".join(
        f"<li><a href='/{word}'>{word}</a></li>"
        for word in generate_words(seed + 0.9, 6)
    )
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    teaser = f"<div><span>{generate_text(seed + 0.8, 8)}</span></div>"
    return (
        f"<body><ul>{menu}</ul>{teaser}<{wrapper_tag}>{article}</{wrapper_tag}>{teaser}</body>",
        " ".join(blocks),
    )


@given(st.lists(st.integers(-5, 5), max_size=15))
@settings(deadline=None)
def test_max_sum_span_matches_brute_force(scores):
    start, end = max_sum_span(scores)
    indices = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[low:high]) for low in indices for high in indices
    )


def test_extracts_only_article_text():
    filler = generate_text(1, 200)
    page = f"""<!DOCTYPE html><HTML><head><title>{filler}</title><style>p > a {{}}</style></head>
        <body class="sidebar"><header>{filler}</header><div id=cookie-notice>{filler}</div>
        <div class="page has-sidebar"><main>
        <ARTICLE class="post comments-open"><header><h1>Fish &amp; chips</h1></header>
        <p title="a > b">Un<b>believ</b>ably \n good,<br>1 < 2 &lt;b&gt; &#233;&#x1F600;<!-- <p>no</p> -->
        <div class="ad-slot"><p>{filler}</div><script>let end = "</article>";</script>
        <ul><li>See <a href=/x>this</a>.<li>End</ul><form><label>{filler}</label></form></ARTICLE>
        <section id="comments"><article><p>{filler}</p></article></section></main>
        <aside>{filler}</aside></div><div>{filler}</div><footer>{filler}"""
    assert (
        main_text(page, TokenWeights())
        == "Fish & chips Unbelievably good, 1 < 2 <b> é😀 See this. End"
    )


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "</p>", "<b><i></u>", "&#1"],
)
def test_malformed_markup_is_parsed_in_linear_time(piece):
    assert main_text(f"<p>first words</p>{piece * 50_000}{'9' * 5_000}", TokenWeights())


def test_weights_from_labelled_pages_generalize_to_unlabelled_pages(spark):
    labelled = create_documents_df(
        spark,
        [(seed, generate_page(seed, "article")[0]) for seed in range(300)],
        PAGE_SCHEMA,
    )
    weights = fit_token_weights(labelled, max_pages=150)
    assert all(
        (weights.weight(name, zone) > 0) == (name in (WORDS, LINK_WORDS))
        for name, zone in weights.counts
    )
    unseen = [generate_page(seed, "div") for seed in range(1000, 1020)]
    assert all(main_text(page, weights) == text for page, text in unseen)
    assert not any(main_text(page, TokenWeights()) == text for page, text in unseen)


def test_handles_edge_cases_and_empty_table(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "just\ttext"),
        (3, "<p></p>"),
        (3, "<p></p>"),
        (4, f"<article>{long_text}"),
    ]
    pages = with_clashing_columns(
        create_documents_df(spark, rows, PAGE_SCHEMA), "text", "name"
    )
    extracted = extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "text"
    )
    assert_rows(
        extracted,
        [(1, ""), (2, ""), (None, "just text"), (3, ""), (3, ""), (4, long_text)],
    )
    empty_df = create_documents_df(spark, [], PAGE_SCHEMA)
    assert extract_main_text(empty_df, fit_token_weights(empty_df)).collect() == []


def test_query_returns_article_text_for_each_page(spark, data_dir, duck):
    expected = []
    for page_id, url, page in duck.sql(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(extract_page_texts(spark, data_dir), expected)


@pytest.mark.parametrize(
    "layout",
    [
        '<form id="page">{menu}<div>{story}</div>{aside}</form>',
        '<form id="page"><header><h1>Site</h1></header>{menu}<article>{story}</article>{aside}</form>',
        '<a href="#top">Skip</a>{menu}<div class="layout-sidebar"><article>{story}</article>{aside}</div>',
    ],
)
def test_full_page_wrapper_is_not_treated_as_boilerplate(layout):
    page = layout.format(
        menu='<nav><a href="/">Home</a></nav>',
        story="<h1>The ferry runs again</h1><p>It left the harbour at noon with all its seats taken.</p>",
        aside='<div class="sidebar"><p>More news from the coast</p></div><form>Search this site</form>',
    )
    weights = TokenWeights({(name, "unmarked"): (1000, 1000) for name in ("h1", "p")})
    assert (
        main_text(page, weights)
        == "The ferry runs again It left the harbour at noon with all its seats taken."
    )


def test_teaser_with_headline_is_treated_as_boilerplate():
    teaser = '<div class="sidebar"><article><h1>Elsewhere</h1><p>A much longer teaser for other news</p></article></div>'
    assert (
        main_text(f"{teaser}<article><p>Short news</p></article>", TokenWeights())
        == "Short news"
    )
    assert main_text(f"<aside>{teaser}</aside>", TokenWeights()) == ""
