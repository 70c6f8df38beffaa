"""Tokenize HTML into a flat sequence of tags and text, each labelled with its page zone."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

# Zones: outside any classified element, inside <main>, inside <article>, boilerplate (menus, ads, etc.), and
# boilerplate nested in an article.
PLAIN = "plain"
MAIN = "main"
ARTICLE = "article"
FURNITURE = "furniture"
INSET = "inset"
WORDS, LINK_WORDS = "#words", "#link words"

# Inline elements do not break a block of text; void elements have no end tag.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Elements that some sites use to wrap the whole page, even when their names suggest boilerplate.
_WRAPPER_TAGS = frozenset(("div", "form", "section"))

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Skip names such as "has-sidebar", which describe nearby content rather than the element itself.
_NAME_PATTERN = re.compile(r"(?<![\w-])(?!(?:has|no|with|tag|category)[-_])[\w-]+")


class Token(NamedTuple):
    """A start or end tag with its element ``name``, or decoded ``text`` with the name ``WORDS`` or ``LINK_WORDS``."""

    name: str
    zone: str
    text: str = ""


def tokenize(page: str) -> list[Token]:
    """Tokenize any string as HTML in linear time, skipping comments, scripts, styles and the title.

    An end tag also closes any unclosed elements nested inside it. Unmatched end tags close nothing.

    Some pages are wrapped entirely in a form or a div with a name like "layout-sidebar". If no non-link text
    remains outside boilerplate, the page is rescanned with the first headline's wrappers treated as plain.
    """
    tokens, wrappers = _scan(page, ())
    is_empty = not any(
        name == WORDS and zone not in (FURNITURE, INSET) and text.strip()
        for name, zone, text in tokens
    )
    return _scan(page, wrappers)[0] if wrappers and is_empty else tokens


def _scan(page: str, plain_offsets: Container[int]) -> tuple[list[Token], set[int]]:
    """Return the tokens and the headline's wrapper offsets. Tags at ``plain_offsets`` inherit their parent's zone."""
    tokens, position, wrappers = [], 0, None
    open_tags = [Token("", PLAIN)]
    offsets = [0]
    n_open = Counter()

    def add_text(end: int) -> None:
        if position < end:
            tokens.append(
                Token(
                    LINK_WORDS if n_open["a"] else WORDS,
                    open_tags[-1].zone,
                    _decode(page[position:end]),
                )
            )

    for markup in _MARKUP.finditer(page):
        add_text(markup.start())
        position = markup.end()
        _, is_end, name, attrs = markup.groups()
        if name is None:
            continue
        name = name.lower()
        parent_zone = open_tags[-1].zone
        tag = Token(
            name,
            (
                parent_zone
                if is_end or position in plain_offsets
                else _classify_zone(name, attrs, parent_zone)
            ),
        )
        if (
            name == "h1"
            and wrappers is None
            and (n_open["article"] or n_open["form"] and not n_open["header"])
        ):
            wrappers = {
                offset
                for offset, ancestor in zip(offsets, open_tags)
                if ancestor.name in _WRAPPER_TAGS
            }
        if is_end and n_open[name]:
            while (tag := open_tags.pop()).name != name:
                n_open[tag.name] -= 1
            n_open[name] -= 1
            del offsets[len(open_tags) :]
        elif not is_end and name not in _VOID_TAGS and not attrs.endswith("/"):
            open_tags.append(tag)
            offsets.append(position)
            n_open[name] += 1
        tokens.append(tag)
    add_text(len(page))
    return tokens, wrappers or set()


def _decode(text: str) -> str:
    """Decode character references, first truncating long numeric ones to avoid Python's integer digit limit."""
    return (
        html.unescape(re.sub(r"&#0*(\d{8})\d+", r"&#\1", text)) if "&" in text else text
    )


def _classify_zone(name: str, attrs: str, parent_zone: str) -> str:
    if name in ("html", "body"):
        return parent_zone
    if name == "main" and parent_zone != ARTICLE:
        return MAIN
    if parent_zone in (FURNITURE, INSET):
        return parent_zone
    is_article_header = name == "header" and parent_zone == ARTICLE
    if (name in _BOILERPLATE_TAGS and not is_article_header) or (
        attrs and _has_boilerplate_name(name, attrs)
    ):
        return INSET if parent_zone == ARTICLE else FURNITURE
    return ARTICLE if name == "article" else parent_zone


def _has_boilerplate_name(element: str, attrs: str) -> bool:
    """Check whether any word in a class, id or role name is a boilerplate keyword.

    Articles require a full-name match, because their names often describe state, as in "comments-open".
    """
    names = _NAME_PATTERN.findall(
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attrs.lower()))
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        names if element == "article" else re.findall("[a-z]+", " ".join(names))
    )
