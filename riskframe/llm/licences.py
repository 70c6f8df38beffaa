"""Licence detection by hashing normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, list numbers,
copyright lines and spelling variants are ignored. Everything else must match exactly, so a licence
with one changed word is treated as unknown rather than mistaken for the original.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier
from riskframe.llm.frames import join_on_identity, row_identity, text_or_empty
from riskframe.llm.licence_texts import FULL_TEXTS, LICENCE_NAMES, NOTICE_PREFIXES

# Variant spellings and their canonical forms. Variants in spacing, such as "sub-license", need no entry.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "isation": "ization",
    "ise": "ize",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}

_NON_WORD_CHAR = r"[^\p{L}\p{N}\n]"
_COPYRIGHT_LINE = (
    rf"{_NON_WORD_CHAR}*?(?:copyright *(?:\(c\)|©|\d{{4}}|[\[<{{])|\(c\) *\d{{4}}|©).*"
    rf"(?:\n{_NON_WORD_CHAR}*+all rights reserved)?"
)
_LIST_NUMBER = rf"{_NON_WORD_CHAR}*+(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)] "


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue (``licence``, ``text``) of titled and untitled full texts and one-line notices."""
    entries = list(FULL_TEXTS.items())
    for licence, names in LICENCE_NAMES.items():
        titles = [f"{article}{name}" for name in names for article in ("", "the ")]
        entries.append((licence, f"SPDX-License-Identifier: {licence}"))
        entries += [
            (licence, f"{prefix} {title}")
            for prefix in NOTICE_PREFIXES
            for title in titles
        ]
        entries += [
            (licence, f"{title}\n{FULL_TEXTS[licence]}")
            for title in titles
            if licence in FULL_TEXTS
        ]
    entry_col = F.explode(
        F.from_json(F.lit(json.dumps(entries)), "array<array<string>>")
    ).alias("entry")
    return (
        spark.range(1, numPartitions=1)
        .select(entry_col)
        .selectExpr("entry[0] AS licence", "entry[1] AS text")
    )


def normalize_lines(text: Column) -> Column:
    """Normalize text to the letters and digits used for licence matching, preserving line breaks."""
    stripped = F.regexp_replace(
        F.lower(text), f"(?md)^(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    alphanumeric = F.regexp_replace(
        F.replace(stripped, F.lit("&"), F.lit("and")), f"{_NON_WORD_CHAR}+", ""
    )
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        alphanumeric,
    )


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, the sorted ``licences`` detected, and ``is_licence`` (whether the whole text matches).

    The full text is looked up in ``catalogue`` (``licence``, ``text``), as is each full paragraph and
    line, since a notice in a longer text has its own paragraph or line. A null or empty text has no
    licences. A text listed under several licences matches all of them. Null catalogue entries are ignored.
    """
    catalogue = (
        known_licences(docs.sparkSession) if catalogue is None else catalogue
    ).dropna(subset="licence")
    references = catalogue.select(
        "licence",
        F.replace(normalize_lines(F.col("text")), F.lit("\n")).alias("wording"),
    )
    lookup = (
        references.where("wording != ''")
        .select(F.sha2("wording", 256).alias("digest"), "licence")
        .distinct()
    )

    doc_key = row_identity(key, text).alias("document")
    normalized = docs.select(
        doc_key,
        F.btrim(normalize_lines(text_or_empty(text)), F.lit("\n")).alias("form"),
    )
    segments = F.array_distinct(
        F.concat(F.array("form"), F.split("form", "\n\n+"), F.split("form", "\n"))
    )
    digests = normalized.select(
        "document", F.posexplode(segments).alias("place", "unit")
    ).select(
        "document", "place", F.sha2(F.replace("unit", F.lit("\n")), 256).alias("digest")
    )
    matches = (
        join_on_identity(digests, F.col("digest"), lookup, "inner")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.min("place").alias("place"),
        )
    )
    result = docs.select(doc_key).join(matches, "document", "left")
    return result.selectExpr(
        f"document.id AS {quote_identifier(key)}",
        "coalesce(licences, array()) AS licences",
        "place <=> 0 AS is_licence",
    )
