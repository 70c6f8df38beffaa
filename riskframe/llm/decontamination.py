"""Finding benchmark items inside documents, with built-in functions only.

Each item has a window width, its own length rounded down to one of a few sizes. Documents are
fingerprinted in windows of those widths every few words, and items at every offset, so a copy of an
item always holds a window with the same SimHash as one of the item's. Every window within the Hamming
radius of one becomes a candidate. The passage of the item's exact length around it is then compared
with the item, shingle by shingle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import join_on_identity, row_identity, text_or_empty
from riskframe.llm.simhash import HammingIndex, window_fingerprints
from riskframe.operators.joins import salted_join
from riskframe.operators.skew import find_hot_keys
from riskframe.session import materialize

# Odd, so that no vote on a bit is tied. A longer item is indexed by all its stretches of the last width.
WINDOW_WIDTHS = (1, 3, 5, 7, 11, 15, 23, 31, 47)
MAX_STRIDE = 4
INDEX_ROWS = 1_000_000


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    index: HammingIndex = HammingIndex(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The best passage for each document and each item of ``benchmark`` (``item_id``, ``text``) found in it.

    Returns ``document`` (a struct of its ``id`` and a hash of its ``content``), ``item_id``, the
    passage's ``first_word`` from 0 and ``n_words``, and its ``similarity``: the share of the item's
    shingle weight that the passage holds. A shingle weighs less the more items have it, so a template
    that many items share counts for little.

    Words are runs of letters and digits in lower case. An item of fewer than ``shingle_words`` words
    must occur whole, and texts without words match nothing. Repeated rows and items are reported once,
    null ids like any other, and of equally good passages the first.
    """
    items = benchmark.select(
        "item_id", _split_words(text_or_empty("text")).alias("words")
    ).where("size(words) > 0")
    items = materialize(items.distinct().withColumn("item", F.xxhash64("words")))
    distinct_items = items.select("item", "words").distinct()
    texts = docs.select(
        row_identity(key, text).alias("document"), text_or_empty(text).alias("text")
    )
    worded = [F.col("document"), _split_words(F.col("text")).alias("words")]

    candidates = materialize(
        _find_candidate_passages(texts.select(*worded), distinct_items, index)
    )
    suspects = join_on_identity(
        texts, F.col("document"), candidates.select("document").distinct(), "left_semi"
    )
    places = candidates.groupBy("document").agg(
        F.expr("collect_list((item, first_word, n_words)) AS places")
    )
    passages = (
        suspects.join(places, "document")
        .select(*worded, "places")
        .selectExpr("*", "inline_outer(places)")
    )
    passages = passages.withColumn(
        "words", F.expr("slice(words, first_word + 1, n_words)")
    ).drop("places")
    passages = passages.withColumn(
        "found", _hash_shingles(F.col("words"), shingle_words)
    ).drop("words")

    held = "aggregate(weighted, 0D, (sum, entry) -> sum + IF(array_contains(found, entry.shingle), entry.weight, 0))"
    whole = "aggregate(weighted, 0D, (sum, entry) -> sum + entry.weight)"
    weights = _weighted_shingles(distinct_items, shingle_words)
    scored = salted_join(
        passages, weights, ["item"], "inner", find_hot_keys(candidates, ["item"])
    )
    best = scored.groupBy("document", "item", "n_words").agg(
        F.expr(
            f"max(named_struct('similarity', {held} / {whole}, 'earliness', -first_word)) AS best"
        )
    )
    verified = best.where(F.col("best.similarity") >= threshold).join(
        items.select("item", "item_id"), "item"
    )
    return verified.selectExpr(
        "document",
        "item_id",
        "-best.earliness AS first_word",
        "n_words",
        "best.similarity",
    )


def flag_contaminated(
    docs: DataFrame, matches: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``contaminated``, the number ``n_items`` of ``benchmark_matches``, and their best ``similarity`` or 0."""
    summary = matches.groupBy("document").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = join_on_identity(docs, row_identity(key, text), summary)
    filled = flagged.withColumns(
        {name: F.zeroifnull(name) for name in ("n_items", "similarity")}
    )
    return filled.withColumn("contaminated", F.col("n_items") > 0)


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows that have none of the ``benchmark_matches``."""
    return join_on_identity(
        docs,
        row_identity(key, text),
        matches.select("document").distinct(),
        "left_anti",
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}\p{M}]+"), "")


def _hash_shingles(words: Column, n_words: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - n_words, F.lit(0)))
    return F.array_distinct(
        F.transform(
            starts,
            lambda at: F.xxhash64(*(F.get(words, at + n) for n in range(n_words))),
        )
    )


def _weighted_shingles(items: DataFrame, n_words: int) -> DataFrame:
    """Each item's distinct shingles, weighted by their inverse frequency among the items."""
    shingles = items.select(
        "item", F.explode(_hash_shingles(F.col("words"), n_words)).alias("shingle")
    )
    weights = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    weighted = salted_join(shingles, weights, ["shingle"], "inner")
    return weighted.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("weighted")
    )


def _find_candidate_passages(
    documents: DataFrame, items: DataFrame, index: HammingIndex
) -> DataFrame:
    """The passages that hold a window near one of an item's: ``document``, ``item``, ``first_word``, ``n_words``.

    The index is broadcast, so windows are never shuffled. One of more than ``INDEX_ROWS`` rows is cut
    into parts of that size, and each part takes a scan of the corpus.
    """
    lengths = [
        length for (length,) in items.select(F.size("words")).distinct().collect()
    ] or [1]
    stride = min(max(min(lengths) // 3, 1), MAX_STRIDE)
    widths = sorted(
        {
            max(width for width in WINDOW_WIDTHS if width + stride <= length + 1)
            for length in lengths
        }
    )

    size_class = " + ".join(
        f"int({width + stride} <= size(words) + 1)" for width in widths
    )
    sized = items.selectExpr(
        "item", "size(words) AS n_words", f"{size_class} - 1 AS size_class", "words"
    )
    stretches = materialize(
        window_fingerprints(sized, widths, 1)
        .where(F.col("start") + F.lit(widths)[F.col("size_class")] <= F.col("n_words"))
        .selectExpr(
            "item",
            "n_words",
            "size_class",
            "start AS offset",
            "fingerprints[size_class] AS indexed",
        )
    )
    flips = index.flips()
    n_parts = max(
        math.ceil(stretches.count() * index.n_blocks * len(flips) / INDEX_ROWS), 1
    )
    keys = ", ".join(index.probe_keys("indexed", "size_class"))
    entries = stretches.selectExpr("*", f"explode(array({keys})) AS key")
    entries = entries.withColumn("flip", F.explode(F.lit(flips))).withColumn(
        "key", F.expr("key ^ flip")
    )

    keys = ", ".join(
        key
        for n in range(len(widths))
        for key in index.probe_keys(f"fingerprints[{n}]", str(n))
    )
    probes = window_fingerprints(documents, widths, stride).selectExpr(
        "*", f"explode(array({keys})) AS key"
    )
    parts = (
        entries.where(f"pmod(xxhash64(item, offset), {n_parts}) = {part}")
        for part in range(n_parts)
    )
    near = reduce(
        DataFrame.union, (probes.join(F.broadcast(part), "key") for part in parts)
    )
    return (
        near.where(f"bit_count(fingerprints[size_class] ^ indexed) <= {index.radius}")
        .selectExpr(
            "document", "item", "greatest(start - offset, 0) AS first_word", "n_words"
        )
        .distinct()
    )
