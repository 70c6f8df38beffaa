"""Queries that run each corpus operator on a full input table. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontamination, mixing, quality_ranker, quality_rules
from riskframe.llm.jaccard_join import similarity_components
from riskframe.llm.licences import scan_licences
from riskframe.llm.main_text import extract_main_text, fit_token_weights
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.text_statistics import TextStatistics
from riskframe.llm.url_filter import ALLOW, BLOCK, classify_urls
from riskframe.llm.warc import list_archived_pages, write_warc
from riskframe.llm.warc_reader import read_warc
from riskframe.session import create_literal_df, materialize
from riskframe.sources.folders import ScratchFolder
from riskframe.sources.tables import read_input

PASS_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a ranker trained on an 80% split of the labels; the rest are ``held_out``."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = materialize(
        quality_ranker.sample_labelled_examples(labels.where(~is_held_out), "quality")
    )
    weights = quality_ranker.fit_ranker(
        docs, quality_ranker.build_preference_pairs(examples)
    )
    ranked = materialize(
        quality_ranker.with_strength(docs, weights).select("doc_id", "strength")
    )
    scored = quality_ranker.classify(
        ranked,
        quality_ranker.estimate_low_quality_fraction(ranked, examples),
        PASS_SCORE,
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences in each document as one SPDX expression, or null if none are found."""
    scanned = scan_licences(read_input(spark, data_dir, "documents"))
    licence = F.nullif(F.array_join("licences", " AND "), F.lit(""))
    return scanned.select(
        "doc_id",
        licence.alias("licence"),
        F.size("licences").alias("n_licences"),
        "is_licence",
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_input(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using token weights fitted on pages with article markup."""
    pages = read_input(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and similarity."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(
        docs, decontamination.benchmark_matches(docs, benchmark)
    )
    return flagged.select("doc_id", "contaminated", "n_items", "similarity")


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words ``taken`` per document for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    plan = mixing.plan_cyclic_mix(
        read_input(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return plan.selectExpr(
        "document.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the archived pages."""
    with ScratchFolder(spark, "warc") as temp_dir:
        write_warc(read_input(spark, data_dir, "pages"), temp_dir.path)
        archived = list_archived_pages(read_warc(spark, temp_dir.path))
    return archived.withColumns(
        {name: F.col(name).cast("long") for name in ("page_id", "refers_to")}
    ).drop("url")


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated = quality_rules.apply_rules(
        docs, quality_rules.fit_to_trusted_ids(docs, labels.where("quality = 1"))
    )
    return evaluated.select(
        "doc_id", *TextStatistics._fields, "base_failed", "kept", "log_ratio"
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes and return each document's removal counts and output digest."""
    deduplicated = remove_repeats(
        read_input(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=100
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, using three-word shingles and a Jaccard threshold of 0.9."""
    return similarity_components(
        read_input(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
