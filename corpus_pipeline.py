"""Pipeline that filters, deduplicates, decontaminates and weights raw documents to build a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns. Every stage accepts
empty tables, nulls in any column, duplicate rows and extra columns with arbitrary names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontamination, jaccard_join, mixing, quality_rules, repeats
from riskframe.llm.frames import temp_tables
from riskframe.llm.queries import SOURCE_WEIGHTS
from riskframe.session import new_scratch_path
from riskframe.sources.tables import read_input, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, null and repetitive texts, and outliers relative to the documents labelled as high quality."""
    trusted_labels = read_input(spark, sf_dir, "labels").where("quality = 1")
    return quality_rules.filter_by_rules(
        docs, quality_rules.fit_to_trusted_ids(docs, trusted_labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates. Rows with no words or no id are kept."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes, keeping the first occurrence, and drop documents left empty."""
    deduped = repeats.strip_repeats(docs, min_bytes=100)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null text are kept."""
    matches = decontamination.benchmark_matches(
        docs, read_input(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per copy in the weighted mix, numbered by ``copy_no``. Texts with no words are excluded."""
    return mixing.apply_mix(docs, mixing.plan_cyclic_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to shared storage; only the final one is retained."""
    *cleaning_stages, (_, last_stage) = STAGES
    with temp_tables(spark, "corpus-stages") as store:
        docs = read_input(spark, sf_dir, "documents")
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return write_table(
            last_stage(spark, docs, sf_dir), new_scratch_path(spark, "corpus")
        )
