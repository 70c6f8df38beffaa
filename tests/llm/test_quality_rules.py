import math

import pytest

from riskframe.llm.quality_rules import (
    PRIOR_COUNT,
    apply_rules,
    fit_log_ratios,
    fit_to_trusted_ids,
    filter_by_rules,
)
from riskframe.llm.queries import evaluate_quality_rules
from riskframe.llm.queries_sql import TEXT_STATISTICS
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_low_quality_text,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw_df = create_documents_df(spark, [(1, "Good day"), (2, "good!!")])

    def compute_log_ratio(trusted_count, raw_count):
        return math.log((trusted_count + PRIOR_COUNT) / (raw_count / 2 + PRIOR_COUNT))

    scored_df = apply_rules(
        raw_df, fit_log_ratios(raw_df.where("doc_id = 1"), raw_df)
    ).select("doc_id", "log_ratio")
    assert_rows(
        scored_df,
        [
            (
                doc_id,
                (compute_log_ratio(1, 2) + 2 * compute_log_ratio(2 - doc_id, 1)) / 3,
            )
            for doc_id in (1, 2)
        ],
    )


def test_keeps_unlabelled_prose_and_rejects_low_quality_text_missed_by_base_rules(
    spark,
):
    docs_df = create_documents_df(
        spark,
        [
            (
                seed,
                (generate_low_quality_text if seed >= 260 else generate_text)(
                    seed, 120
                ),
            )
            for seed in range(300)
        ],
    )
    scored_rows = apply_rules(
        docs_df, fit_to_trusted_ids(docs_df, docs_df.where("doc_id < 100"))
    ).collect()
    assert sorted(row.doc_id for row in scored_rows if row.kept) == list(range(260))
    assert sum(not row.base_failed and not row.kept for row in scored_rows) >= 20


def test_handles_edge_case_rows_with_empty_trusted_corpus(spark):
    valid_rows = [
        (None, generate_text(1, 50)),
        (20, generate_text(2, 60_000)),
        (21, generate_text(3, 80)),
        (21, generate_text(3, 80)),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), (30, generate_text(1, 49)), *valid_rows],
        ),
        "kept",
        "count",
    )
    log_ratios = fit_log_ratios(docs_df.where("false"), docs_df)
    assert not log_ratios.any()
    assert_rows(
        filter_by_rules(docs_df, log_ratios),
        [(*row, *["extra"] * 4) for row in valid_rows],
    )
    null_text_df = apply_rules(docs_df, log_ratios).where("text IS NULL")
    assert_rows(
        null_text_df.select("n_words", "log_ratio", "base_failed", "kept"),
        [(0, 0.0, True, False)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert apply_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []


def test_query_matches_reference_sql_and_labels(spark, data_dir, duck):
    scored_df = evaluate_quality_rules(spark, data_dir)
    assert_matches_sql(scored_df.drop("kept", "log_ratio"), duck, TEXT_STATISTICS)
    labelled_df = scored_df.where("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[
        0
    ] == pytest.approx(1, abs=0.01)
