import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import quality_ranker
from riskframe.llm.queries import score_quality
from riskframe.llm.texts import Texts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_low_quality_text,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, pairwise_auc

LABELS = "doc_id long, quality int"
PAIRS = "winner long, loser long"


def classify_documents(docs_df, labels_df):
    examples = quality_ranker.sample_labelled_examples(
        labels_df, "quality", max_examples=30
    )
    weights = quality_ranker.fit_ranker(
        docs_df, quality_ranker.build_preference_pairs(examples)
    )
    ranked_df = quality_ranker.with_strength(docs_df, weights)
    return quality_ranker.classify(
        ranked_df, quality_ranker.estimate_low_quality_fraction(ranked_df, examples)
    )


def test_strength_difference_equals_log_odds_of_winning(spark):
    texts = [generate_text(1, 80), generate_low_quality_text(0, 80)]
    pairs_df = create_documents_df(
        spark, [(0, 1)] * 3 + [(1, 0), (0, None), (0, 99)], PAIRS
    )
    weights = quality_ranker.fit_ranker(
        create_documents_df(spark, enumerate(texts)), pairs_df, penalty=1e-9
    )
    winner_strength, loser_strength = (
        quality_ranker.extract_text_features(Texts.of(pa.array(texts))) @ weights
    )
    assert winner_strength - loser_strength == pytest.approx(np.log(3), abs=1e-5)


def test_classify_thresholds_at_quantile_without_splitting_ties(spark):
    ranked_df = create_documents_df(
        spark,
        enumerate([-3.0, -1.0, 0.0, 0.0, 0.0, 0.0, 2.0, 4.0]),
        "doc_id long, strength double",
    )
    for quantile, n_low_quality in [(0, 0), (0.25, 2), (0.4, 2), (0.7, 6), (1, 8)]:
        rows = sorted(
            quality_ranker.classify(ranked_df, quantile, pass_score=0.3).collect()
        )
        assert [row.predicted for row in rows] == [0] * n_low_quality + [1] * (
            8 - n_low_quality
        )
        assert all(
            0 < row.score < 1 and row.predicted == (row.score >= 0.3) for row in rows
        )


def test_ranker_fit_on_balanced_sample_classifies_imbalanced_corpus_with_edge_cases(
    spark,
):
    rows = [
        (seed, (generate_text if seed % 5 else generate_low_quality_text)(seed, 100))
        for seed in range(400)
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + rows[:2]
    labels = [(seed, int(seed % 5 > 0)) for seed in range(200)] + [
        (None, 1),
        (3, None),
        (1, 1),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows + edge_case_rows),
        "id",
        "label",
        "strength",
        "score",
    )
    predictions = classify_documents(
        docs_df, create_documents_df(spark, labels, LABELS)
    ).collect()
    assert len(predictions) == len(rows + edge_case_rows) and all(
        0 <= row.score <= 1 and row.label == "extra" for row in predictions
    )
    held_out_rows = [row for row in predictions if (row.doc_id or 0) >= 200]
    assert (
        np.mean([row.predicted == (row.doc_id % 5 > 0) for row in held_out_rows])
        >= 0.98
    )


def test_empty_labels_pass_all_documents_and_empty_input_returns_no_rows(spark):
    empty_labels_df = create_documents_df(spark, [], LABELS)
    assert_rows(
        classify_documents(
            create_documents_df(spark, [(1, "a"), (2, None)]), empty_labels_df
        ).select("predicted"),
        [(1,), (1,)],
    )
    assert (
        classify_documents(create_documents_df(spark, []), empty_labels_df).collect()
        == []
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores_df = score_quality(spark, data_dir)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.98
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95

    flipped_labels_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_rows(score_quality(spark, str(tmp_path)), scores_df)
