"""Check the accuracy and invariants of the training queries, since they have no exact expected output."""

import inspect
import math

import numpy as np
import pytest

from riskframe.queries import training, trials
from riskframe.queries.features import feature_table_job
from tests import brute_force
from tests.support import pairwise_auc


@pytest.fixture(scope="module")
def applicants(duck):
    pdf = (
        duck.sql("SELECT sk_id_curr, target, ext_risk_2 FROM application_train")
        .df()
        .set_index("sk_id_curr")
    )
    return pdf.assign(
        fold=pdf.index.map(brute_force.folds(pdf.index.tolist())),
        outside=pdf.ext_risk_2.fillna(-1),
    )


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    return lambda query: query(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def job_scores(result_of):
    return (
        result_of(trials.train_job)
        .query("origin == 'train'")
        .set_index("sk_id_curr", drop=False)
    )


def compute_auc_gain_over_external_score(pdf, score_col, applicants):
    assert (
        pdf[score_col].between(0, 1, inclusive="neither").all()
        and pdf.sk_id_curr.is_unique
    )
    assert pdf.target.tolist() == applicants.target[pdf.sk_id_curr].tolist()
    return pairwise_auc(pdf.target, pdf[score_col]) - pairwise_auc(
        pdf.target, applicants.outside[pdf.sk_id_curr]
    )


def assert_same_scores(pdf, score_col, job_scores):
    np.testing.assert_allclose(
        pdf[score_col], job_scores.score[pdf.sk_id_curr], atol=1e-9
    )


def test_out_of_fold_scores_cover_each_applicant_once_and_meet_auc_threshold(
    job_scores, applicants
):
    assert job_scores.fold.to_dict() == applicants.fold.to_dict()
    assert compute_auc_gain_over_external_score(job_scores, "score", applicants) > -0.08


def test_model_outperforms_best_external_score_on_large_dataset(spark, large_dir):
    ext_df = (
        spark.read.parquet(f"{large_dir}/application_train.parquet")
        .select("sk_id_curr", "ext_risk_2")
        .fillna(-1)
    )
    scores = (
        trials.train_job(spark, large_dir)
        .where("origin = 'train'")
        .join(ext_df, "sk_id_curr")
        .toArrow()
    )
    assert len(scores) >= 20_000
    assert pairwise_auc(scores["target"], scores["score"]) > pairwise_auc(
        scores["target"], scores["ext_risk_2"]
    )


def test_training_queries_default_to_full_boosting_rounds():
    for name, _ in inspect.getmembers(trials, inspect.isfunction):
        assert (
            inspect.signature(getattr(training, name))
            .parameters["settings"]
            .default.rounds
            == 3000
        )


def test_repeated_cross_validation_returns_folds_and_auc_per_seed(
    result_of, job_scores, applicants
):
    by_seed = dict(
        list(
            result_of(trials.repeated_cross_validation)
            .sort_values("sk_id_curr")
            .groupby("seed")
        )
    )
    assert_same_scores(by_seed[123456], "target_oof", job_scores)
    assert len({tuple(pdf.fold) for pdf in by_seed.values()}) == 3
    for pdf in by_seed.values():
        assert pdf.pooled_auc.unique() == pytest.approx(
            [pairwise_auc(pdf.target, pdf.target_oof)]
        )
        assert (
            compute_auc_gain_over_external_score(pdf, "target_oof", applicants) > -0.08
        )


def test_loaded_pipeline_imputes_and_scores_like_fitted_pipeline(result_of, applicants):
    pdf = result_of(trials.saved_stages_job)
    assert pdf.ext_risk_1.notna().all() and set(pdf.origin) == {"train", "test"}
    np.testing.assert_allclose(pdf.score_loaded, pdf.score_fitted, atol=1e-12)
    assert (
        compute_auc_gain_over_external_score(
            pdf.query("origin == 'train'"), "score_loaded", applicants
        )
        > 0
    )


def test_restarted_job_gives_same_scores(result_of, job_scores):
    pdf = result_of(trials.train_job_restart)
    assert (
        len(pdf) == len(job_scores)
        and (pdf.fitted_in_run == np.where(pdf.fold <= 2, 1, 2)).all()
    )
    assert_same_scores(pdf, "target_oof", job_scores)


def test_loaded_model_scores_match_trained_model(result_of, job_scores, duck):
    pdf = result_of(trials.train_then_score_job)
    assert len(pdf) == (job_scores.fold == 5).sum() + len(
        duck.table("application_test")
    )
    np.testing.assert_allclose(pdf.score_loaded, pdf.score_trained, atol=1e-12)
    assert_same_scores(pdf.query("origin == 'train'"), "score_loaded", job_scores)


def test_standard_classifier_generalizes(result_of, applicants):
    pdf = result_of(trials.fit_classifier)
    assert (
        pdf.set_index("sk_id_curr").held_out.to_dict()
        == (applicants.fold == 5).to_dict()
    )
    assert (
        compute_auc_gain_over_external_score(pdf[pdf.held_out], "score", applicants)
        > -0.05
    )


def test_training_curve_shows_overfitting(result_of, job_scores):
    pdf = result_of(trials.training_curve)
    means = pdf.groupby("stage").mean()
    assert means.n_trees.tolist() == [4, 7, 10]
    assert means.train_auc[1] <= means.train_auc[3] > means.valid_auc[3]
    expected = {
        fold: pairwise_auc(group.target, group.score)
        for fold, group in job_scores.groupby("fold")
    }
    assert pdf.query("stage == 3").set_index(
        "fold"
    ).valid_auc.to_dict() == pytest.approx(expected)


def test_shuffled_labels_give_chance_level_auc(result_of):
    pdf = result_of(trials.shuffled_label_check)
    assert (
        pdf.shuffled_target.sum() == pdf.target.sum()
        and (pdf.groupby("fold").score.nunique() > 1).all()
    )
    assert abs(pairwise_auc(pdf.shuffled_target, pdf.score) - 0.5) < 2 / math.sqrt(
        pdf.target.sum()
    )


def test_refit_on_top_50_features_retains_accuracy(result_of, job_scores, applicants):
    pdf = result_of(trials.top_feature_refit)
    assert_same_scores(pdf, "score_full", job_scores)
    assert compute_auc_gain_over_external_score(pdf, "score_top", applicants) > -0.02


def test_ablation_evaluates_each_history_table_separately(
    result_of, job_scores, applicants
):
    by_feature_set = dict(
        list(result_of(trials.history_ablation).groupby("feature_set"))
    )
    assert {name: pdf.n_features.max() for name, pdf in by_feature_set.items()} == {
        "application": 24,
        "bureau": 68,
        "credit_card_balance": 64,
        "pos_cash_balance": 52,
        "previous_application": 68,
        "all": 180,
    }
    assert all(
        compute_auc_gain_over_external_score(pdf, "score", applicants) > -0.05
        for pdf in by_feature_set.values()
    )
    assert_same_scores(by_feature_set["all"], "score", job_scores)


def test_parameter_search_selects_best_max_leaves(result_of, job_scores):
    pdf = result_of(trials.parameter_search)
    aucs = {
        max_leaves: pairwise_auc(group.target, group.target_oof)
        for max_leaves, group in pdf.groupby("max_leaves")
    }
    assert (
        list(aucs) == [8, 18, 36]
        and (pdf.chosen == (pdf.max_leaves == max(aucs, key=aucs.get))).all()
    )
    assert_same_scores(pdf.query("max_leaves == 36"), "target_oof", job_scores)


def test_audit_table_matches_node_statistics_recomputed_from_training_data(result_of):
    nodes_pdf = result_of(trials.fit_regularized_model).sort_values(
        ["tree_no", "node_no"]
    )
    train_pdf = result_of(feature_table_job).query("origin == 'train'")
    labels = train_pdf.target.to_numpy(float)
    margins = np.full(len(train_pdf), math.log(labels.mean() / (1 - labels.mean())))
    assert nodes_pdf.base_margin.unique() == pytest.approx(margins[:1])
    for _, tree in nodes_pdf.groupby("tree_no"):
        p = 1 / (1 + np.exp(-margins))
        node_masks = {1: np.ones(len(train_pdf), bool)}
        for node in tree.itertuples():
            mask = node_masks[node.node_no]
            gradient = (p - labels)[mask].sum()
            hessian = (p * (1 - p))[mask].sum()
            assert (node.n_rows, node.sum_gradient, node.sum_hessian) == pytest.approx(
                (mask.sum(), gradient, hessian), abs=1e-8
            )
            assert node.n_rows >= 100 and hessian >= 2
            if node.feature is None:
                assert node.leaf_value == pytest.approx(
                    -0.025
                    * np.sign(gradient)
                    * max(abs(gradient) - 1, 0)
                    / (hessian + 1)
                )
                margins[mask] += node.leaf_value
            else:
                values = train_pdf[node.feature].to_numpy(float)
                left_mask = np.where(
                    np.isnan(values), node.missing_left, values <= node.threshold
                )
                node_masks |= {
                    2 * node.node_no: mask & left_mask,
                    2 * node.node_no + 1: mask & ~left_mask,
                }
