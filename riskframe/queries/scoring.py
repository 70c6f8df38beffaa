"""Scoring queries that use the model stored alongside the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.model.forest import NODE_KEY
from riskframe.model.scoring import leaf_counts, predict_per_fold
from riskframe.model.store import NODES_TABLE, read_model_table
from riskframe.operators.columns import ORIGIN
from riskframe.operators.features import filter_histories
from riskframe.plans import scoring
from riskframe.plans.export import export_model, score_from_pmml, score_from_sql
from riskframe.queries.stored import load_inputs_and_model
from riskframe.session import new_scratch_path, run_concurrently
from riskframe.sources.lending import KEY, LABEL


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new applications, returning their raw columns and probability of default."""
    return scoring.score(spark, data_dir, data_dir, new_scratch_path(spark, "scored"))


def submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the submission template with the mean probability across the five fold models."""
    return scoring.fill_template(
        *load_inputs_and_model(spark, data_dir),
        f"{new_scratch_path(spark, 'template')}/submission",
    )


def oof_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold score and label for each labelled applicant."""
    return scoring.deliver_oof_scores(
        *load_inputs_and_model(spark, data_dir), new_scratch_path(spark, "oof-scores")
    )


def _export_model_and_build_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str], str]:
    inputs, model = load_inputs_and_model(spark, data_dir)
    vectors, export_path = run_concurrently(
        spark,
        lambda: model.feature_set.vectors(
            inputs.applications, inputs.histories, [ORIGIN, KEY]
        ),
        lambda: export_model(model, new_scratch_path(spark, "export")),
    )
    return vectors, model.feature_set.names, export_path


def portable_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all applicants with the trees loaded from the model's PMML export."""
    return score_from_pmml(*_export_model_and_build_vectors(spark, data_dir))


def sql_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all applicants by running the model's SQL export."""
    vectors, _, export_path = _export_model_and_build_vectors(spark, data_dir)
    return score_from_sql(vectors, export_path)


def score_explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact feature contributions to each new application's margin, and the top four positive contributors."""
    return scoring.explain_scores(
        *load_inputs_and_model(spark, data_dir), new_scratch_path(spark, "explanations")
    )


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new applications with each fold model to show the variation across folds."""
    inputs, model = load_inputs_and_model(spark, data_dir)
    histories = filter_histories(inputs.test, inputs.histories, KEY)
    return predict_per_fold(
        model.feature_set.vectors(inputs.test, histories, [KEY]), model.forest
    )


def refitted_codes_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores under the stored label encodings and under encodings refitted at scoring time."""
    inputs, model = load_inputs_and_model(spark, data_dir)
    return scoring.compare_refitted_codes(inputs.test, inputs.histories, model)


def leaf_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training, defaulted and test applicants per leaf to identify empty or low-count leaves."""
    inputs, model = load_inputs_and_model(spark, data_dir)
    vectors = model.feature_set.vectors(
        inputs.applications, inputs.histories, [ORIGIN, LABEL]
    )
    conditions = {
        "n_train": f"{ORIGIN} = 'train'",
        "n_positive": f"{LABEL} = 1",
        "n_test": f"{ORIGIN} = 'test'",
    }
    leaves = (
        read_model_table(spark, data_dir, NODES_TABLE)
        .where("is_leaf")
        .select(*NODE_KEY)
    )
    return leaves.join(
        leaf_counts(vectors, model.forest, conditions), NODE_KEY, "left"
    ).fillna(0, list(conditions))
