"""Deterministic queries for the individual steps of tree training."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.model.scoring import predict
from riskframe.operators.columns import fill_missing_numeric, numeric_columns
from riskframe.operators.vectors import (
    assemble_vectors,
    with_feature_names,
    to_single_precision,
)
from riskframe.queries.stored import load_inputs_and_model, build_stored_model_features
from riskframe.session import (
    create_literal_df,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from riskframe.sources.lending import KEY, LABEL, Inputs
from riskframe.sources.tables import write_table
from riskframe.training import binning
from riskframe.training.binning import Binning
from riskframe.training.boosting import Booster, ModelSpec, fit_models
from riskframe.training.settings import FULL_RUN
from riskframe.training.stumps import find_best_stumps


def feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feature's bin edges and each applicant's bin indices, and return the row count per bin."""
    feature_set, vectors = build_stored_model_features(
        spark, data_dir, labelled_only=True
    )
    vectors = materialize(to_single_precision(vectors))
    bins = Binning.exact(vectors, len(feature_set.names))
    output_dir = new_scratch_path(spark, "bins")
    edges, binned = run_concurrently(
        spark,
        lambda: write_table(
            with_feature_names(bins.to_table(spark), feature_set.names),
            f"{output_dir}/edges",
        ),
        lambda: write_table(bins.apply(vectors), f"{output_dir}/applicants"),
    )
    exploded_bins = binned.selectExpr("posexplode(bins) AS (place, bin_no)")
    bin_counts = with_feature_names(
        exploded_bins.groupBy("place", "bin_no").agg(F.expr("count(*) AS n_rows")),
        feature_set.names,
    )
    return bin_counts.join(edges, ["feature", "bin_no"], "left").select(
        "feature", "bin_no", "upper_edge", "n_rows"
    )


def gradient_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the last fold model's log-loss gradients per feature and bin, using split thresholds as bin edges.

    Bin indices in this result are zero-based, with -1 for missing values.
    """
    inputs, model = load_inputs_and_model(spark, data_dir)
    feature_names = model.feature_set.names
    vectors = model.feature_set.vectors(inputs.train, inputs.histories, [LABEL])
    bins = Binning.of_thresholds(model.forest, len(feature_names))
    histogram = binning.gradient_histogram(
        vectors, LABEL, model.forest.last_fold(), bins
    )
    return with_feature_names(
        histogram.withColumn("bin_no", F.expr("bin_no - 1")), feature_names
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best regularized split over all its values, or null if it has no valid split."""
    feature_set, vectors = build_stored_model_features(
        spark, data_dir, labelled_only=True
    )
    features = create_literal_df(
        spark, enumerate(feature_set.names), "place int, feature string"
    )
    return features.join(
        find_best_stumps(to_single_precision(vectors), LABEL, FULL_RUN), "place", "left"
    ).drop("place")


def regularized_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one best-first regularized tree on all features and return its node table."""
    feature_set, vectors = build_stored_model_features(
        spark, data_dir, labelled_only=True
    )
    vectors = materialize(to_single_precision(vectors))
    spec = ModelSpec(replace(FULL_RUN, rounds=1, feature_fraction=1))
    (model,) = fit_models(
        vectors, LABEL, Binning.exact(vectors, len(feature_set.names)), [spec]
    )
    return model.audit_table(spark, feature_set.names).drop(
        "tree_no", "sum_gradient", "sum_hessian", "base_margin"
    )


def regularized_boosting(
    spark: SparkSession, data_dir: str, rounds: int = 10, stop_after: int = 5
) -> DataFrame:
    """Fit boosted trees on the numeric application columns, stopping partway and resuming from the checkpoint.

    If there is only one class, the log odds are infinite and the probability is set to the label.
    """
    applications = Inputs(spark, data_dir).train
    feature_columns = numeric_columns(applications, [KEY, LABEL])
    vectors = assemble_vectors(
        fill_missing_numeric(applications, [KEY, LABEL]), feature_columns, [KEY, LABEL]
    )
    bins = Binning.exact(vectors, len(feature_columns))
    checkpoint_dir = new_scratch_path(spark, "progress")
    specs = [
        ModelSpec(
            replace(FULL_RUN, rounds=rounds, feature_fraction=1, leftmost_first=True)
        )
    ]
    with Booster(vectors, LABEL, bins, specs, checkpoint_dir) as initial_booster:
        initial_booster.grow(until=stop_after)
    with Booster(vectors, LABEL, bins, specs, checkpoint_dir) as resumed_booster:
        (model,) = resumed_booster.grow()
    scores = predict(vectors, model.forest(), "probability")
    return (
        scores.withColumn("probability", F.col(LABEL).cast("double"))
        if model.rate in (0, 1)
        else scores
    )
