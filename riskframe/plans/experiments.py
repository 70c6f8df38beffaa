"""Model training experiments. Each fits all its models in shared passes over one feature table.

Experiments that need a single holdout set use the last fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier, text_literal
from riskframe.model.evaluation import POOLED, auc_by_fold, equal_stages
from riskframe.model.forest import Forest
from riskframe.model.importance import TOP_FEATURES, split_importance, top_features
from riskframe.model.scoring import predict_each, predict_out_of_fold
from riskframe.model.store import RiskModel, build_feature_table, save_model
from riskframe.operators.columns import melt, union_all
from riskframe.operators.features import APPLICATION, FeatureSet
from riskframe.operators.folds import (
    FOLD,
    assign_folds,
    permute_labels,
    split_train_valid,
)
from riskframe.operators.metrics import roc_auc
from riskframe.plans.training import SCORE, TrainingData, fit_folds
from riskframe.session import (
    map_concurrently,
    create_literal_df,
    materialize,
    run_concurrently,
)
from riskframe.sources.tables import write_table
from riskframe.training.boosting import BoostedModel, ModelSpec, fit_models
from riskframe.training.settings import BoostingSettings


def _build_fold_specs(
    data: TrainingData, settings: BoostingSettings
) -> list[ModelSpec]:
    return [ModelSpec(settings, held_out=fold) for fold in data.folds]


def _score_out_of_fold(data: TrainingData, models: Sequence[BoostedModel]) -> DataFrame:
    return predict_out_of_fold(
        data.labelled, Forest.combine(model.forest() for model in models), SCORE
    )


def cross_val_predict(data: TrainingData, settings: BoostingSettings) -> DataFrame:
    """Return every labelled row with its out-of-fold ``score``."""
    return _score_out_of_fold(data, data.fit(_build_fold_specs(data, settings)))


def repeated_cross_val_predict(
    data: TrainingData,
    settings: BoostingSettings,
    seeds: Sequence[int],
    output_folder: str,
) -> DataFrame:
    """Return out-of-fold scores for each fold assignment ``seed``, with that seed's ``pooled_auc``.

    Writes every seed's AUCs to ``auc``, and summary statistics of the pooled AUCs to ``summary``.
    """

    def score_with_seed(seed: int) -> DataFrame:
        folds_df = assign_folds(data.labelled, data.key, data.n_folds, seed)
        models = fit_models(
            folds_df, data.label, binning, _build_fold_specs(data, settings)
        )
        return _score_out_of_fold(replace(data, vectors=folds_df), models).withColumn(
            "seed", F.lit(seed).cast("long")
        )

    binning = data.binning
    scores = materialize(
        union_all(
            map_concurrently(
                data.feature_set.spark, score_with_seed, dict.fromkeys(seeds)
            )
        )
    )
    aucs = write_table(
        auc_by_fold(scores, data.label, SCORE, ["seed"]), f"{output_folder}/auc"
    )
    pooled_aucs = aucs.where(F.col(FOLD) == POOLED).selectExpr(
        "seed", "auc AS pooled_auc"
    )
    summary_exprs = (
        f"{statistic}(pooled_auc) AS {statistic}_auc"
        for statistic in ("mean", "std", "min", "max")
    )
    write_table(pooled_aucs.selectExpr(*summary_exprs), f"{output_folder}/summary")
    return scores.join(F.broadcast(pooled_aucs), "seed")


def compute_training_curve(
    data: TrainingData, settings: BoostingSettings, n_stages: int = 3
) -> DataFrame:
    """Compute training and validation AUC per fold at evenly spaced rounds. A widening gap indicates overfitting."""
    eval_rounds = equal_stages(settings.rounds, n_stages)
    _, curve = fit_folds(data, settings, data.folds, sorted(set(eval_rounds)))
    stages = create_literal_df(
        curve.sparkSession, enumerate(eval_rounds, 1), "stage int, n_trees int"
    )
    return curve.join(stages, "n_trees").select(FOLD, "stage", *curve.columns[1:])


def cross_validate_shuffled_labels(
    data: TrainingData, settings: BoostingSettings, shuffled_label: str
) -> DataFrame:
    """Cross-validate on permuted labels. An AUC well above 0.5 on those labels indicates leakage."""
    permuted_df = permute_labels(
        data.labelled, data.key, data.label, shuffled_label, settings.seed
    )
    return cross_val_predict(
        replace(data, vectors=permuted_df, label=shuffled_label), settings
    )


def search_parameter(
    data: TrainingData,
    settings: BoostingSettings,
    parameter: str,
    values: Sequence[float],
    output_folder: str,
) -> DataFrame:
    """Return out-of-fold scores for each value of one hyperparameter; ``chosen`` flags the best pooled AUC.

    If AUCs are tied or all undefined, the earlier value is chosen. Writes all AUCs to ``output_folder``.
    """
    candidates = {value: replace(settings, **{parameter: value}) for value in values}
    models = data.fit(
        [
            spec
            for candidate in candidates.values()
            for spec in _build_fold_specs(data, candidate)
        ]
    )
    score_dfs = []
    for value, candidate in candidates.items():
        candidate_models = [
            model for model in models if model.spec.settings == candidate
        ]
        score_dfs.append(
            _score_out_of_fold(data, candidate_models).withColumn(
                parameter, F.lit(value)
            )
        )
    scores = materialize(union_all(score_dfs))
    aucs = write_table(
        auc_by_fold(scores, data.label, SCORE, [parameter]), output_folder
    )
    pooled_aucs = {
        row[parameter]: row.auc
        for row in aucs.where(f"{FOLD} = {POOLED} AND auc IS NOT NULL").collect()
    }
    best_value = max(values, key=lambda value: pooled_aucs.get(value, -1))
    return scores.withColumn("chosen", F.col(parameter) == best_value)


def build_history_subsets(feature_set: FeatureSet) -> dict[str, tuple[int, ...]]:
    """Return the feature indices of each subset: application only, application plus each history, and ``all``."""
    tables = list(dict.fromkeys(feature.table for feature in feature_set.features))
    subsets = {table: feature_set.places_of([APPLICATION, table]) for table in tables}
    return subsets | {"all": feature_set.places_of(tables)}


def compare_feature_subsets(
    data: TrainingData,
    settings: BoostingSettings,
    subsets: Mapping[str, tuple[int, ...]],
    output_folder: str,
) -> DataFrame:
    """Fit one model per feature subset, write their AUCs to ``output_folder``, and return the holdout scores."""
    models = data.fit(
        [ModelSpec(settings, data.n_folds, indices) for indices in subsets.values()]
    )
    _, holdout_df = split_train_valid(data.labelled, data.n_folds)
    wide_df = predict_each(
        holdout_df,
        {name: model.forest() for name, model in zip(subsets, models, strict=True)},
    )
    long_df = melt(
        wide_df,
        [data.key, data.label],
        {name: quote_identifier(name) for name in subsets},
        "feature_set",
        SCORE,
    )
    subset_sizes = ", ".join(
        f"{text_literal(name)}, {len(indices)}" for name, indices in subsets.items()
    )
    scores = materialize(
        long_df.withColumn("n_features", F.expr(f"map({subset_sizes})[feature_set]"))
    )
    write_table(
        roc_auc(scores, data.label, SCORE, ["feature_set", "n_features"]), output_folder
    )
    return scores


def refit_on_top_features(
    data: TrainingData,
    settings: BoostingSettings,
    output_folder: str,
    k: int = TOP_FEATURES,
) -> DataFrame:
    """Score the holdout set with a full model (``score_full``) and a refit on its top ``k`` features (``score_top``).

    Features are ranked by split count. Writes the refitted model to ``model``, and all split counts to ``importance``.
    """
    spark = data.feature_set.spark
    feature_set = data.feature_set
    (full_model,) = data.fit([ModelSpec(settings, data.n_folds)])
    split_counts = materialize(
        split_importance(
            full_model.forest().to_table(spark, feature_set.names),
            build_feature_table(feature_set),
        )
    )
    top_names = [row.feature for row in top_features(split_counts, k).collect()]
    top_indices = tuple(
        index for index, name in enumerate(feature_set.names) if name in top_names
    )
    (top_model,) = data.fit([ModelSpec(settings, data.n_folds, top_indices)])
    importance_df = split_counts.drop(FOLD).withColumn(
        "kept", F.col("feature").isin(top_names)
    )
    reduced_model = RiskModel(
        feature_set.subset(top_indices), top_model.forest().on_subset(top_indices)
    )
    run_concurrently(
        spark,
        lambda: write_table(importance_df, f"{output_folder}/importance"),
        lambda: save_model(reduced_model, f"{output_folder}/model"),
    )
    _, holdout_df = split_train_valid(data.labelled, data.n_folds)
    return predict_each(
        holdout_df, {"score_full": full_model.forest(), "score_top": top_model.forest()}
    )
