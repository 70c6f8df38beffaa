"""Training jobs and experiments, using 3,000 trees by default. See ``trials`` for faster variants.

The ``rounds`` column of each result gives the number of trees per model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.model.scoring import predict
from riskframe.model.store import RiskModel, save_model
from riskframe.operators.columns import ORIGIN
from riskframe.operators.folds import FOLD, N_FOLDS, SEED, split_train_valid
from riskframe.plans import experiments
from riskframe.plans.backtest import backtest
from riskframe.plans.estimator import RiskClassifier
from riskframe.plans.scoring import score_holdout
from riskframe.plans.training import (
    SCORE,
    TrainingRun,
    prepare_training_data,
    train,
    train_with_holdout,
)
from riskframe.plans.update import update_model
from riskframe.queries.stored import load_inputs_and_model
from riskframe.session import new_scratch_path
from riskframe.sources.lending import KEY, LABEL, STANDARD_LAYOUT, Inputs
from riskframe.training.boosting import ModelSpec
from riskframe.training.mllib import fit_standard_model, unregularized
from riskframe.training.settings import FULL_RUN, BoostingSettings

MAX_LEAVES_GRID = (8, 18, 36)
FOLD_SEEDS = (SEED, SEED + 1, SEED + 2)
QUARTER_START_DATES = ("2025-01-01", "2025-04-01", "2025-07-01", "2025-10-01")


def _rounds_column(settings: BoostingSettings) -> Column:
    return F.lit(settings.rounds).alias("rounds")


def _oof_score_column() -> Column:
    return F.col(SCORE).alias(STANDARD_LAYOUT.score)


def train_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Run the full training job, returning out-of-fold scores for labelled rows and ensemble scores for test rows."""
    scores = train(spark, data_dir, new_scratch_path(spark, "training"), settings)
    return scores.select(ORIGIN, KEY, LABEL, FOLD, SCORE, _rounds_column(settings))


def train_job_restart(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Stop a training job after two folds, then resume it in a second run on the same directory."""
    run_dir = new_scratch_path(spark, "training")
    TrainingRun(Inputs(spark, data_dir), run_dir, settings).fit(folds=[1, 2])
    scores = train(spark, data_dir, run_dir, settings).where(f"{ORIGIN} = 'train'")
    return scores.select(
        KEY,
        LABEL,
        FOLD,
        _oof_score_column(),
        F.col("attempt").alias("fitted_in_run"),
        _rounds_column(settings),
    )


def train_then_score_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Return holdout and test scores from a newly trained model and from a separate run that reloads it."""
    release_dir = new_scratch_path(spark, "release")
    trained_scores = train_with_holdout(
        spark, data_dir, f"{release_dir}/model", settings
    )
    loaded_scores = score_holdout(
        spark, data_dir, f"{release_dir}/model", f"{release_dir}/scored"
    )
    joined_scores = trained_scores.join(
        loaded_scores.select(ORIGIN, KEY, STANDARD_LAYOUT.score), [ORIGIN, KEY]
    )
    return joined_scores.toDF(
        ORIGIN, KEY, LABEL, "score_trained", "score_loaded"
    ).select("*", _rounds_column(settings))


def fit_classifier(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Fit MLlib's standard gradient boosting with the last fold held out, and score all labelled applicants."""
    data = prepare_training_data(Inputs(spark, data_dir))
    train_df, _ = split_train_valid(data.labelled, N_FOLDS)
    forest = fit_standard_model(
        train_df, LABEL, data.feature_set.names, unregularized(settings)
    )
    held_out = F.expr(f"{FOLD} = {N_FOLDS} AS held_out")
    return predict(data.labelled, forest, SCORE).select(
        KEY, LABEL, held_out, SCORE, _rounds_column(settings)
    )


def fit_regularized_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Fit one model on all labelled applicants, save it, and return its nodes with their training statistics."""
    data = prepare_training_data(Inputs(spark, data_dir))
    (model,) = data.fit([ModelSpec(settings)])
    save_model(
        RiskModel(data.feature_set, model.forest()), new_scratch_path(spark, "model")
    )
    return model.audit_table(spark, data.feature_set.names)


def training_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Compute training and validation AUC for the five fold models after each third of the boosting rounds."""
    return experiments.compute_training_curve(
        prepare_training_data(Inputs(spark, data_dir)), settings
    ).select("*", _rounds_column(settings))


def shuffled_label_check(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Return out-of-fold scores for permuted labels, on which no model should perform better than chance."""
    shuffled_label = f"shuffled_{LABEL}"
    scores = experiments.cross_validate_shuffled_labels(
        prepare_training_data(Inputs(spark, data_dir)), settings, shuffled_label
    )
    return scores.select(
        KEY, LABEL, FOLD, shuffled_label, SCORE, _rounds_column(settings)
    )


def top_feature_refit(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Return holdout scores from the full model and from a refit on its 50 most frequently used features."""
    data = prepare_training_data(Inputs(spark, data_dir))
    scores = experiments.refit_on_top_features(
        data, settings, new_scratch_path(spark, "refit")
    )
    return scores.select(
        KEY, LABEL, "score_full", "score_top", _rounds_column(settings)
    )


def history_ablation(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Return holdout scores using application features alone, with each history table, and with all of them."""
    data = prepare_training_data(Inputs(spark, data_dir))
    subsets = experiments.build_history_subsets(data.feature_set)
    scores = experiments.compare_feature_subsets(
        data, settings, subsets, new_scratch_path(spark, "ablation")
    )
    return scores.select(
        "feature_set", KEY, "n_features", LABEL, SCORE, _rounds_column(settings)
    )


def parameter_search(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Grid search ``max_leaves`` and return out-of-fold scores, flagging the best value by pooled AUC as ``chosen``."""
    data = prepare_training_data(Inputs(spark, data_dir))
    scores = experiments.search_parameter(
        data, settings, "max_leaves", MAX_LEAVES_GRID, new_scratch_path(spark, "search")
    )
    return scores.select(
        "max_leaves",
        KEY,
        LABEL,
        FOLD,
        _oof_score_column(),
        "chosen",
        _rounds_column(settings),
    )


def repeated_cross_validation(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = FULL_RUN,
    seeds: Sequence[int] = FOLD_SEEDS,
) -> DataFrame:
    """Return out-of-fold scores for several seeds to show how much the AUC varies with fold assignment."""
    data = prepare_training_data(Inputs(spark, data_dir))
    scores = experiments.repeated_cross_val_predict(
        data, settings, seeds, new_scratch_path(spark, "repeats")
    )
    return scores.select(
        "seed",
        KEY,
        LABEL,
        FOLD,
        _oof_score_column(),
        "pooled_auc",
        _rounds_column(settings),
    )


def time_backtest_job(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = FULL_RUN,
    cutoffs: Sequence[str] = QUARTER_START_DATES,
) -> DataFrame:
    """Score each quarter's applications with a model fitted only on earlier applications."""
    scores = backtest(
        Inputs(spark, data_dir),
        "applied_on",
        cutoffs,
        new_scratch_path(spark, "backtest"),
        settings,
    )
    return scores.select(
        KEY, "cutoff", "n_train", LABEL, SCORE, _rounds_column(settings)
    )


def model_update_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Continue training the stored model, returning scores before and after and whether the update was promoted."""
    scores = update_model(
        *load_inputs_and_model(spark, data_dir),
        new_scratch_path(spark, "releases"),
        settings,
    )
    return scores.select(
        KEY,
        LABEL,
        "held_out",
        "score_stored",
        "score_updated",
        "promoted",
        _rounds_column(settings),
    )


def saved_stages_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_RUN
) -> DataFrame:
    """Fit a ``pyspark.ml`` pipeline that first imputes ``ext_risk_1``, and score before and after a save/load round trip."""
    inputs = Inputs(spark, data_dir)
    imputed_column = "ext_risk_1"
    pipeline_dir = new_scratch_path(spark, "stages")
    imputer = Imputer(inputCol=imputed_column, outputCol=imputed_column)
    if inputs.train.dropna(subset=imputed_column).isEmpty():
        imputer = SQLTransformer(statement="SELECT * FROM __THIS__")
    classifier = RiskClassifier(
        KEY, inputs.histories, labelCol=LABEL, probabilityCol=SCORE, **asdict(settings)
    )
    pipeline_model = Pipeline(stages=[imputer, classifier]).fit(inputs.train)
    pipeline_model.save(pipeline_dir)

    fitted_scores = pipeline_model.transform(inputs.applications).select(
        ORIGIN, KEY, LABEL, F.col(SCORE).alias("score_fitted")
    )
    loaded_scores = (
        PipelineModel.load(pipeline_dir)
        .transform(inputs.applications.drop(LABEL))
        .select(ORIGIN, KEY, imputed_column, SCORE)
    )
    joined_scores = fitted_scores.join(loaded_scores, [ORIGIN, KEY]).withColumnRenamed(
        SCORE, "score_loaded"
    )
    return joined_scores.select(
        ORIGIN,
        KEY,
        LABEL,
        imputed_column,
        "score_fitted",
        "score_loaded",
        _rounds_column(settings),
    )
