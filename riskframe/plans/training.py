"""Training job: build features, cross-validate, evaluate, and publish the scores and model.

Each run is written as one version of the output folder, with this layout::

    model_*/            model tables for all folds, so the output folder can be loaded for scoring
    scores/             every application with its fold and score
    oof_scores/         CSV of key, label and out-of-fold score
    submission/         submission template as CSV, filled with the mean score of the fold models
    auc/                AUC per fold, with the pooled AUC as fold 0
    training_curve/     training and validation AUC by number of trees
    importance/         split counts per feature and fold
    importance_report/  top features by split count
    work/               checkpoints for resuming: features, completed folds and in-progress trees
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier
from riskframe.model.evaluation import POOLED, auc_by_fold, staged_auc
from riskframe.model.forest import Forest
from riskframe.model.importance import importance_report, split_importance
from riskframe.model.scoring import predict, predict_out_of_fold
from riskframe.model.store import (
    NODES_TABLE,
    RiskModel,
    build_feature_table,
    load_feature_set,
    save_feature_set,
    save_model,
    save_trees,
    write_model_tables,
)
from riskframe.operators.columns import ORIGIN, split_train_test
from riskframe.operators.features import FeatureSet
from riskframe.operators.folds import FOLD, N_FOLDS, SEED, fold_rule
from riskframe.operators.validation import require_columns, require_valid_applications
from riskframe.operators.vectors import FEATURES
from riskframe.plans.outputs import write_oof_scores, write_submission
from riskframe.session import create_literal_df, materialize, run_concurrently
from riskframe.sources import folders
from riskframe.sources.lending import STANDARD_LAYOUT, Inputs, Layout
from riskframe.sources.tables import ParsedCsvCache, write_table
from riskframe.training.binning import Binning
from riskframe.training.boosting import BoostedModel, Booster, ModelSpec, fit_models
from riskframe.training.settings import FULL_RUN, BoostingSettings

log = logging.getLogger(__name__)

SCORE = "score"
REPORT_EVERY = 1000
CURVE_SCHEMA = "fold int, n_trees int, n_train bigint, n_valid bigint, train_auc double, valid_auc double"


@dataclass(frozen=True)
class TrainingData:
    """All applications with ``origin``, key, label, ``fold`` and ``features`` columns; ``fold`` is null for test rows."""

    feature_set: FeatureSet
    vectors: DataFrame
    label: str
    n_folds: int

    @property
    def key(self) -> str:
        """The name of the applicant key column."""
        return self.feature_set.key

    @property
    def folds(self) -> list[int]:
        """The fold numbers, starting at 1."""
        return list(range(1, self.n_folds + 1))

    @property
    def labelled(self) -> DataFrame:
        """The training rows."""
        return split_train_test(self.vectors)[0]

    @property
    def unlabelled(self) -> DataFrame:
        """The test rows to score."""
        return split_train_test(self.vectors)[1]

    @cached_property
    def binning(self) -> Binning:
        """Feature bins shared by all models trained on this data, computed without using labels."""
        return Binning.tolerant(self.labelled, len(self.feature_set.features))

    def fit(self, specs: Sequence[ModelSpec]) -> list[BoostedModel]:
        """Fit one model per spec, sharing passes over the data."""
        return fit_models(self.labelled, self.label, self.binning, specs)


def prepare_training_data(
    inputs: Inputs, n_folds: int = N_FOLDS, fold_seed: int = SEED
) -> TrainingData:
    """Validate the applications, fit the category encoding, and materialize the features and folds."""
    feature_set, vectors = _build_training_vectors(inputs, n_folds, fold_seed)
    return TrainingData(feature_set, materialize(vectors), inputs.layout.label, n_folds)


def _build_training_vectors(
    inputs: Inputs, n_folds: int, fold_seed: int
) -> tuple[FeatureSet, DataFrame]:
    layout = inputs.layout
    applications = inputs.applications
    feature_set, fold_expr, _, _ = run_concurrently(
        inputs.spark,
        lambda: FeatureSet.fit(
            applications, inputs.histories, layout.key, [ORIGIN, layout.label]
        ),
        lambda: fold_rule(inputs.train, layout.key, n_folds, fold_seed),
        lambda: require_valid_applications(
            inputs.train, layout.train.name, layout.key, layout.label
        ),
        lambda: require_valid_applications(inputs.test, layout.test.name, layout.key),
    )
    vectors = feature_set.vectors(
        applications, inputs.histories, [ORIGIN, layout.key, layout.label]
    )
    train_fold_expr = f"IF({ORIGIN} = 'train', {fold_expr}, NULL) AS {FOLD}"
    return feature_set, vectors.selectExpr(
        ORIGIN,
        quote_identifier(layout.key),
        quote_identifier(layout.label),
        train_fold_expr,
        FEATURES,
    )


def fit_folds(
    data: TrainingData,
    settings: BoostingSettings,
    folds: Sequence[int],
    eval_rounds: Sequence[int],
    checkpoint_folder: str | None = None,
) -> tuple[Forest, DataFrame]:
    """Fit the given folds' models together, computing and logging AUC at each tree count in ``eval_rounds``."""
    curve_rows = []
    specs = [ModelSpec(settings, held_out=fold) for fold in folds]
    with Booster(
        data.labelled, data.label, data.binning, specs, checkpoint_folder
    ) as booster:
        for n_trees in eval_rounds:
            forest = Forest.combine(
                model.forest() for model in booster.grow(until=n_trees)
            )
            auc_df = staged_auc(
                data.labelled, data.label, forest, {fold: [n_trees] for fold in folds}
            )
            for row in sorted(auc_df.drop("stage").collect()):
                log.info(
                    "Fold %(fold)d, %(n_trees)d trees: AUC %(train_auc)s, held out %(valid_auc)s",
                    row.asDict(),
                )
                curve_rows.append(row)
        forest = Forest.combine(model.forest() for model in booster.grow())
    return forest, create_literal_df(data.feature_set.spark, curve_rows, CURVE_SCHEMA)


class TrainingRun:
    """One attempt at a training run. Resumes the latest run if it is incomplete and its inputs and parameters match."""

    def __init__(
        self,
        inputs: Inputs,
        output_folder: str,
        settings: BoostingSettings = FULL_RUN,
        n_folds: int = N_FOLDS,
        fold_seed: int = SEED,
    ):
        self.inputs = inputs
        self.settings = settings
        self.n_folds = n_folds
        self.fold_seed = fold_seed
        spark = self._spark = inputs.spark
        run_signature = repr(
            (inputs.signature(), inputs.layout, settings, n_folds, fold_seed)
        )
        tag = hashlib.sha256(run_signature.encode()).hexdigest()[:16]
        latest = folders.list_all_versions(spark, output_folder)[-1:]
        resumable = [
            run
            for run in latest
            if run.tag == tag and not folders.is_complete(spark, run)
        ]
        self._version = (
            resumable[0]
            if resumable
            else folders.get_next_version(spark, output_folder, tag)
        )
        self.path = self._version.path
        with folders.publish_version(spark, f"{self.path}/work/attempts") as attempt:
            self.attempt = attempt.number

    @cached_property
    def data(self) -> TrainingData:
        """The features and folds, written by the first attempt and reused by later ones."""
        spark = self._spark
        layout = self.inputs.layout
        folder = f"{self.path}/work/features"
        if folders.get_latest_version(spark, folder) is None:
            feature_set, vectors = _build_training_vectors(
                self.inputs, self.n_folds, self.fold_seed
            )
            with folders.publish_version(spark, folder) as version:
                run_concurrently(
                    spark,
                    lambda: vectors.write.parquet(f"{version.path}/vectors"),
                    lambda: save_feature_set(feature_set, version.path),
                )
        path = folders.resolve_current_path(spark, folder)
        vectors = spark.read.parquet(f"{path}/vectors")
        return TrainingData(
            load_feature_set(spark, path, layout.key),
            vectors,
            layout.label,
            self.n_folds,
        )

    def finished_folds(self) -> list[int]:
        """Return the folds whose model and scores have been fully written."""
        return sorted(
            int(fold)
            for version in self._fold_results()
            for fold in version.tag.split("-")
        )

    def fit(self, folds: Sequence[int] | None = None) -> None:
        """Fit and save the given folds (all by default), skipping any that are already complete."""
        completed_folds = self.finished_folds()
        pending_folds = [
            fold for fold in folds or self.data.folds if fold not in completed_folds
        ]
        if not pending_folds:
            return
        eval_rounds = [
            *range(REPORT_EVERY, self.settings.rounds, REPORT_EVERY),
            self.settings.rounds,
        ]
        forest, curve = fit_folds(
            self.data,
            self.settings,
            pending_folds,
            eval_rounds,
            f"{self.path}/work/trees",
        )
        holdout_df = self.data.labelled.where(F.col(FOLD).isin(pending_folds))
        scores = predict_out_of_fold(holdout_df, forest, SCORE).withColumn(
            "attempt", F.lit(self.attempt)
        )
        with folders.publish_version(
            self._spark, f"{self.path}/work/folds", "-".join(map(str, pending_folds))
        ) as version:
            run_concurrently(
                self._spark,
                lambda: scores.write.parquet(f"{version.path}/scores"),
                lambda: curve.coalesce(1).write.parquet(f"{version.path}/curve"),
                lambda: save_trees(
                    RiskModel(self.data.feature_set, forest), version.path
                ),
            )

    def finish(self) -> DataFrame:
        """Fit the remaining folds, write all outputs, publish the run and return the ``scores`` table.

        Labelled rows have their out-of-fold score and the ``attempt`` that fitted that fold's
        model. Test rows have the mean score of all fold models.
        """
        require_columns(
            self.inputs.template,
            [self.inputs.layout.key],
            self.inputs.layout.template.name,
        )
        self.fit()
        spark = self._spark
        feature_set = self.data.feature_set
        model = RiskModel(
            feature_set,
            Forest.from_table(self._of_all_folds(NODES_TABLE), feature_set.names),
        )
        test_predictions = predict(self.data.unlabelled, model.forest, SCORE)
        all_predictions = self._of_all_folds("scores").unionByName(
            test_predictions, allowMissingColumns=True
        )
        scores = write_table(all_predictions, f"{self.path}/scores")
        oof_scores, test_scores = split_train_test(scores)
        run_concurrently(
            spark,
            lambda: write_model_tables(model, self.path),
            lambda: write_oof_scores(
                oof_scores,
                SCORE,
                self.data.labelled,
                self.inputs,
                f"{self.path}/oof_scores",
            ),
            lambda: write_submission(
                test_scores, SCORE, self.inputs, f"{self.path}/submission"
            ),
            lambda: write_table(
                self._of_all_folds("curve"), f"{self.path}/training_curve"
            ),
            lambda: self._report_auc(oof_scores),
            lambda: self._report_importance(model),
        )
        folders.mark_complete(spark, self._version)
        return scores

    def _fold_results(self) -> Iterator[folders.Version]:
        return folders.iter_complete_versions(self._spark, f"{self.path}/work/folds")

    def _of_all_folds(self, table: str) -> DataFrame:
        return self._spark.read.parquet(
            *(f"{version.path}/{table}" for version in self._fold_results())
        )

    def _report_auc(self, scores: DataFrame) -> None:
        for row in sorted(
            write_table(
                auc_by_fold(scores, self.data.label, SCORE), f"{self.path}/auc"
            ).collect()
        ):
            log.info(
                "%s: out-of-fold AUC %s",
                "All folds" if row.fold == POOLED else f"Fold {row.fold}",
                row.auc,
            )

    def _report_importance(self, model: RiskModel) -> None:
        split_counts = split_importance(
            model.node_table(), build_feature_table(model.feature_set)
        )
        write_table(
            importance_report(write_table(split_counts, f"{self.path}/importance")),
            f"{self.path}/importance_report",
        )


def train(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: BoostingSettings = FULL_RUN,
    layout: Layout = STANDARD_LAYOUT,
    n_folds: int = N_FOLDS,
    fold_seed: int = SEED,
    csv_cache: ParsedCsvCache | None = None,
) -> DataFrame:
    """Run the training job, or resume an interrupted run, and return every application's score.

    Each CSV table is parsed only once across jobs that share a ``csv_cache``.
    """
    with Inputs(spark, input_folder, layout, csv_cache) as inputs:
        return TrainingRun(inputs, output_folder, settings, n_folds, fold_seed).finish()


def train_with_holdout(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    settings: BoostingSettings = FULL_RUN,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Fit and publish one model with the last fold held out, and return its scores for the holdout and test rows."""
    with Inputs(spark, input_folder, layout) as inputs:
        data = prepare_training_data(inputs)
    (model,) = data.fit([ModelSpec(settings, held_out=data.n_folds)])
    save_model(RiskModel(data.feature_set, model.forest()), model_folder)
    out_of_sample_df = data.vectors.where(
        f"{FOLD} = {data.n_folds} OR {ORIGIN} = 'test'"
    ).drop(FOLD)
    return predict(out_of_sample_df, model.forest(), SCORE)
