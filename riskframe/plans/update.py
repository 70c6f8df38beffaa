"""Continue training a saved model on the current labelled applicants, and promote it only if its AUC improves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.model.scoring import predict_each
from riskframe.model.store import RiskModel, load_model, save_model, write_model_tables
from riskframe.operators.columns import melt
from riskframe.operators.folds import FOLD, N_FOLDS, assign_folds
from riskframe.operators.metrics import roc_auc
from riskframe.operators.validation import require_valid_applications
from riskframe.session import create_literal_df, materialize
from riskframe.sources import folders
from riskframe.sources.lending import Inputs
from riskframe.sources.tables import write_table
from riskframe.training.boosting import ModelSpec, fit_model
from riskframe.training.settings import FULL_RUN, BoostingSettings

_SCORE_COLUMNS = ("score_stored", "score_updated")
_DECISION_SCHEMA = "auc_stored double, auc_updated double, promoted boolean"


def update_model(
    inputs: Inputs,
    model: RiskModel,
    release_folder: str,
    settings: BoostingSettings = FULL_RUN,
) -> DataFrame:
    """Add ``settings.rounds`` trees to the last fold's model, holding out the last fold of the current data.

    The original and updated models are saved as two versions of ``release_folder``, each loadable by
    its path. The updated version includes a ``decision`` table and is promoted to the current version
    only if its holdout AUC is higher. Returns every labelled row with ``held_out``,
    ``score_stored``, ``score_updated`` and ``promoted``.
    """
    spark = inputs.spark
    key = inputs.layout.key
    label = inputs.layout.label
    require_valid_applications(inputs.train, inputs.layout.train.name, key, label)
    stored_forest = model.forest.last_fold()
    train_with_folds = assign_folds(inputs.train, key)
    vectors = materialize(
        model.feature_set.vectors(
            train_with_folds, inputs.histories, [key, label, FOLD]
        )
    )
    fitted_forest = fit_model(
        vectors,
        label,
        len(model.feature_set.names),
        ModelSpec(settings, N_FOLDS, start=stored_forest),
    )

    save_model(model, release_folder)
    candidate = folders.get_next_version(spark, release_folder, "updated")
    write_model_tables(RiskModel(model.feature_set, fitted_forest), candidate.path)
    updated_forest = load_model(spark, candidate.path, key).forest
    predictions = predict_each(
        vectors, dict(zip(_SCORE_COLUMNS, (stored_forest, updated_forest), strict=True))
    )
    scores = materialize(
        predictions.withColumn("held_out", F.col(FOLD) == N_FOLDS).drop(FOLD)
    )

    holdout_scores = melt(
        scores.where("held_out"),
        [label],
        {name: name for name in _SCORE_COLUMNS},
        "model",
        "score",
    )
    auc_by_model = dict(
        roc_auc(holdout_scores, label, "score", ["model"])
        .select("model", "auc")
        .collect()
    )
    stored_auc, updated_auc = map(auc_by_model.get, _SCORE_COLUMNS)
    promoted = stored_auc is not None and updated_auc > stored_auc
    write_table(
        create_literal_df(
            spark, [(stored_auc, updated_auc, promoted)], _DECISION_SCHEMA
        ),
        f"{candidate.path}/decision",
    )
    if promoted:
        folders.mark_complete(spark, candidate)
    return scores.withColumn("promoted", F.lit(promoted))
