"""Tests for updating a stored model and backtesting retraining over time."""

from dataclasses import replace

import numpy as np
import pytest

from riskframe.model.store import load_model
from riskframe.plans.estimator import RiskClassifier
from riskframe.plans.update import update_model
from riskframe.sources.folders import list_all_versions
from riskframe.sources.lending import Inputs, Layout
from riskframe.sources.tables import read_table
from riskframe.training.settings import BoostingSettings
from tests.support import assert_rows, pairwise_auc

SETTINGS = BoostingSettings(
    rounds=2, learning_rate=0.5, min_leaf_rows=10, feature_fraction=1
)


def create_synthetic_inputs(spark, folder, label_expr="risk + other > 9"):
    """Create inputs with one application per day from 2025-01-01, plus rows with null or malformed dates."""
    day = "CASE id WHEN 400 THEN NULL WHEN 401 THEN '2025-9-1' ELSE string(date_add(DATE '2025-01-01', int(id))) END"
    df = spark.range(402).selectExpr(
        "id", f"{day} AS day", "pmod(hash(id), 10) AS risk", "id * 7 % 10 AS other"
    )
    df.selectExpr("*", f"bigint({label_expr}) AS target").write.parquet(
        f"{folder}/application_train.parquet"
    )
    return Inputs(spark, str(folder), Layout("id", histories=()))


@pytest.mark.parametrize(
    "settings, promoted", [(SETTINGS, True), (replace(SETTINGS, min_gain=1e9), False)]
)
def test_update_preserves_existing_trees_and_is_promoted_only_if_auc_improves(
    spark, tmp_path, settings, promoted
):
    inputs = create_synthetic_inputs(spark, tmp_path)
    releases_path = str(tmp_path / "releases")
    stump = (
        RiskClassifier("id", labelCol="target", rounds=1, max_leaves=2)
        .fit(inputs.train)
        .model
    )
    scores_pdf = update_model(inputs, stump, releases_path, settings).toPandas()
    assert set(scores_pdf.promoted) == {promoted} and scores_pdf.held_out.sum() == 80

    base_version, updated_version = list_all_versions(spark, releases_path)
    forest = load_model(spark, updated_version.path, "id").forest
    assert forest.n_trees == 3 and np.array_equal(
        forest.between(0, 1).nodes, stump.forest.nodes
    )
    assert load_model(spark, base_version.path, "id").forest.n_trees == 1
    assert load_model(spark, releases_path, "id").forest.n_trees == (
        3 if promoted else 1
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out]
    aucs = [
        pairwise_auc(holdout_pdf.target, holdout_pdf[column])
        for column in ("score_stored", "score_updated")
    ]
    assert_rows(
        read_table(spark, f"{updated_version.path}/decision"), [(*aucs, promoted)]
    )
