"""Check that histogram-based training collects only splits to the driver, never the histograms."""

import pickle
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from riskframe.plans import experiments
from riskframe.plans.training import TrainingData, fit_folds
from riskframe.session import materialize, get_checkpoint_folder
from riskframe.training.boosting import ModelSpec
from riskframe.training.frontier import Frontier
from riskframe.training.settings import BoostingSettings
from tests import samples

SETTINGS = BoostingSettings(rounds=1, max_depth=2, min_leaf_rows=15, feature_fraction=1)


@pytest.fixture(scope="module")
def data(spark):
    matrix, labels = samples.generate_labelled_matrix(600)
    vectors = materialize(
        samples.create_vectors_df(spark, matrix, labels).selectExpr(
            "'train' AS origin", "*"
        )
    )
    return TrainingData(
        SimpleNamespace(spark=spark, key="id", features=range(matrix.shape[1])),
        vectors,
        "target",
        3,
    )


@pytest.fixture
def result_bytes(monkeypatch):
    """Force histogram-based splits for every node and record the pickled size of each result sent to the driver."""
    sizes, original_learn = [], Frontier.learn

    def record_result_size(frontier, node, result):
        sizes.append(len(pickle.dumps(result)))
        original_learn(frontier, node, result)

    monkeypatch.setattr("riskframe.training.frontier.SMALL_NODE_ROWS", 0)
    monkeypatch.setattr(Frontier, "learn", record_result_size)
    return sizes


def test_repeated_cross_validation_collects_only_splits(data, result_bytes, tmp_path):
    assert (
        experiments.repeated_cross_val_predict(
            data, SETTINGS, [1, 2], str(tmp_path)
        ).count()
        == 1200
    )
    assert max(result_bytes) < 1000


@pytest.mark.parametrize("small_node_rows", [0, 200])
def test_histogram_subtraction_produces_identical_trees(
    spark, data, monkeypatch, small_node_rows
):
    specs = [
        ModelSpec(replace(SETTINGS, max_depth=4), valid_fold)
        for valid_fold in (None, 1)
    ]
    expected = data.fit(specs)
    recorded_requests = []
    original_requests = Frontier.requests

    def record_requests(frontier):
        recorded_requests.extend(new_requests := original_requests(frontier))
        return new_requests

    monkeypatch.setattr("riskframe.training.frontier.SMALL_NODE_ROWS", small_node_rows)
    monkeypatch.setattr("riskframe.training.blocks.REREAD_ROWS", 0)
    monkeypatch.setattr(Frontier, "requests", record_requests)
    assert [model.trees for model in data.fit(specs)] == [
        model.trees for model in expected
    ]
    assert any(request.parent_folder for request in recorded_requests)
    assert not list(
        Path(urlparse(get_checkpoint_folder(spark)).path).glob("histograms-*")
    )


def test_parameter_search_collects_only_splits(data, result_bytes, tmp_path):
    assert (
        experiments.search_parameter(
            data, SETTINGS, "max_leaves", [2, 4], str(tmp_path)
        ).count()
        == 1200
    )
    assert max(result_bytes) < 1000


def test_training_curve_collects_only_splits(data, result_bytes):
    assert experiments.compute_training_curve(data, SETTINGS).count() == 9
    assert max(result_bytes) < 1000


def test_fit_folds_with_checkpointing_collects_only_splits(
    data, result_bytes, tmp_path
):
    forest, _ = fit_folds(data, SETTINGS, data.folds, [], str(tmp_path))
    assert forest.folds == data.folds and max(result_bytes) < 1000


def test_fit_on_shuffled_labels_collects_only_splits(data, result_bytes):
    assert (
        experiments.cross_validate_shuffled_labels(data, SETTINGS, "shuffled").count()
        == 600
    )
    assert max(result_bytes) < 1000
