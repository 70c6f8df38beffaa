import re
from dataclasses import replace
from functools import cache
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from riskframe.errors import InputError
from riskframe.model.scoring import predict
from riskframe.queries import features, trees
from riskframe.session import get_checkpoint_folder
from riskframe.training import blocks, growth
from riskframe.training.binning import Binning
from riskframe.training.boosting import Booster, ModelSpec, fit_models
from riskframe.training.settings import FULL_RUN, BoostingSettings
from tests import brute_force, samples
from tests.support import assert_rows

MATRIX, LABELS = samples.generate_labelled_matrix(600)
SMALL_SETTINGS = BoostingSettings(
    rounds=3,
    learning_rate=0.3,
    max_depth=4,
    max_leaves=7,
    min_leaf_rows=15,
    feature_fraction=1,
)


@pytest.fixture(scope="module")
def vectors(spark):
    return samples.create_vectors_df(spark, MATRIX, LABELS).cache()


@pytest.fixture(scope="module")
def binning(vectors):
    return Binning.exact(vectors, MATRIX.shape[1])


@cache
def brute_force_fit(settings):
    return brute_force.boost(MATRIX, LABELS, settings)


def predict_scores(vectors, forest):
    return np.array(
        [row.score for row in predict(vectors, forest).orderBy("id").collect()]
    )


def get_split_rules(model, tree):
    return {
        node: (
            feature_index,
            model.binning.edges[feature_index][bin_no - 1],
            default_direction,
        )
        for node, (
            _,
            feature_index,
            bin_no,
            default_direction,
            *_,
        ) in tree.splits.items()
    }


def test_exact_bin_edges_match_brute_force(vectors, as_if_huge):
    edges = Binning.exact(vectors, MATRIX.shape[1]).edges
    assert [values.tolist() for values in edges] == [
        brute_force.edges(column) for column in MATRIX.T
    ]


def test_tolerant_binning_ignores_floating_point_rounding_errors(spark):
    matrix = np.array([[0.3], [0.1 + 0.2], [0.5]])
    binning = Binning.tolerant(samples.create_vectors_df(spark, matrix, [0, 0, 1]), 1)
    assert binning.bin_numbers(
        np.array([[0.3, 0.1 + 0.2, np.nextafter(0.5, 1), np.nan]])
    ).tolist() == [[1, 1, 2, 0]]


def test_single_stump_matches_hand_computed_values(spark):
    train_df = samples.create_vectors_df(
        spark, np.array([[1, 2, 3, 4, 5, 6, 7, np.nan]]).T, [0, 0, 0, 0, 1, 1, 1, 1]
    )
    settings = BoostingSettings(
        rounds=1, max_leaves=2, min_leaf_rows=1, min_leaf_hessian=0
    )
    (model,) = fit_models(
        train_df, "target", Binning.exact(train_df, 1), [ModelSpec(settings)]
    )
    assert model.trees[0].splits[1].gain == 1
    assert_rows(
        model.audit_table(spark, ["x"]),
        [
            (1, 1, 8, 0, 2, "x", 4, False, None, 0),
            (1, 2, 4, 2, 1, None, None, None, -0.0125, 0),
            (1, 3, 4, -2, 1, None, None, None, 0.0125, 0),
        ],
    )


@pytest.mark.parametrize("small_node_rows", [0, 200, 10**6])
@pytest.mark.parametrize(
    "settings",
    [
        SMALL_SETTINGS,
        replace(
            SMALL_SETTINGS,
            rounds=2,
            max_leaves=20,
            max_depth=6,
            l1=0,
            l2=5,
            leftmost_first=True,
        ),
    ],
)
def test_trees_match_brute_force_whether_histograms_or_rows_are_shuffled(
    vectors, binning, as_if_huge, monkeypatch, settings, small_node_rows
):
    monkeypatch.setattr("riskframe.training.frontier.SMALL_NODE_ROWS", small_node_rows)
    (model,) = fit_models(vectors, "target", binning, [ModelSpec(settings)])
    expected_trees, expected_scores = brute_force_fit(settings)
    assert [get_split_rules(model, tree) for tree in model.trees] == [
        splits for splits, _ in expected_trees
    ]
    np.testing.assert_allclose(
        predict_scores(vectors, model.forest()), expected_scores, atol=1e-9
    )


def test_nodes_over_memory_budget_are_deferred_to_next_pass(
    vectors, binning, monkeypatch
):
    specs = [ModelSpec(replace(SMALL_SETTINGS, rounds=1), fold) for fold in (1, 2)]
    expected = fit_models(vectors, "target", binning, specs)
    monkeypatch.setattr("riskframe.training.frontier.SMALL_NODE_ROWS", 0)
    monkeypatch.setattr("riskframe.training.boosting.PASS_BYTES", 1)
    assert [model.trees for model in fit_models(vectors, "target", binning, specs)] == [
        model.trees for model in expected
    ]


def test_model_is_independent_of_jointly_trained_models_and_partitioning(
    vectors, binning
):
    subsampled_spec = ModelSpec(
        replace(SMALL_SETTINGS, feature_fraction=0.5, row_fraction=0.7), held_out=2
    )
    specs = [
        ModelSpec(replace(SMALL_SETTINGS, rounds=1)),
        subsampled_spec,
        ModelSpec(SMALL_SETTINGS, places=(2, 3)),
    ]
    single_round_model, joint_model, feature_subset_model = fit_models(
        vectors, "target", binning, specs
    )
    (standalone_model,) = fit_models(
        vectors.repartition(3), "target", binning, [subsampled_spec]
    )
    assert joint_model.trees == standalone_model.trees
    assert len(single_round_model.trees) == 1
    assert {
        split.place
        for tree in feature_subset_model.trees
        for split in tree.splits.values()
    } == {2, 3}
    sample_sizes = [tree.root.n_rows for tree in joint_model.trees]
    assert len(set(sample_sizes)) > 1 and all(
        abs(size - 0.7 * 400) < 40 for size in sample_sizes
    )


def test_held_out_labels_do_not_leak_into_training(vectors, binning):
    flipped_labels_df = vectors.selectExpr(
        "id", "IF(fold = 3, 1 - target, target) AS target", "fold", "features"
    )
    (original_model,), (flipped_model,) = (
        fit_models(df, "target", binning, [ModelSpec(SMALL_SETTINGS, held_out=3)])
        for df in (vectors, flipped_labels_df)
    )
    assert (
        original_model.trees == flipped_model.trees
        and original_model.base_margin == flipped_model.base_margin
    )


def test_resumed_fit_matches_uninterrupted_fit(
    spark, vectors, binning, tmp_path, monkeypatch
):
    specs = [ModelSpec(replace(SMALL_SETTINGS, rounds=6, feature_fraction=0.75))]
    (expected,) = fit_models(vectors, "target", binning, specs)
    monkeypatch.setattr("riskframe.training.boosting.SAVE_EVERY", 2)
    with Booster(
        vectors, "target", binning, specs, str(tmp_path)
    ) as interrupted_booster:
        interrupted_booster.grow(until=3)
    with Booster(vectors, "target", binning, specs, str(tmp_path)) as resumed_booster:
        assert resumed_booster.n_trees == 3
        resumed_booster.grow(until=4)
        # Clear the cache to simulate losing all executors.
        spark.catalog.clearCache()
        assert resumed_booster.grow()[0].trees == expected.trees
    with Booster(
        vectors.where("id > 0"), "target", binning, specs, str(tmp_path)
    ) as changed_input_booster:
        assert changed_input_booster.n_trees == 0
    assert not list(Path(urlparse(get_checkpoint_folder(spark)).path).glob("blocks-*"))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_that_class(spark, binning, label):
    train_df = samples.create_vectors_df(spark, MATRIX, np.full(len(MATRIX), label))
    (model,) = fit_models(train_df, "target", binning, [ModelSpec(SMALL_SETTINGS)])
    np.testing.assert_allclose(
        predict_scores(train_df, model.forest()), label, atol=1e-12
    )


def test_rejects_invalid_labels_and_settings(spark, binning):
    with pytest.raises(InputError, match="0 or 1"):
        fit_models(
            samples.create_vectors_df(spark, MATRIX, LABELS * 2),
            "target",
            binning,
            [ModelSpec(SMALL_SETTINGS)],
        )
    with pytest.raises(ValueError, match="max_leaves"):
        BoostingSettings(max_leaves=1)


def test_bins_are_written_and_shuffled_once_and_derivatives_computed_once_per_tree(
    vectors, binning, as_if_huge, monkeypatch, executed_plans
):
    monkeypatch.setattr("riskframe.training.boosting.SAVE_EVERY", 1)
    row_counter = vectors.sparkSession.sparkContext.accumulator(0)
    original_derivatives = blocks._derivatives

    def derivatives_spy(models, grid, block):
        row_counter.add(len(block.labels))
        return original_derivatives(models, grid, block)

    monkeypatch.setattr(blocks, "_derivatives", derivatives_spy)
    fit_models(
        vectors,
        "target",
        binning,
        [ModelSpec(replace(SMALL_SETTINGS, rounds=2, max_depth=2))],
    )
    assert row_counter.value == 2 * len(MATRIX)
    written_columns = re.findall(
        r"ErrorIfExists, \[(.*)\]", "".join(executed_plans(in_full=True))
    )
    assert ["bins" in columns for columns, _ in groupby(written_columns)] == [
        False,
        True,
    ]
    final_plans = (plan.partition("== Initial Plan ==")[0] for plan in executed_plans())
    for plan in final_plans:
        assert not re.search(r"ShuffledHashJoin.*\n.*(Shuffle|Exchange)", plan), plan


def test_histogram_serialization_is_lossless_and_sparse():
    rng = np.random.default_rng(0)
    histogram = growth.build_histogram(
        rng.integers(0, 4, (9, 70_000), np.uint8), rng.normal(size=70_000) + 1j
    )
    assert np.array_equal(
        growth.deserialize_histogram(growth.serialize_histogram(histogram)), histogram
    )
    assert len(growth.serialize_histogram(histogram)) < histogram.nbytes / 50


def test_boosting_on_single_class_predicts_that_class_exactly(
    spark, tiny_dir, tmp_path
):
    applications_df = spark.read.parquet(f"{tiny_dir}/application_train.parquet").where(
        "target = 0"
    )
    applications_df.write.parquet(str(tmp_path / "application_train.parquet"))
    assert {
        row.probability
        for row in trees.regularized_boosting(spark, str(tmp_path), 1, 1).collect()
    } == {0.0}


@pytest.fixture(scope="module")
def stored_features(spark, data_dir, duck):
    rows = features.feature_matrix(spark, data_dir).where("origin = 'train'").collect()
    feature_names = [
        name
        for (name,) in duck.sql(
            "SELECT feature FROM model_features ORDER BY feature_no"
        ).fetchall()
    ]
    matrix = np.array([row.features for row in rows], np.float32).astype(float)
    return feature_names, matrix, np.array([row.target for row in rows])


def test_feature_bins_match_brute_force(spark, data_dir, stored_features):
    expected = []
    for name, column in zip(stored_features[0], stored_features[1].T):
        edges = brute_force.edges(column)
        counts = np.diff([0, *((column <= edge).sum() for edge in edges)])
        expected += [
            (name, bin_no, float(edge), int(count))
            for bin_no, (edge, count) in enumerate(zip(edges, counts), 1)
        ]
        expected += [(name, 0, None, int(np.isnan(column).sum()))] * bool(
            np.isnan(column).any()
        )
    assert_rows(trees.feature_bins(spark, data_dir), expected)


def test_tree_on_all_features_matches_brute_force(spark, data_dir, stored_features):
    feature_names, matrix, labels = stored_features
    ((splits, leaves),), _ = brute_force.boost(
        matrix, labels, replace(FULL_RUN, rounds=1)
    )
    result_df = trees.regularized_tree(spark, data_dir)
    expected_splits = [
        (node, feature_names[feature_index], float(threshold), default_direction)
        for node, (feature_index, threshold, default_direction) in splits.items()
    ]
    assert_rows(
        result_df.where("feature IS NOT NULL").drop("n_rows", "leaf_value"),
        expected_splits,
    )
    expected_leaves = [
        (node, len(rows), float(value)) for node, (rows, value) in leaves.items()
    ]
    assert_rows(
        result_df.where("feature IS NULL").select("node_no", "n_rows", "leaf_value"),
        expected_leaves,
    )


def test_boosting_on_numeric_application_columns_matches_brute_force(
    spark, data_dir, duck
):
    train_pdf = duck.sql("SELECT * FROM application_train").to_arrow_table().to_pandas()
    train_pdf = train_pdf.select_dtypes("number").fillna(-999)
    application_ids = train_pdf.pop("sk_id_curr")
    labels = train_pdf.pop("target")
    _, expected_scores = brute_force.boost(
        train_pdf.to_numpy(float),
        labels.to_numpy(),
        replace(FULL_RUN, rounds=10, leftmost_first=True),
    )
    assert_rows(
        trees.regularized_boosting(spark, data_dir),
        list(zip(application_ids, labels, expected_scores.tolist())),
    )
