import gc
import math
import operator
import weakref
from functools import reduce
from xml.etree import ElementTree

import duckdb
import numpy as np
import pytest

from riskframe.errors import ModelError
from riskframe.model.forest import NODE_COLUMNS, NODE_SCHEMA, Forest
from riskframe.model.pmml import to_pmml
from riskframe.model.scoring import (
    fold_margins,
    leaf_counts,
    predict,
    predict_out_of_fold,
    predict_with_margin,
    staged_margins,
)
from riskframe.model.sql_export import score_with_sql, to_spark_sql, to_sql
from riskframe.model.store import RiskModel, load_model, save_feature_set, save_model
from riskframe.operators.features import FeatureSet
from riskframe.operators.vectors import as_columns
from riskframe.plans.export import export_model, score_from_pmml, score_from_sql
from riskframe.queries.stored import load_inputs_and_model
from riskframe.session import materialize
from tests import samples
from tests.support import assert_rows, get_physical_plan

FEATURE_NAMES = ["kind", "income"]
THRESHOLD = 0.1 + 0.2


def split(node_no, feature, threshold, missing_left, left, right):
    return (node_no, False, feature, threshold, missing_left, left, right, 0.0)


def leaf(node_no, value):
    return (node_no, True, "", 0.0, False, -1, -1, value)


TREES = {
    (1, 1): [
        split(0, "kind", 1.0, True, 9, 4),
        leaf(9, -1.0),
        split(4, "income", THRESHOLD, False, 2, 3),
        leaf(2, 2.0),
        leaf(3, 3.0),
    ],
    (1, 2): [leaf(0, 0.25)],
    (2, 1): [split(0, "kind", 0.0, False, 1, 2), leaf(1, -2.0), leaf(2, 0.5)],
}
VECTORS = [
    [1.0, 9.0],
    [None, 9.0],
    [2.0, THRESHOLD],
    [2.0, math.nextafter(THRESHOLD, 1)],
    [2.0, None],
    [0.0, 0.0],
]
MARGINS = [
    [-0.75, 0.5],
    [-0.75, 0.5],
    [2.25, 0.5],
    [3.25, 0.5],
    [3.25, 0.5],
    [-0.75, -2.0],
]


def logistic(margin):
    return 1 / (1 + math.exp(-margin))


FIRST_FOLD_SCORES = [
    (row_id, margin, logistic(margin)) for row_id, (margin, _) in enumerate(MARGINS)
]


def node_table(spark, trees=TREES):
    return spark.createDataFrame(
        [(0, *tree_key, *node) for tree_key, nodes in trees.items() for node in nodes],
        NODE_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    feature_set = FeatureSet.fit(samples.applications(spark)[0], [], "id", ["target"])
    return RiskModel(feature_set, Forest.from_table(node_table(spark), FEATURE_NAMES))


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(
        list(enumerate(VECTORS)), "id int, features array<double>"
    )


def test_threshold_values_go_left_and_missing_values_follow_default_direction(
    vectors, model
):
    scored_df = fold_margins(vectors, model.forest)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_rows(scored_df, list(enumerate(MARGINS)))


def test_ensemble_averages_probabilities_not_margins(vectors, model):
    expected = [
        (row_id, (logistic(margin_1) + logistic(margin_2)) / 2)
        for row_id, (margin_1, margin_2) in enumerate(MARGINS)
    ]
    assert_rows(predict(vectors, model.forest), expected)


def test_each_row_is_scored_by_its_own_fold(vectors, model):
    scored_df = predict_out_of_fold(
        vectors.where("id < 3").selectExpr("id + 1 AS fold", "features"), model.forest
    )
    assert_rows(scored_df, [(1, logistic(-0.75)), (2, logistic(0.5)), (3, None)])


def test_staged_margins_accumulate(vectors, model):
    staged_df = staged_margins(vectors.where("id = 2"), model.forest, {1: [1, 1, 2]})
    assert_rows(staged_df, [(2, 1, 1, 1, 2.0), (2, 1, 2, 1, 2.0), (2, 1, 3, 2, 2.25)])


def test_counts_rows_per_leaf(vectors, model):
    counts_df = leaf_counts(
        vectors, model.forest.fold(2), {"n_all": "true", "n_early": "nullif(id, 0) < 3"}
    )
    assert_rows(counts_df, [(2, 1, 1, 1, 0), (2, 1, 2, 5, 2)])


def test_save_and_load_round_trip(spark, model, tmp_path):
    save_model(model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path), "id")
    assert loaded.feature_set.features == model.feature_set.features
    assert_rows(
        loaded.feature_set.vocabulary.entries, model.feature_set.vocabulary.entries
    )
    assert set(loaded.node_table().select(NODE_COLUMNS).collect()) == set(
        node_table(spark).select(NODE_COLUMNS).collect()
    )


def test_rejects_model_without_trees(spark, model, tmp_path):
    save_feature_set(model.feature_set, str(tmp_path))
    with pytest.raises(ModelError, match="incomplete.*model_nodes"):
        load_model(spark, str(tmp_path), "id")


@pytest.mark.parametrize(
    "nodes, reason",
    [
        ([], "between 1 and"),
        (
            [split(0, "other", 0.0, True, 1, 2), leaf(1, 0.0), leaf(2, 0.0)],
            "unknown feature",
        ),
        ([split(0, "kind", 0.0, True, 1, 7), leaf(1, 0.0)], "unknown right child"),
        ([split(0, "kind", 0.0, True, 1, 0), leaf(1, 0.0)], "parents"),
        ([leaf(0, 0.0), leaf(1, 0.0)], "parents"),
        ([leaf(0, 0.0), leaf(0, 1.0)], "twice"),
        ([leaf(1, 0.0)], "start at node 0"),
        ([leaf(0, None)], "empty field"),
    ],
)
def test_rejects_malformed_trees(spark, nodes, reason):
    with pytest.raises(ModelError, match=reason):
        Forest.from_table(node_table(spark, {(1, 1): nodes}), FEATURE_NAMES)


def test_pmml_and_sql_exports_preserve_scores(model, vectors, tmp_path):
    export_model(RiskModel(model.feature_set, model.forest.fold(1)), str(tmp_path))
    assert_rows(
        score_from_pmml(vectors, FEATURE_NAMES, str(tmp_path)), FIRST_FOLD_SCORES
    )
    assert_rows(score_from_sql(vectors, str(tmp_path)), FIRST_FOLD_SCORES)


def test_sql_scores_release_size_model_without_codegen_fallback(spark, tiny_dir):
    inputs, model = load_inputs_and_model(spark, tiny_dir)
    extra_trees = samples.generate_random_forest(
        0, 180, n_trees=30, n_splits=35
    ).between(0, 30)
    release_forest = reduce(
        Forest.followed_by, [model.forest.last_fold(), *[extra_trees] * 98]
    )
    assert release_forest.n_trees == 3000
    df = materialize(
        model.feature_set.vectors(inputs.test, inputs.histories, ["sk_id_curr"])
    )
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        scored_df = score_with_sql(
            df, to_spark_sql(release_forest, model.feature_set.names)
        )
        assert_rows(scored_df.drop("features"), predict_with_margin(df, release_forest))
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_sql_export_runs_in_duckdb(model, vectors):
    conn = duckdb.connect().register(
        "model_input", as_columns(vectors, FEATURE_NAMES).toArrow()
    )
    scored = conn.sql(to_sql(model.forest.fold(1), FEATURE_NAMES, quote='"'))
    assert_rows(scored.select("id, margin, probability").fetchall(), FIRST_FOLD_SCORES)


def test_pmml_export_preserves_margins_under_standard_semantics(model):
    comparisons = {"lessOrEqual": operator.le, "greaterThan": operator.gt}

    def evaluate_tree(node, inputs):
        for child in node.findall("{*}Node"):
            predicate = child[0].attrib
            value = inputs[child[0].get("field")]
            if value is None:
                if child.get("id") == node.get("defaultChild"):
                    return evaluate_tree(child, inputs)
            elif comparisons[predicate["operator"]](value, float(predicate["value"])):
                return evaluate_tree(child, inputs)
        return float(node.get("score"))

    roots = ElementTree.fromstring(
        to_pmml(model.forest.fold(1), FEATURE_NAMES)
    ).findall(".//{*}TreeModel/{*}Node")
    margins = [
        sum(evaluate_tree(root, dict(zip(FEATURE_NAMES, vector))) for root in roots)
        for vector in VECTORS
    ]
    assert margins == [margin for margin, _ in MARGINS]


def test_pmml_export_rejects_multiple_folds(model):
    with pytest.raises(ModelError, match="one fold"):
        to_pmml(model.forest, FEATURE_NAMES)


def test_sql_for_thousands_of_stumps_stays_within_parser_depth_limit(spark, vectors):
    forest = Forest.from_table(
        node_table(spark, {(1, tree_no): TREES[2, 1] for tree_no in range(1, 3001)}),
        FEATURE_NAMES,
    )
    scored_df = score_with_sql(
        as_columns(vectors, FEATURE_NAMES), to_sql(forest, FEATURE_NAMES)
    )
    assert_rows(
        scored_df.select("id", "margin"),
        [(row_id, 3000 * margins[1]) for row_id, margins in enumerate(MARGINS)],
    )


def test_scoring_releases_batch_without_cyclic_gc():
    forest = samples.generate_random_forest(0, 4)
    columns = np.zeros((4, 10))
    batch_ref = weakref.ref(columns)
    gc.disable()
    try:
        forest.margins(columns)
        del columns
        assert batch_ref() is None
    finally:
        gc.enable()
