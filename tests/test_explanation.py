import math
from itertools import combinations

import numpy as np
import pytest

from riskframe.model.explanation import explain, leaf_weights, shapley_values
from riskframe.model.forest import LEAF, NODE_DTYPE, Forest
from riskframe.queries.scoring import score_explanation_job
from tests import samples

N_FEATURES = 5


def worth(tree, node_index, row, known_features, background):
    node = tree[node_index]
    if node["place"] == LEAF:
        return node["leaf_value"]
    values = np.append(background[:, node["place"]], row[node["place"]])
    *background_left, row_left = np.where(
        np.isnan(values), node["missing_left"], values <= node["threshold"]
    )
    left_mask = np.array(background_left, bool)
    left_weight = (
        float(row_left)
        if node["place"] in known_features
        else left_mask.mean() if background_left else 0.5
    )
    branches = (
        ("left", left_weight, left_mask),
        ("right", 1 - left_weight, ~left_mask),
    )
    return sum(
        weight * worth(tree, node[side], row, known_features, background[mask])
        for side, weight, mask in branches
        if weight
    )


@pytest.mark.parametrize("seed", range(3))
def test_shapley_values_match_brute_force(seed):
    forest = samples.generate_random_forest(seed, N_FEATURES)
    rng = np.random.default_rng(seed)
    matrix = np.where(
        rng.random((16, N_FEATURES)) < 0.2, np.nan, rng.normal(size=(16, N_FEATURES))
    )
    background, rows = matrix[:12], matrix[12:]
    base_margin, contributions = shapley_values(
        forest, forest.occupancy(background.T, [np.arange(12)])[0], rows.T
    )

    subsets = [
        frozenset(indices)
        for size in range(N_FEATURES + 1)
        for indices in combinations(range(N_FEATURES), size)
    ]
    for row, actual in zip(rows, contributions.T):
        margins = {
            subset: sum(
                worth(tree, 0, row, subset, background) for tree in forest.trees()
            )
            for subset in subsets
        }
        expected = [
            sum(
                (margins[subset | {feature}] - margins[subset])
                / math.comb(N_FEATURES - 1, len(subset))
                for subset in subsets[:-1]
            )
            for feature in range(N_FEATURES)
        ]
        assert base_margin == pytest.approx(margins[frozenset()])
        np.testing.assert_allclose(actual * N_FEATURES, expected, atol=1e-12)


def test_reasons_rank_positive_contributions_and_break_ties_by_feature_order(spark):
    nodes = []
    for tree_no, (feature_index, effect) in enumerate(
        [(2, 1.0), (0, 1.0), (1, 4.0), (3, -2.0)], 1
    ):
        leaves = [
            (1, tree_no, node_no, LEAF, 0, False, -1, -1, value)
            for node_no, value in ((1, 0), (2, effect))
        ]
        nodes += [(1, tree_no, 0, feature_index, 0.5, True, 1, 2, 0), *leaves]
    forest = Forest(np.array(nodes, NODE_DTYPE))
    vectors = samples.create_vectors_df(spark, [np.zeros(4), np.ones(4)], [0, 0])
    low_risk, high_risk = sorted(
        explain(vectors, forest, leaf_weights(vectors, forest), "abcd").collect()
    )
    assert (high_risk.base_margin, high_risk.margin, high_risk.contributions) == (
        2,
        4,
        [0.5, 2, 0.5, -1],
    )
    assert (low_risk.reasons, high_risk.reasons) == (["d"], ["b", "a", "c"])


def test_stored_model_contributions_sum_to_margin(spark, tiny_dir):
    rows = score_explanation_job(spark, tiny_dir).collect()
    assert (
        len(rows) == spark.read.parquet(f"{tiny_dir}/application_test.parquet").count()
    )
    for row in rows:
        assert len(row.contributions) == 180 and len(row.reasons) == 4
        assert row.base_margin + sum(row.contributions) == pytest.approx(
            row.margin, abs=1e-10
        )
