import math
from collections import Counter

import pytest

from riskframe.operators.folds import (
    assign_folds,
    assign_stable_folds,
    describe_folds,
    permute_labels,
    split_train_valid,
)
from tests import brute_force
from tests.support import assert_rows, get_physical_plan


@pytest.mark.parametrize("n_rows", [0, 1, 3, 12, 1003, 100_001])
def test_fold_assignment_matches_brute_force(spark, n_rows):
    assert dict(assign_folds(spark.range(n_rows), "id").collect()) == brute_force.folds(
        range(n_rows)
    )


def test_remainder_rows_are_assigned_to_first_folds(spark):
    sizes = Counter(
        row.fold for row in assign_folds(spark.range(12).repartition(5), "id").collect()
    )
    assert [sizes[fold] for fold in range(1, 6)] == [3, 3, 2, 2, 2]


def test_fold_assignment_avoids_shuffle(spark):
    assert "Exchange" not in get_physical_plan(assign_folds(spark.range(100), "id"))


def test_train_and_validation_sets_are_disjoint_and_complete(spark):
    train_df, valid_df = split_train_valid(assign_folds(spark.range(20), "id"), 2)
    assert valid_df.count() == 4
    assert_rows(train_df.union(valid_df).select("id"), spark.range(20))


def test_describe_folds_includes_empty_sets(spark):
    df = spark.createDataFrame([(7, 1, 1)], "id bigint, target bigint, fold int")
    assert_rows(
        describe_folds(df, "id", "target", n_folds=2),
        [
            (1, "train", 0, 0, None, None, None),
            (1, "valid", 1, 1, 1.0, 7, 7),
            (2, "train", 1, 1, 1.0, 7, 7),
            (2, "valid", 0, 0, None, None, None),
        ],
    )


def test_stable_folds_are_balanced_and_consistent_across_subsets(spark):
    folds = dict(assign_stable_folds(spark.range(10_000), "id").collect())
    assert (
        dict(assign_stable_folds(spark.range(500, 900), "id").collect()).items()
        <= folds.items()
    )
    for keys in (range(10_000), range(3, 10_000, 10), range(5000)):
        sizes = Counter(folds[key] for key in keys)
        assert all(
            abs(sizes[fold] - len(keys) / 5) <= 2 * math.sqrt(len(keys))
            for fold in range(1, 6)
        )


@pytest.mark.parametrize("n_positive", [0, 300, 1000])
def test_permute_labels_preserves_class_counts(spark, n_positive):
    df = spark.range(1000).selectExpr(
        "id", f"CAST(id < {n_positive} AS BIGINT) AS target"
    )
    permuted = permute_labels(df, "id", "target", "shuffled").collect()
    assert sum(row.shuffled for row in permuted) == n_positive
    assert sum(row.shuffled * row.target for row in permuted) == pytest.approx(
        n_positive**2 / 1000, abs=25
    )
