import random
from riskframe.operators.metrics import approximate_auc, risk_bands, roc_auc, roc_curve
from tests.samples import NAN
from tests.support import assert_rows, pairwise_auc, get_physical_plan

SCHEMA = "fold int, target int, score double"
TWO_FOLDS = [
    (1, 0, 0.1),
    (1, 0, 0.4),
    (1, 1, 0.4),
    (1, 1, 0.8),
    (2, 0, 0.6),
    (2, 1, 0.7),
]


def expected_aucs(rows):
    scored_rows = [row for row in rows if row[2] is not None and row[2] == row[2]]
    groups = {
        group: [row[1:] for row in scored_rows if row[0] == group]
        for group, _, _ in scored_rows
    }
    return [
        (group, pairwise_auc(*zip(*group_rows))) for group, group_rows in groups.items()
    ]


def test_auc_matches_pairwise_reference(spark, many_partitions):
    rng = random.Random(3)
    edge_cases = [None, NAN, 0.0, -0.0, float("inf"), float("-inf"), 0.5]
    rows = [
        (
            rng.choice([None, 1, 1, 2]),
            rng.randint(0, 1),
            rng.choice([*edge_cases, rng.gauss(0, 1)]),
        )
        for _ in range(900)
    ]
    rows.append((3, 1, 0.5))
    result = roc_auc(spark.createDataFrame(rows, SCHEMA), "target", "score", ["fold"])
    assert_rows(result.select("fold", "auc"), expected_aucs(rows))


def test_auc_is_null_for_empty_input(spark):
    assert_rows(
        roc_auc(spark.createDataFrame([], SCHEMA), "target", "score"),
        [(0, 0, 0, None, None)],
    )


def test_approximate_auc_skips_sort_when_histogram_resolution_is_sufficient(spark):
    rng = random.Random(4)
    rows = [(1, label, rng.gauss(label, 1)) for label in [0, 1] * 2000]
    result = approximate_auc(
        spark.createDataFrame(rows, SCHEMA), "target", "score", ["fold"]
    )
    assert "rangepartitioning" not in get_physical_plan(result)
    assert_rows(
        result.select("fold", "approx_auc"), expected_aucs(rows), tolerance=0.001
    )


def test_approximate_auc_stays_accurate_when_all_scores_fall_in_one_bin(spark):
    rows = [(None, i // 50, 0.5 + i * 1e-12) for i in range(100)] + [
        (2, 0, 0.1),
        (2, 1, 0.9),
        (3, 1, 0.2),
    ]
    result = approximate_auc(
        spark.createDataFrame(rows, SCHEMA), "target", "score", ["fold"]
    )
    assert_rows(result.select("fold", "approx_auc"), [(None, 1.0), (2, 1.0), (3, None)])


def test_approximate_auc_matches_with_and_without_broadcasting_coarse_groups(
    spark, request
):
    rng = random.Random(4)
    gaussian_rows = [(1, label, rng.gauss(label, 1)) for label in [0, 1] * 2000]
    df = spark.createDataFrame(
        [*gaussian_rows, *((2, i % 2, 0.5 + i * 1e-12) for i in range(10))], SCHEMA
    )
    expected = approximate_auc(df, "target", "score", ["fold"]).collect()
    request.getfixturevalue("as_if_huge")
    assert_rows(approximate_auc(df, "target", "score", ["fold"]), expected)


def test_roc_curve_counts_at_or_above_each_threshold(spark, many_partitions):
    df = spark.createDataFrame([*TWO_FOLDS[:4], (1, 1, NAN), (2, 0, 0.3)], SCHEMA)
    expected = [
        (1, 0.8, 1, 0, 0.5, 0.0),
        (1, 0.4, 2, 1, 1.0, 0.5),
        (1, 0.1, 2, 2, 1.0, 1.0),
        (2, 0.3, 0, 1, None, 1.0),
    ]
    assert_rows(roc_curve(df, "target", "score", ["fold"]), expected)


def test_risk_bands_break_ties_by_key(spark, many_partitions):
    df = spark.createDataFrame(
        [(3, 0, 0.5), (1, 1, 0.5), (2, 1, 0.5)], "id int, target int, score double"
    )
    assert_rows(
        risk_bands(df, "id", "target", "score", 2),
        [(1, 2, 2, 0.5, 0.5, 0.5, 1.0), (2, 1, 0, 0.5, 0.5, 0.5, 1.0)],
    )
