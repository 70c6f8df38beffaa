from dataclasses import replace

import pytest

from riskframe.errors import InputError
from riskframe.operators.columns import union_train_test
from riskframe.operators.features import FeatureSet, filter_histories
from riskframe.operators.profiles import STATISTICS
from riskframe.operators.vectors import as_columns
from riskframe.plans.features import build_feature_table
from riskframe.queries.features import feature_table_job
from riskframe.queries.shared_sql import feature_values_cte, query, encode_by_rank_sql
from tests import samples
from tests.support import assert_rows

NON_FEATURE_COLUMNS = ["origin", "target"]


@pytest.fixture(scope="module")
def fitted(spark):
    applications = union_train_test(*samples.applications(spark), "target")
    histories = samples.histories(spark)
    return (
        FeatureSet.fit(applications, histories, "id", NON_FEATURE_COLUMNS),
        applications,
        histories,
    )


def collect_vectors_by_id(vectors):
    return dict(vectors.select("id", "features").collect())


def test_feature_names_and_order_match_chained_joins(fitted):
    patterns = [
        "status_{}_x",
        "amt_{}",
        "loan_{}_x",
        "status_{}_y",
        "dpd_{}",
        "loan_{}_y",
        "status_{}",
    ]
    assert fitted[0].names == [
        "kind",
        "income",
        *(pattern.format(name) for pattern in patterns for name in STATISTICS),
    ]


def test_fills_only_numeric_application_features(fitted):
    feature_set, applications, histories = fitted
    vectors = collect_vectors_by_id(
        feature_set.vectors(applications, histories, ["id"])
    )
    assert vectors[1][:10] == [1, 100, 1.75, 4, 2, 3, 30, 3, 20, 60]
    assert vectors[1][18:22] == [30, 4 / 3, 25, 40]
    assert vectors[2] == [2, -999, 0, 1, 0, 0, None, 0, None, None] + [None] * 20
    assert vectors[4] == [4, 400] + [None] * 28


def test_wide_table_matches_feature_vectors(fitted):
    feature_set, applications, histories = fitted
    wide_df = build_feature_table(
        applications, histories, "id", NON_FEATURE_COLUMNS
    ).drop(*NON_FEATURE_COLUMNS)
    assert wide_df.columns == ["id", *feature_set.names]
    assert_rows(
        as_columns(
            feature_set.vectors(applications, histories, ["id"]), feature_set.names
        ),
        wide_df,
    )


@pytest.mark.parametrize("places", [[29, 0, 7, 3, 20, 1, 4], [6]])
def test_subset_selects_features_in_requested_order(fitted, places):
    feature_set, applications, histories = fitted
    full_vectors = collect_vectors_by_id(
        feature_set.vectors(applications, histories, ["id"])
    )
    subset_vectors = collect_vectors_by_id(
        feature_set.subset(places).vectors(applications, histories, ["id"])
    )
    assert subset_vectors == {
        key: [vector[index] for index in places] for key, vector in full_vectors.items()
    }


def test_vector_is_independent_of_other_applicants(fitted):
    feature_set, applications, histories = fitted
    applicant_df = applications.where("id = 5")
    expected = feature_set.vectors(applications, histories, ["id"]).where("id = 5")
    assert_rows(
        feature_set.vectors(
            applicant_df, filter_histories(applicant_df, histories, "id"), ["id"]
        ),
        expected,
    )


def test_filters_histories_when_applicants_exceed_broadcast_limit(fitted, as_if_huge):
    _, applications, histories = fitted
    (bureau,) = filter_histories(applications.where("id = 5"), histories[:1], "id")
    assert_rows(bureau.rows, histories[0].rows.where("id = 5"))


def test_updating_one_history_preserves_other_features(fitted):
    feature_set, applications, histories = fitted
    stale_df = feature_set.assemble(
        applications, feature_set.profiles(histories)[1:], ["id"]
    )
    assert_rows(
        feature_set.update(stale_df, histories[:1]),
        feature_set.vectors(applications, histories, ["id"]),
    )


def test_rejects_missing_columns_and_histories(fitted):
    feature_set, applications, (bureau, *other_histories) = fitted
    with pytest.raises(InputError, match="application lacks the columns income"):
        feature_set.vectors(
            applications.drop("income"), [bureau, *other_histories], ["id"]
        )
    with pytest.raises(InputError, match="bureau lacks the columns amt"):
        feature_set.vectors(
            applications,
            [replace(bureau, rows=bureau.rows.drop("amt")), *other_histories],
            ["id"],
        )
    with pytest.raises(InputError, match="histories bureau"):
        feature_set.vectors(applications, other_histories, ["id"])


def test_training_table_matches_stored_model_features(spark, data_dir, duck):
    df = feature_table_job(spark, data_dir)
    feature_names = [
        name
        for (name,) in duck.sql(
            "SELECT feature FROM model_features ORDER BY feature_no"
        ).fetchall()
    ]
    vectors_sql = "SELECT origin, sk_id_curr, target, list(value ORDER BY feature_no) FROM feature_values GROUP BY ALL"
    expected = [
        (*row[:3], *row[3])
        for row in duck.sql(
            query(feature_values_cte(coding=encode_by_rank_sql), vectors_sql)
        ).fetchall()
    ]
    assert df.columns == ["origin", "sk_id_curr", "target", *feature_names]
    assert_rows(df, expected)
