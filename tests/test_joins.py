import pytest
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.operators.joins import (
    join_scores,
    join_features,
    resolve_join_column_names,
    semi_join,
    salted_join,
)
from tests.support import assert_rows, get_physical_plan


def test_third_duplicate_column_name_gets_no_suffix(spark):
    base_df, second_df, third_df = (
        spark.createDataFrame([(1, value)], "id int, a int") for value in (10, 20, 30)
    )
    joined_df = join_features(base_df, [second_df, third_df], "id")
    assert joined_df.first().asDict() == {"id": 1, "a_x": 10, "a_y": 20, "a": 30}


def test_rejects_suffixed_column_name_collision():
    with pytest.raises(InputError, match="a_x"):
        resolve_join_column_names(["a", "a_x"], ["a"])


def test_scores_are_joined_by_key_and_replace_placeholder_in_place(spark):
    template_df = spark.createDataFrame(
        [(0.5, 2), (0.5, 1), (0.5, 3)], "target double, id int"
    )
    scores_df = spark.createDataFrame(
        [(1, 0.1), (2, 0.2), (4, 0.4)], "id int, target double"
    )
    assert_rows(
        join_scores(template_df, scores_df, "id", "target"),
        [(0.1, 1), (0.2, 2), (None, 3)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    df = spark.range(0, 600, 1, 8).selectExpr(
        "CAST(CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS INT) AS key"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "id * 2 AS code")
    assert_rows(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr("id div 8000 AS key")
    joined_df = salted_join(skewed_df, spark.range(9).toDF("key"), ["key"], "inner")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 3000


def test_semi_join_broadcasts_only_small_key_sets(spark, request):
    df = spark.createDataFrame([(0, 1), (0, 1), (0, 5), (0, None)], "a int, id bigint")
    keys_df = spark.range(3)
    broadcast_join_df = semi_join(df, keys_df, ["id"])
    assert "Broadcast" in get_physical_plan(broadcast_join_df)
    request.getfixturevalue("as_if_huge")
    shuffle_join_df = semi_join(df, keys_df, ["id"])
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    for joined_df in (broadcast_join_df, shuffle_join_df):
        assert_rows(joined_df, [(0, 1), (0, 1)])
