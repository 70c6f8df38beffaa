from pyspark.sql import functions as F

from riskframe.functions.values import ntile_bucket
from riskframe.operators.ordering import add_row_numbers, add_running_totals
from tests.support import assert_rows


def create_skewed_df(spark):
    return spark.range(500).selectExpr(
        "CASE WHEN id < 300 THEN 0 WHEN id < 400 THEN id % 30 END AS part",
        "id",
        "id % 7 AS n",
    )


def test_running_totals_match_window_function(spark, many_partitions):
    df = create_skewed_df(spark)
    expected = df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY part ORDER BY id DESC)",
        "sum(n) OVER (PARTITION BY part)",
    )
    assert_rows(add_running_totals(df, ["part"], [F.desc("id")], ["n"]), expected)


def test_single_group_is_ranked_across_multiple_partitions(spark, many_partitions):
    ranked = (
        add_row_numbers(spark.range(4000), [], ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert all(row.position == row.id + 1 and row.group_size == 4000 for row in ranked)
    assert len({row.task for row in ranked}) >= 4


def test_ntile_bucket_matches_builtin_ntile(spark):
    df = spark.range(1, 25).selectExpr(
        "id AS total", "explode(sequence(1, id)) AS position"
    )
    ntile_expr = "ntile(5) OVER (PARTITION BY total ORDER BY position)"
    assert (
        df.selectExpr(f"{ntile_bucket('position', 'total', 5)} = {ntile_expr} AS same")
        .where("NOT same")
        .isEmpty()
    )
