import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from riskframe.errors import InputError
from riskframe.session import materialize, new_scratch_path, get_checkpoint_folder
from riskframe.sources.incremental import AppendTable, KeyedTable
from riskframe.sources.tables import read_input, read_table, write_table
from tests.support import assert_rows, get_physical_plan


def create_failing_df(spark):
    return spark.range(3).selectExpr("IF(id = 2, raise_error('lost'), id) AS id")


def get_scanned_versions(df):
    return {re.search(r"/(v\d{6})", path)[1] for path in df.inputFiles()}


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        write_table(create_failing_df(spark), str(tmp_path))
    assert_rows(read_table(spark, str(tmp_path)), [(0,)])
    write_table(spark.range(5, 6), str(tmp_path))
    assert_rows(read_table(spark, str(tmp_path)), [(5,)])


def test_partitioned_table_supports_partition_pruning(spark, tmp_path):
    stored_df = write_table(
        spark.range(9).selectExpr("CAST(id % 3 AS INT) AS fold", "id"),
        str(tmp_path),
        ["fold"],
    )
    assert stored_df.columns == ["fold", "id"]
    assert "PartitionFilters: [isnotnull(fold" in get_physical_plan(
        stored_df.where("fold = 1")
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="No table bureau"):
        read_input(spark, str(tmp_path), "bureau")


def test_append_is_idempotent_even_after_failed_attempt(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        table.add(create_failing_df(spark), "a")
    assert not table.holds("a")
    for delivery in ("a", "b", "a"):
        table.add(spark.range(2), delivery)
    assert_rows(table.read(), [(0,), (0,), (1,), (1,)])


def test_rejects_path_traversal_in_delivery_name(spark, tmp_path):
    with pytest.raises(ValueError, match="names a folder"):
        AppendTable(spark, str(tmp_path)).add(spark.range(1), "../elsewhere")


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_versions=2)
    for i in [0, 1, 2, 3, 1]:
        table.add(spark.range(i, i + 2).selectExpr("id", f"{i} AS delivery"), str(i))
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert_rows(table.read(matching=spark.range(1, 3)), [(1, 1), (2, 2)])
    assert len(get_scanned_versions(table.read())) == 2


def test_compaction_limits_version_count_without_rewriting_large_version(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), max_versions=3)
    table.add(spark.range(20_000), "large")
    for i in range(7):
        table.add(spark.range(max(i - 3, 0), numPartitions=1), str(i))
        assert (
            "v000001" in get_scanned_versions(table.read())
            and len(get_scanned_versions(table.read())) <= 3
        )
    assert table.holds("0") and table.read().count() == 20_006


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskframe.sources.incremental.BUCKET_BYTES", 8_000)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.add(spark.range(20_000).selectExpr("id", "'old' AS state"), "large")
    table.add(
        spark.range(7, 8, numPartitions=1).selectExpr("id", "'new' AS state"), "small"
    )
    matched_df = table.read(
        matching=spark.range(6, 8).selectExpr("CAST(id AS INT) AS id")
    )
    assert_rows(matched_df, [(6, "old"), (7, "new")])
    assert len(matched_df.inputFiles()) <= 3 and len(table.read().inputFiles()) > 16
    assert "PushedFilters: [In(id, [6,7])" in get_physical_plan(matched_df)
    assert table.read(matching=spark.range(0)).isEmpty()


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
