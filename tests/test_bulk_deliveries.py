from functools import partial

from riskframe.operators.profiles import build_nested_profile
from riskframe.operators.vocabulary import Vocabulary
from riskframe.plans.refresh import NestedProfileTable
from riskframe.sources.incremental import KeyedTable
from tests.support import assert_rows


def test_bulk_deliveries_are_compacted_when_limit_is_exceeded_or_small_delivery_arrives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskframe.sources.incremental.BUCKET_BYTES", 30_000)
    table = KeyedTable(spark, str(tmp_path), ["id"], bulk_deliveries=2)
    compaction_counts = []
    for delivery_id, size in enumerate([20_000, 20_000, 20_000, 20_000, 7, 1]):
        table.add(
            spark.range(size, numPartitions=1).selectExpr(
                "id", f"{delivery_id} AS delivery"
            ),
            str(delivery_id),
        )
        compaction_counts.append(len(list(tmp_path.glob("*-buckets-*"))))
    assert compaction_counts == [0, 0, 1, 1, 2, 2]
    matched_df = table.read(matching=spark.range(6, 8))
    assert_rows(matched_df, [(6, 4), (7, 3)])
    assert len(matched_df.inputFiles()) < len(table.read().inputFiles())


def test_bulk_loaded_profile_writes_each_delivery_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskframe.sources.incremental.BUCKET_BYTES", 1_000)
    df = spark.range(900).selectExpr(
        "id div 3 AS loan", "id div 9 AS owner", "hash(id) AS due"
    )
    vocabulary = Vocabulary.fit({"loans": df})
    table = NestedProfileTable(
        spark, str(tmp_path), "loans", "loan", "owner", vocabulary
    )
    for delivery_id in range(2):
        table.apply(df.where(f"pmod(due, 2) = {delivery_id}"), str(delivery_id))
    assert not list(tmp_path.glob("*/*-buckets-*"))
    assert_rows(
        table.read(),
        build_nested_profile(
            df, "loan", "owner", encode=partial(vocabulary.encode, table="loans")
        ),
    )
