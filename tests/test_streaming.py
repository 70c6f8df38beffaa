"""Check that streams and incremental tables match a full batch run, even after failures."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from riskframe.operators.metrics import roc_auc
from riskframe.operators.profiles import build_nested_profile, profile
from riskframe.operators.vocabulary import Vocabulary
from riskframe.plans.refresh import NestedProfileTable
from riskframe.queries.stored import load_inputs_and_model
from riskframe.sources import folders
from tests import samples
from tests.support import assert_rows


def split_into_three_batches(df):
    return [
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == bucket)
        for bucket in range(3)
    ]


def process_batch_then_fail(process_batch, batch_df, delivery):
    process_batch(batch_df, delivery)
    raise RuntimeError("power cut")


@pytest.fixture(scope="module")
def statements(spark):
    df = spark.createDataFrame(
        samples.generate_statements(300), samples.STATEMENT_SCHEMA
    )
    return df, Vocabulary.fit({"loans": df.where("loan > 30")})


@pytest.fixture(scope="module")
def lending(spark, tiny_dir):
    return load_inputs_and_model(spark, tiny_dir)


def test_retry_completes_partially_committed_delivery(
    spark, statements, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr("riskframe.sources.incremental.BUCKET_BYTES", 8_000)
    df, vocabulary = statements
    old_df = df.where("id <> 1 AND loan <> 2")
    new_df = df.where("id = 1 OR loan = 2")
    table = NestedProfileTable(spark, str(tmp_path), "loans", "loan", "id", vocabulary)
    table.apply(old_df, "old")
    mark_complete = folders.mark_complete

    def fail_last_table_commit(session, version):
        if "/profiles/" in version.path:
            raise RuntimeError("power cut")
        mark_complete(session, version)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(folders, "mark_complete", fail_last_table_commit)
        table.apply(new_df, "new")
    for _ in range(2):
        table.apply(new_df, "new")
    assert_rows(
        table.read(),
        build_nested_profile(
            df, "loan", "id", encode=partial(vocabulary.encode, table="loans")
        ),
    )
    assert_rows(
        table.read(outcome_of="new").where("outcome <> 'kept'").select("id", "outcome"),
        [(1, "inserted"), (2, "updated")],
    )
