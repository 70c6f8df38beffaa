import math
from collections import defaultdict

import pytest

from riskframe.llm.mixing import (
    apply_mix,
    cyclic_weights,
    document_sizes,
    plan_cyclic_mix,
    plan_mix,
    compute_source_targets,
)
from riskframe.llm.queries import compute_source_mix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def assert_meets_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        sampling_rate = rows[0].target / max(rows[0].source_size, 1)
        assert all(
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
            for row in rows
            if row.size
        )
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    words_by_source = {"B": 10, "a": 100, "b": 800, "é": 0, None: 290}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(words_by_source.items())
    ]
    sizes_df = document_sizes(create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    weights_df = cyclic_weights(sizes_df, (5, 2, 1))
    assert_rows(
        weights_df, [("B", 5.0), ("a", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]
    )
    targets_df = compute_source_targets(sizes_df, weights_df).select("source", "target")
    assert_rows(
        targets_df, [("B", 30.0), ("a", 300.0), ("b", 290.0), ("é", 0.0), (None, 580.0)]
    )
    all_capped_df = (
        compute_source_targets(sizes_df, weights_df.where("source = 'a'"))
        .where("target > 0")
        .select("source", "target")
    )
    assert_rows(all_capped_df, [("a", 300.0)])


def test_deep_tree_meets_targets_regardless_of_partitioning(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr("riskframe.llm.mixing.FAN_IN", 8)
    rows = [
        (doc_id, "w " * (1 + doc_id * 7 % 90), f"s{doc_id % 7 if doc_id % 3 else 1}")
        for doc_id in range(600)
    ]
    docs_df = create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    plan_rows = plan_cyclic_mix(docs_df, (5, 2, 1)).collect()
    assert_meets_targets(plan_rows)
    assert sorted(plan_rows) == sorted(
        plan_cyclic_mix(docs_df.repartition(7), (5, 2, 1)).collect()
    )


def test_rounding_is_not_biased_by_document_length(spark, monkeypatch):
    monkeypatch.setattr("riskframe.llm.mixing.FAN_IN", 3)
    lengths = (1, 3, 10, 36)
    rows = [
        (4 * source + i, "w " * size, str(source))
        for source in range(2000)
        for i, size in enumerate(lengths)
    ]
    sizes_df = document_sizes(create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    plan_df = plan_mix(
        sizes_df,
        compute_source_targets(sizes_df, cyclic_weights(sizes_df, [1]), share=1.3),
    )
    assert dict(plan_df.groupBy("size").avg("copies").collect()) == pytest.approx(
        dict.fromkeys(lengths, 1.3), abs=0.04
    )


def test_apply_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (doc_id, text, ["a", None][doc_id % 2])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", "c"),
        (20, "twice", "c"),
        (20, "twice", "c"),
        (20, "same id", "c"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        "size",
        "copies",
        "document",
        "copy_no",
    )
    plan_df = plan_cyclic_mix(docs_df, (5, 2, 1))
    assert (
        plan_df.count() == len(rows)
        and plan_df.where("size = 0 AND copies > 0").isEmpty()
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert (
        mixed_df.columns == docs_df.columns
        and mixed_df.count() == plan_df.groupBy().sum("copies").first()[0]
    )
    capped_source_df = mixed_df.where("source = 'c'").select(
        "doc_id", "text", "copy_no"
    )
    assert_rows(
        capped_source_df,
        [(*row[:2], copy_no) for row in rows[-4:] for copy_no in (1, 2, 3)],
    )


def test_empty_input_returns_empty_plan(spark):
    assert (
        plan_cyclic_mix(
            create_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA), (5, 2, 1)
        ).collect()
        == []
    )


def test_query_allocates_full_word_budget_without_python_udfs(
    spark, data_dir, executed_plans
):
    sources_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source"
    )
    plan_rows = compute_source_mix(spark, data_dir).join(sources_df, "doc_id").collect()
    assert len(plan_rows) == sources_df.count() and all(
        row.taken == row.size * row.copies for row in plan_rows
    )
    assert sum({row.source: row.target for row in plan_rows}.values()) == pytest.approx(
        sum(row.size for row in plan_rows)
    )
    assert_meets_targets(plan_rows)
    assert_no_python_udfs(executed_plans())
