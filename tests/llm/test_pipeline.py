import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_low_quality_text,
    generate_text,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(-0.5, 30)
PASSAGE = generate_text(-0.25, 60)


def texts_to_documents_df(spark, texts):
    return create_documents_df(
        spark,
        [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = create_documents_df(
        spark, [(doc_id, 1) for doc_id in range(30)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    create_documents_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(60)} | {
        60: f"{PASSAGE}\n{generate_text(60, 200)}"
    }
    low_quality = {
        70 + 4 * i: generate_low_quality_text(4 * i, 200) for i in range(6)
    } | {100: None, 101: "too short"}
    duplicates = {110: clean[1], 111: apply_random_edits(clean[2], 0, 1)}
    overlapping = {
        120: f"{generate_text(120, 200)}\n{PASSAGE}",
        130: f"{generate_text(130, 90)} {ITEM} {generate_text(131, 90)}",
    }
    texts_to_documents_df(
        spark, (clean | low_quality | duplicates | overlapping).items()
    ).write.parquet(f"{folder}/documents.parquet")

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted((row.doc_id, row.text) for row in mixed_rows) == [
        *clean.items(),
        (120, f"{generate_text(120, 200)}\n"),
    ]
    assert all(row.n_chars == len(row.text) and row.copy_no == 1 for row in mixed_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 80)),
        (20, generate_text(1, 80)),
        (None, generate_text(2, 80)),
        (21, generate_text(3, 80)),
    ]
    docs_df = with_clashing_columns(
        texts_to_documents_df(spark, texts),
        "kept",
        "component_id",
        "kept_text",
        "id",
        "size",
    )
    result_df = stage(spark, docs_df, folder)
    assert [
        column for column in result_df.dtypes if column[0] != "copy_no"
    ] == docs_df.dtypes
    assert {(20, "extra"), (None, "extra"), (21, "extra")} <= {
        (row.doc_id, row.kept) for row in result_df.collect()
    }
    assert stage(spark, texts_to_documents_df(spark, []), folder).collect() == []
