from collections import Counter

from riskframe.llm.blocks import Blocks
from tests.llm.samples import create_documents_df, generate_text


def test_hot_ids_and_duplicate_rows_are_distributed_evenly_and_in_order(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr("riskframe.llm.blocks.BLOCK_BYTES", 5_000)
    rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(100)]
    rows += [(None, generate_text(-seed, 10)) for seed in range(100)] + [
        (-1, generate_text(0, 10))
    ] * 100
    blocks = Blocks.of(create_documents_df(spark, rows, "id long, text string"))
    assigned_rows = blocks.rows.collect()
    assert blocks.count > 5
    assert Counter((row.id, row.text) for row in assigned_rows) == Counter(rows)
    for hot_id in (None, -1):
        block_ids = [
            block
            for _, block in sorted(
                (row.content, row.block) for row in assigned_rows if row.id == hot_id
            )
        ]
        assert block_ids == [index * blocks.count // 100 for index in range(100)]
