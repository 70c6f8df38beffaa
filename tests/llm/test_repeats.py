import hashlib
import re
import time
from contextlib import suppress
from os.path import commonprefix
from pathlib import Path

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import repeats
from riskframe.llm.loser_tree import merge_runs
from riskframe.llm.queries import find_repeated_passages
from riskframe.llm.repeats import remove_repeats, strip_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def document_sort_key(row):
    doc_id, text = row
    return (
        doc_id is None,
        doc_id or 0,
        int.from_bytes(
            xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
        ),
    )


def brute_force_remove_repeats(rows, window_size):
    """Yield each row's ID, text, removed spans and retained bytes, tracking all previously seen windows in a set."""
    seen_windows = set()
    for doc_id, text in sorted(rows, key=document_sort_key):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen_windows:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen_windows.add(data[start : start + window_size])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, text, [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def build_corpus():
    base_text = generate_text(1, 400)
    passage = generate_text(2, 40)
    texts = [
        base_text,
        base_text,
        *(apply_random_edits(base_text, seed, 6) for seed in range(8)),
        *EDGE_CASE_TEXTS,
        "abc" * 200,
        passage * 2,
    ]
    texts += [
        f"{generate_text(100 + seed, 15)} {passage[: 60 + 9 * seed]} {generate_text(200 + seed, 15)}"
        for seed in range(20)
    ]
    rows = [((37 * i) % 101 - 20, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[3],
        (rows[4][0], generate_text(3, 50)),
        (None, generate_text(3, 60)),
        (None, None),
    ]


def run_remove_repeats(spark, rows, window_size):
    return remove_repeats(create_documents_df(spark, rows), window_size).drop(
        "kept_text"
    )


@given(st.lists(st.lists(st.text("ab\0", max_size=5).map(str.encode)), max_size=9))
@settings(deadline=None)
def test_loser_tree_merges_runs_and_reports_common_prefix_lengths(runs):
    def with_prefix_lengths(strings):
        return [
            (len(commonprefix([previous, string])), string)
            for previous, string in zip([b"", *strings], strings)
        ]

    runs = [sorted(string.ljust(5, b"\0") for string in run) for run in runs]
    merged = list(
        merge_runs(
            [
                [
                    (prefix_len, string[prefix_len:].rstrip(b"\0"))
                    for prefix_len, string in with_prefix_lengths(run)
                ]
                for run in runs
            ],
            5,
        )
    )
    assert [entry[1:] for entry in merged] == with_prefix_lengths(sorted(sum(runs, [])))
    assert [
        [string for source, _, string in merged if source == run_index]
        for run_index in range(len(runs))
    ] == runs


@pytest.mark.parametrize("window", [1, 9, 100])
def test_single_block_matches_brute_force(spark, window):
    assert_rows(
        run_remove_repeats(spark, build_corpus(), window),
        list(brute_force_remove_repeats(build_corpus(), window)),
    )


@pytest.mark.parametrize("fan_in, crowded_prefix", [(1024, 256), (3, 4)])
def test_multiple_blocks_merge_levels_and_skewed_prefixes_match_brute_force(
    spark, monkeypatch, fan_in, crowded_prefix
):
    monkeypatch.setattr("riskframe.llm.blocks.BLOCK_BYTES", 12_000)
    monkeypatch.setattr("riskframe.llm.blocks.BUCKET_RECORDS", 500)
    monkeypatch.setattr("riskframe.llm.repeats.RUN_BYTES", 500_000)
    monkeypatch.setattr("riskframe.llm.repeats.FAN_IN", fan_in)
    monkeypatch.setattr("riskframe.llm.repeats.CROWDED_PREFIX", crowded_prefix)
    assert_rows(
        run_remove_repeats(spark, build_corpus(), 100),
        list(brute_force_remove_repeats(build_corpus(), 100)),
    )


@pytest.mark.parametrize("fan_in, crowded_prefix", [(3, 256), (1024, 16)])
def test_large_runs_are_batched_and_shuffle_files_are_cleaned_up(
    spark, monkeypatch, fan_in, crowded_prefix
):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr("riskframe.llm.blocks.BLOCK_BYTES", 12_000)
    monkeypatch.setattr(repeats, "WAVE_BYTES", 1)
    monkeypatch.setattr(repeats, "CROWDED_SHARE", 0)
    monkeypatch.setattr(repeats, "FAN_IN", fan_in)
    monkeypatch.setattr(repeats, "CROWDED_PREFIX", crowded_prefix)
    batch_dfs = []
    original_union_all = repeats.union_all
    existing_files = list_shuffle_files()
    monkeypatch.setattr(
        repeats,
        "union_all",
        lambda span_dfs: batch_dfs.extend(span_dfs) or original_union_all(span_dfs),
    )
    result_df = run_remove_repeats(spark, build_corpus(), 100)

    text_bytes = sum(len(text or "") for _, text in build_corpus())
    deadline = time.monotonic() + 10
    while True:
        with suppress(FileNotFoundError):
            if (
                sum(
                    path.stat().st_size
                    for path in list_shuffle_files() - existing_files
                )
                < text_bytes / 4
            ):
                break
        assert time.monotonic() < deadline, "The runs are still on disk"
    assert len(batch_dfs) > 1 and not any(batch_df.isEmpty() for batch_df in batch_dfs)
    assert_rows(result_df, list(brute_force_remove_repeats(build_corpus(), 100)))


def test_skewed_ids_spanning_multiple_blocks_match_brute_force(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr("riskframe.llm.blocks.BLOCK_BYTES", 6_000)
    rows = [
        ([i, 20, None][i % 3], apply_random_edits(generate_text(i % 4, 120), i, 3))
        for i in range(60)
    ]
    rows += [(20, generate_text(9, 60))] * 30 + [(None, None)] * 5
    assert_rows(
        run_remove_repeats(spark, rows, 100),
        list(brute_force_remove_repeats(rows, 100)),
    )


def test_strip_repeats_drops_partial_utf8_characters_and_fully_duplicated_rows(spark):
    rows = [(1, "éabcdefgh"), (2, "x©abcdefghy"), (3, "éabcdefgh"), (4, None), (5, "")]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "id", "block", "result", "kept_text"
    )
    stripped_df = strip_repeats(docs_df, 8)
    assert stripped_df.columns == docs_df.columns
    expected = [(1, "éabcdefgh"), (2, "xy"), (4, None), (5, "")]
    assert_rows(stripped_df, [(*row, *["extra"] * 6) for row in expected])


def test_handles_empty_input_and_null_text(spark):
    assert run_remove_repeats(spark, [], 100).collect() == []
    assert_rows(run_remove_repeats(spark, [(1, None)], 100), [(1, None, [], b"")])


def test_query_matches_brute_force(spark, tiny_dir):
    rows = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, text, spans, retained_bytes in brute_force_remove_repeats(rows, 100)
    ]
    assert_rows(find_repeated_passages(spark, tiny_dir), expected)
