import math
import random
import re

import pytest

from riskframe.llm.decontamination import (
    WINDOW_WIDTHS,
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from riskframe.llm.queries import detect_benchmark_contamination
from riskframe.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    generate_words,
)
from tests.support import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def get_contamination_matches(spark, rows, items):
    matches = benchmark_matches(
        create_documents_df(spark, rows), create_documents_df(spark, items, ITEM_SCHEMA)
    )
    return matches.select(
        "document.id", "item_id", "first_word", "n_words", "similarity"
    )


def test_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    words_df = create_documents_df(
        spark, [(generate_words(1, 60),)], "words array<string>"
    )
    hashes = words_df.selectExpr("transform(words, word -> xxhash64(word))").first()[0]
    actual = window_fingerprints(words_df, WINDOW_WIDTHS, 3).collect()
    assert sorted(start for start, _ in actual) == list(range(0, 60, 3))
    for start, fingerprints in actual:
        for width, fingerprint in zip(WINDOW_WIDTHS, fingerprints, strict=True):
            bit_counts = [
                sum(value >> bit & 1 for value in hashes[start : start + width])
                for bit in range(64)
            ]
            assert fingerprint % 2**64 == sum(
                (2 * count > width) << bit for bit, count in enumerate(bit_counts)
            )


@pytest.mark.parametrize(
    "index", [HammingIndex(3, 4), HammingIndex(7, 4), HammingIndex(5, 2)]
)
def test_probe_finds_all_fingerprints_within_hamming_radius(spark, index):
    rng = random.Random(0)
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), index.radius)) for _ in range(500)
    ]
    rows = [
        (rng.randrange(-(2**63), 2**63), mask - (mask >> 63 << 64)) for mask in masks
    ]
    key_exprs = (
        f"array({', '.join(index.probe_keys(value, '2'))})"
        for value in ("value", "value ^ mask")
    )
    flip_masks = set(index.flips())
    for indexed_keys, probe_keys in (
        create_documents_df(spark, rows, "value long, mask long")
        .selectExpr(*key_exprs)
        .collect()
    ):
        assert any(
            indexed_key ^ probe_key in flip_masks
            for indexed_key, probe_key in zip(indexed_keys, probe_keys)
        )


@pytest.mark.parametrize(
    "lengths, index_rows", [((14, 18, 25, 34, 59, 130), 10**6), ((4, 6, 20), 500)]
)
def test_finds_items_of_any_length_at_any_offset(
    spark, monkeypatch, lengths, index_rows
):
    monkeypatch.setattr("riskframe.llm.decontamination.INDEX_ROWS", index_rows)
    items = [(length, generate_text(length, length)) for length in lengths]
    rows = [(-seed, generate_text(-seed - 0.5, 300)) for seed in range(1, 10)]
    expected = []
    for length, item in items:
        for offset in range(6):
            reformatted = item.replace(" ", ",\n", 2).replace("a", "A")
            rows.append(
                (
                    10 * length + offset,
                    f"{generate_text(0.25, offset)} {reformatted}. {generate_text(0.75, 5 * (offset % 2))}",
                )
            )
            expected.append((10 * length + offset, length, offset, length, 1.0))
    assert_rows(get_contamination_matches(spark, rows, items), expected)


def test_candidates_are_verified_by_shingle_weight(spark):
    template = generate_words(1, 24)
    answer = generate_words(2, 24)
    items = [
        (1, " ".join(template + answer)),
        (2, " ".join(template + generate_words(3, 24))),
    ]
    last_word_changed = template + answer[:-1] + ["other"]
    reordered = (template + answer)[::-1]
    rows = enumerate(
        map(" ".join, [last_word_changed, reordered, template + generate_words(4, 24)])
    )
    total_weight = 20 * math.log1p(2 / 2) + 24 * math.log1p(2 / 1)
    assert_rows(
        get_contamination_matches(spark, rows, items),
        [(0, 1, 0, 48, 1 - math.log1p(2 / 1) / total_weight)],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, as_if_huge):
    item = generate_text(1, 20)
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (50, "fine")]
    contaminated = [
        (None, item),
        (50, item),
        *[(51, f"{item} {item}")] * 2,
        (52, f"{'word ' * 50_000}{item}"),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, clean + contaminated), "document", "words", "n_items"
    )
    items = create_documents_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "?!")], ITEM_SCHEMA
    )
    matches = benchmark_matches(docs, with_clashing_columns(items, "item", "words"))
    flagged = flag_contaminated(docs, matches).select(
        "doc_id", "text", "contaminated", "n_items", "similarity"
    )
    assert_rows(
        flagged,
        [(*row, False, 0, 0.0) for row in clean]
        + [(*row, True, 2, 1.0) for row in contaminated],
    )
    assert_rows(
        drop_contaminated(docs, matches), [(*row, *["extra"] * 5) for row in clean]
    )


def test_skewed_items_and_duplicate_rows_are_salted(spark, as_if_huge, executed_plans):
    item = generate_text(1, 20)
    clean = [(1, generate_text(2, 30))] * 30
    contaminated = [(2, item)] * 30 + [
        (doc_id, f"{generate_text(doc_id, 5)} {item}") for doc_id in range(10, 40)
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, clean + contaminated), "_salt"
    )
    decontaminated = drop_contaminated(
        docs,
        benchmark_matches(docs, create_documents_df(spark, [(1, item)], ITEM_SCHEMA)),
    )
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated, [(*row, *["extra"] * 3) for row in clean])
    assert re.search(
        r"hashpartitioning\(item#\w+, _salt", "".join(executed_plans(in_full=True))
    )


def test_empty_tables_have_no_matches(spark):
    assert get_contamination_matches(spark, [], [(1, "a b c")]).collect() == []
    assert get_contamination_matches(spark, [(1, "a b c")], []).collect() == []


def test_query_flags_contaminated_documents_without_python_udfs(
    spark, data_dir, duck, executed_plans
):
    def load_normalized_texts(table):
        rows = duck.sql(f"SELECT #1, text FROM {table}").fetchall()
        return {key: re.sub(r"[\W_]+", " ", f" {text.lower()} ") for key, text in rows}

    items = load_normalized_texts("benchmark").values()
    expected = [
        (doc_id, sum(item in text for item in items))
        for doc_id, text in load_normalized_texts("documents").items()
    ]
    assert_rows(
        detect_benchmark_contamination(spark, data_dir).select("doc_id", "n_items"),
        expected,
    )
    assert_no_python_udfs(executed_plans())
