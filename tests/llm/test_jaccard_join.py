import random
from fractions import Fraction
from itertools import combinations

import pytest

from riskframe.llm.components import connected_components
from riskframe.llm.jaccard_join import drop_near_duplicates, similarity_components
from riskframe.llm.queries import find_similar_documents
from riskframe.llm.queries_sql import SIMILAR_DOCUMENTS
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    generate_words,
)
from tests.support import assert_matches_sql, assert_rows


def find_connected_components(edges):
    parents = {}

    def find_root(node):
        return find_root(parents[node]) if node in parents else node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def brute_force_clusters(rows, n_words, threshold):
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words, 0) + 1) if words else ()
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + n_words]) for start in starts})
        )
    pairs = combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    )
    find_root = find_connected_components(
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if len(set_a & set_b) >= threshold * len(set_a | set_b)
    )
    return [
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in shingle_sets
    ]


def build_corpus():
    texts = [
        apply_random_edits(generate_text(base, 150), seed, seed % 5)
        for base in range(3)
        for seed in range(60)
    ]
    long_text = generate_words(9, 400)
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        f"{generate_text(7, 60)} {generate_text(300 + seed, seed)}"
        for seed in range(25)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "É",
        "é",
        generate_text(0, 150).upper(),
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    return [*zip(ids, texts), (ids[0], texts[0]), (None, texts[1]), (None, None)]


@pytest.mark.parametrize("n_words, threshold", [(3, "0.9"), (5, "0.8")])
def test_components_match_brute_force(spark, monkeypatch, n_words, threshold):
    monkeypatch.setattr("riskframe.llm.blocks.BLOCK_BYTES", 50_000)
    monkeypatch.setattr("riskframe.llm.blocks.BUCKET_RECORDS", 10_000)
    monkeypatch.setattr("riskframe.llm.jaccard_join.GROUP_TOKENS", 600)
    actual = similarity_components(
        create_documents_df(spark, build_corpus()), n_words, float(threshold)
    )
    assert_rows(
        actual, brute_force_clusters(build_corpus(), n_words, Fraction(threshold))
    )


def test_skewed_corpus_matches_brute_force_with_salting(spark, as_if_huge):
    texts = [
        (
            apply_random_edits(generate_text(1, 200), seed, 1)
            if seed % 3 == 0
            else generate_text(seed % 40, 30)
        )
        for seed in range(240)
    ]
    rows = list(enumerate(texts))
    assert_rows(
        similarity_components(create_documents_df(spark, rows)),
        brute_force_clusters(rows, 5, Fraction(4, 5)),
    )


def test_ids_with_many_distinct_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("riskframe.llm.blocks.BLOCK_BYTES", 15_000)
    rows = [
        (doc_id, apply_random_edits(generate_text(doc_id % 20, 120), doc_id, 1))
        for doc_id in range(60)
    ]
    rows += [
        (doc_id, apply_random_edits(generate_text(seed % 8, 120), -seed, 1))
        for seed in range(40)
        for doc_id in (100, None)
    ]
    assert_rows(
        similarity_components(create_documents_df(spark, rows)),
        brute_force_clusters(rows, 5, Fraction(4, 5)),
    )


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    at_threshold = "a b c d"
    below_threshold = "a b c x y"
    rows = [
        (5, "a b c d e"),
        (7, at_threshold),
        (8, below_threshold),
        (2, "z"),
        (2, "z"),
        (None, "z"),
        (3, None),
        (4, None),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "id", "size", "component_id"
    )
    deduplicated = drop_near_duplicates(docs, shingle_words=1)
    assert deduplicated.columns == docs.columns
    expected = [
        (5, "a b c d e"),
        (8, below_threshold),
        (2, "z"),
        (None, "z"),
        (3, None),
        (4, None),
    ]
    assert_rows(deduplicated, [(*row, *["extra"] * 5) for row in expected])


def test_empty_table_has_no_components(spark):
    assert similarity_components(create_documents_df(spark, [])).collect() == []


def test_finds_components_of_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 50) for leaf in range(30)),
        (70, 70),
        (3, 50),
    ]
    find_root = find_connected_components(edges)
    expected = {
        (node, find_root(node))
        for edge in edges
        for node in edge
        if find_root(node) != node
    }
    assert_rows(
        connected_components(create_documents_df(spark, edges, "a long, b long")),
        expected,
    )


def test_query_matches_reference_sql(spark, data_dir, duck):
    assert_matches_sql(find_similar_documents(spark, data_dir), duck, SIMILAR_DOCUMENTS)
