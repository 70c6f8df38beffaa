import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.errors import InputError
from riskframe.llm.queries import classify_page_urls
from riskframe.llm.queries_sql import URL_VERDICTS
from riskframe.llm.url_filter import build_trie, find_matching_rules, classify_urls
from tests.llm.samples import create_documents_df, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows

RULE_SCHEMA = "host string, path string, verdict string"
HOSTS = st.text("ab.", max_size=4)
PATHS = st.text("ab/", max_size=4)


@given(
    st.dictionaries(
        st.tuples(HOSTS, PATHS), st.sampled_from(["allow", "block"]), min_size=10
    ),
    HOSTS,
    PATHS,
)
@settings(deadline=None, max_examples=300)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    expected = [
        (len(domain + prefix), verdict, domain + prefix)
        for (domain, prefix), verdict in rules.items()
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    trie = build_trie((*rule_key, verdict) for rule_key, verdict in rules.items())
    assert sorted(find_matching_rules(trie, host, path)) == sorted(expected)


@pytest.mark.parametrize("trie_bytes", [2**20, 4_000])
def test_longest_match_handles_ties_and_edge_case_urls(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr("riskframe.llm.url_filter.TRIE_BYTES", trie_bytes)
    rules = [
        ("Example.ORG", None, "block"),
        ("example.org", "/en/1", "allow"),
        ("org", "/", "allow"),
    ]
    rules += [
        ("test", "/a/", "allow"),
        ("test", "/a/", "block"),
        ("test", "/a/", "block"),
    ]
    long_path = "/a" * 50_000
    expected = [
        (
            "HTTP://WWW.Example.org/en/12?x=/y#z",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "allow",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "example.org", "block"),
        (
            "http://example.org?to=http://x.test/a/",
            "example.org",
            "",
            "example.org",
            "block",
        ),
        ("http://badexample.org/", "badexample.org", "/", "org/", "allow"),
        ("http://É.test/a", "É.test", "/a", None, "allow"),
        (f"x://test{long_path}", "test", long_path, "test/a/", "block"),
        ("example.org/en/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_clashing_columns(
        create_documents_df(spark, [row[:1] for row in expected], "url string"),
        "host",
        "verdict",
    )
    classified_df = classify_urls(
        pages_df, create_documents_df(spark, rules, RULE_SCHEMA)
    )
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_handles_empty_inputs_and_rejects_null_verdicts(spark):
    pages_df = create_documents_df(spark, [("http://a.test/",)], "url string")
    empty_rules_df = create_documents_df(spark, [], RULE_SCHEMA)
    assert_rows(
        classify_urls(pages_df, empty_rules_df, default="block").select(
            "rule", "verdict"
        ),
        [(None, "block")],
    )
    assert classify_urls(pages_df.where("false"), empty_rules_df).collect() == []
    with pytest.raises(InputError, match="verdict"):
        classify_urls(
            pages_df, create_documents_df(spark, [("a.test", "/", None)], RULE_SCHEMA)
        )


def test_query_matches_reference_sql(spark, data_dir, duck):
    assert_matches_sql(classify_page_urls(spark, data_dir), duck, URL_VERDICTS)
