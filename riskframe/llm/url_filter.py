"""Allow or block URLs by longest matching rule, using a broadcast trie.

The trie is keyed by host labels in reverse order, followed by complete path segments. Lookup cost
depends on the length of the URL, not on the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.llm.frames import text_or_empty, temp_column_name, with_struct_fields
from riskframe.session import materialize

ALLOW, BLOCK = "allow", "block"
TRIE_BYTES = 128 * 2**20

# Trie memory overhead per label or segment, excluding its characters.
_NODE_BYTES = 300
# Sentinel keys. They cannot collide with labels or segments, which never contain a slash.
_PATHS, _ENDINGS = "/", "//"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"

# A rule as (len(host + path), verdict, host + path). The greatest matching tuple takes precedence.
Match = tuple[int, str, str]


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie from (host, path, verdict) rules. The last segment of each path is indexed by length."""
    root: dict = {}
    for host, path, verdict in rules:
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *_reversed_host_labels(host),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        match = (len(host + path), verdict, host + path)
        node[last_segment] = max(match, node.get(last_segment, match))
    return root


def find_matching_rules(trie: dict, host: str, path: str) -> Iterator[Match]:
    """Yield every rule for ``host`` or a parent domain whose path is a prefix of ``path``."""
    segments = path.split("/")
    for domain_node in _walk_trie(trie, _reversed_host_labels(host)):
        for path_node, segment in zip(
            _walk_trie(domain_node.get(_PATHS), segments), segments
        ):
            for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    yield match


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` (null if none) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path; a null or empty host or path is a wildcard. Block rules
    take precedence over allow rules of equal length. Unmatched URLs get ``default``.

    The host spans from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    Rule sets larger than ``TRIE_BYTES`` are sharded across several tries, with one pass per shard.
    """
    rules = rules.select(
        _lower_ascii(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rules = materialize(rules.distinct())
    rule_bytes = F.expr(
        f"2 * octet_length(host || path) + {_NODE_BYTES} * (regexp_count(host || path, '[./]') + 4)"
    )
    total_bytes, n_invalid = rules.select(
        F.sum(rule_bytes), F.count_if(~text_or_empty("verdict").isin(ALLOW, BLOCK))
    ).first()
    if n_invalid or default not in (ALLOW, BLOCK):
        raise InputError(f"Every verdict must be {ALLOW!r} or {BLOCK!r}")

    host = _lower_ascii(F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, 1))
    path = F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, 2)
    match_col = temp_column_name()
    n_shards = math.ceil((total_bytes or 1) / TRIE_BYTES)
    for shard in range(n_shards):
        shard_rules = rules.where(
            F.pmod(F.xxhash64("host", "path"), F.lit(n_shards)) == shard
        )
        shard_match = _longest_match(
            pages.sparkSession.sparkContext.broadcast(
                build_trie(shard_rules.collect())
            ),
            host,
            path,
        )
        pages = (
            materialize(pages).withColumn(match_col, F.greatest(match_col, shard_match))
            if shard
            else pages.withColumn(match_col, shard_match)
        )
    verdict = F.coalesce(F.col(match_col).verdict, F.lit(default))
    result = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.col(match_col).rule.alias("rule"),
        verdict.alias("verdict"),
    )
    return with_struct_fields(pages, result).drop(match_col)


def _longest_match(trie: Broadcast, host: Column, path: Column) -> Column:
    match_type = pa.struct(
        {"length": pa.int64(), "verdict": pa.string(), "rule": pa.string()}
    )

    @F.arrow_udf("length long, verdict string, rule string")
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(find_matching_rules(trie.value, *url), default=(-1, None, None))
                for url in urls
            ],
            match_type,
        )

    return match_urls(host, path)


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _walk_trie(node: dict | None, keys: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and its descendants along ``keys``, stopping at the first missing key."""
    for key in (*keys, None):
        if node is None:
            return
        yield node
        node = node.get(key)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
