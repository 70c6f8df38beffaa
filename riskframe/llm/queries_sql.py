"""DuckDB SQL equivalents of the corpus queries, limited to columns that do not depend on a fitted model."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

TEXT_STATISTICS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, {_WORDS} AS words,
        list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_transform(range(1, len(words) - 1), lambda n: array_to_string(words[n:n + 2], ' '))) AS content
    FROM texts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS} AS words FROM (SELECT doc_id, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 1, 2)), lambda n: array_to_string(words[n:n + 2], ' ')))
            AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION SELECT origin, partner FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = origin) AS n_shingles,
    min(reached.doc_id) AS component_id
FROM reached GROUP BY origin
"""
