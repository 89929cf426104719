"""DuckDB reference queries that compute the exact expected results of the corpus jobs."""

from foldwise.llm.expressions import WORD_PATTERN
from foldwise.llm.jobs import URL_RULES

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

DOCUMENT_STATISTICS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}'))
            AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place FROM (SELECT *, unnest(range(1, len(words) - 3)) AS place FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place : place + 4]) > 1),
repeated AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_no FROM windows) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

PAGE_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Each iteration caps the sources whose share of the remaining budget exceeds twice their size.
SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')) AS size
    FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source),
levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, sum(IF(level * weight > 2 * source_size, -0.5, 1.5) * source_size)
        / sum(IF(level * weight > 2 * source_size, 0, weight))
    FROM levels, sources GROUP BY step HAVING step <= count(*))
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '{WORD_PATTERN}') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda place: array_to_string(words[place : place + 4], ' '))) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links ON doc_id = one)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
"""
