"""DuckDB reference SQL that the tests use to verify the results of this package's queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
widespread AS (SELECT content FROM lines WHERE content <> '' GROUP BY ALL HAVING count(DISTINCT source) >= 5),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
        count(*) FILTER (goes) AS removed
    FROM (SELECT *, content IN (FROM widespread) AS goes FROM lines) GROUP BY doc_id)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_removed FROM documents LEFT JOIN cleaned USING (doc_id)
"""

BENCHMARK_HITS = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS size,
        unnest([array_to_string(words[n : n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[n : n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hits, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n : n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents) WHERE len(words) > 0),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM entries),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM sized AS a JOIN sized AS b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other)
SELECT doc_id, (SELECT count(*) FROM entries WHERE entries.doc_id = grouped.doc_id) AS n_shingles, component_id
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) AS grouped
"""
