"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = r"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/')
), places AS (
    SELECT row_number() OVER () AS number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT number, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT number, doc_id, place, string_agg(word, ' ') OVER fifty AS passage
    FROM words
    WINDOW fifty AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
), repeats AS (
    SELECT number, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT number, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words
    ANTI JOIN (SELECT number, unnest(range(place, place + 50)) AS place FROM repeats)
        USING (number, place)
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (number)
"""
