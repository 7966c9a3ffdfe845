"""DuckDB reference implementations of ``queries``, for the results that can be expressed in SQL."""

PAGE_URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), rests AS (
    SELECT row_number() OVER () AS row_no, page_id,
           if(contains(url, '://'), split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1), '') AS rest
    FROM pages
), urls AS (
    SELECT row_no, page_id,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           rest[length(host) + 1:] AS path
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id,
           strlen(payload) >= 1000 AND page_id IS DISTINCT FROM last_id AS revisits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, last_id, NULL) AS refers_to
FROM payloads
"""

# The columns of ``document_quality`` that don't depend on other documents.
DOCUMENT_MEASURES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY row_no, eight) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n_covered FROM repeated, range(8) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no)
"""

DEDUPLICATED_LINES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM placed
), shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id < keeper, false) AS is_lost FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_lost), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

LETTER_RUNS = r"""
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents
"""


def build_spelling_groups_sql(words_sql: str) -> str:
    """Build SQL that groups the words from ``words_sql`` by spelling, matching on single-character deletions."""
    return f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({words_sql}) WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), shortened AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT one.word, two.word AS other FROM shortened one JOIN shortened two USING (place, rest)
    WHERE one.word <> two.word
    UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
), best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n, first(other ORDER BY n DESC, other) AS best
    FROM near JOIN words ON other = words.word GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, if(best_n >= 10 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), paths(word, root, onward) AS (
    SELECT word, word, form FROM forms
    UNION ALL SELECT paths.word, forms.word, forms.form FROM paths JOIN forms ON onward = forms.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN paths USING (word) WHERE onward IS NULL
"""


SPELLING_VARIANTS = build_spelling_groups_sql(LETTER_RUNS)
