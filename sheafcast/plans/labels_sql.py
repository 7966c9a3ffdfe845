"""DuckDB SQL equivalent of the :mod:`sheafcast.plans.labels` job."""

# DuckDB computes edit distance on bytes, so each distinct character is first mapped to a single-byte placeholder.
GROUP_MISSPELT_LABELS = r"""
WITH RECURSIVE uses AS (
    SELECT crop, district, 1 AS n_rows FROM (SELECT DISTINCT row_id, crop, district FROM monthly_harvest)
    UNION ALL SELECT crop, district, 1 FROM (SELECT DISTINCT row_id, crop, district FROM seasonal_harvest)
    UNION ALL SELECT crop, district, 0 FROM forecast_requests
), labels AS MATERIALIZED (
    SELECT kind, label, lower(regexp_replace(label, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS folded,
           sum(n_rows)::BIGINT AS n_rows
    FROM (SELECT 'crop' AS kind, crop AS label, n_rows FROM uses
          UNION ALL SELECT 'district', district, n_rows FROM uses)
    WHERE label IS NOT NULL GROUP BY kind, label
), alphabet AS (
    SELECT string_agg(letter, '' ORDER BY place) AS letters, string_agg(chr(place::INT), '' ORDER BY place) AS bytes
    FROM (SELECT letter, row_number() OVER () AS place
          FROM (SELECT DISTINCT unnest(regexp_extract_all(folded, '(?s).')) AS letter FROM labels))
), narrow AS MATERIALIZED (
    SELECT kind, label, translate(folded, letters, bytes) AS form FROM labels, alphabet
), matches AS MATERIALIZED (
    SELECT kind, one.label, two.label AS other FROM narrow one JOIN narrow two USING (kind)
    WHERE levenshtein(one.form, two.form) <= least(2, greatest(length(one.form), length(two.form)) // 4)
), reached(kind, label, other) AS (
    FROM matches
    UNION SELECT reached.kind, reached.label, matches.other
    FROM reached JOIN matches ON reached.kind = matches.kind AND reached.other = matches.label
), grouped AS (
    SELECT reached.kind, reached.label, count(*) AS group_size, first(other ORDER BY n_rows DESC, other) AS preferred
    FROM reached JOIN labels ON reached.kind = labels.kind AND other = labels.label GROUP BY ALL
)
SELECT labels.*, n_matches, group_size, preferred
FROM labels
JOIN (SELECT kind, label, count(*) - 1 AS n_matches FROM matches GROUP BY ALL) USING (kind, label)
JOIN grouped USING (kind, label)"""
