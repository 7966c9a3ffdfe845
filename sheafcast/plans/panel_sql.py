"""DuckDB SQL equivalents of the :mod:`sheafcast.plans.panel` jobs, plus base feed queries shared with other modules."""

from sheafcast.functions.months import MONTH_NAMES

MONTH_START = f"CASE WHEN yr BETWEEN 1900 AND 2099 THEN make_date(yr, list_position({MONTH_NAMES}, month_name), 1) END"
SPLIT = "CASE WHEN year(month_start) < 2020 THEN 'train' WHEN year(month_start) < 2022 THEN 'val' ELSE 'test' END"
LATEST_DELIVERY = """
    QUALIFY row_number() OVER (PARTITION BY crop, district, month_start ORDER BY loaded_at DESC, row_id DESC) = 1"""

DATED_ROWS = f"""
SELECT crop, district, {MONTH_START} AS month_start, row_id, loaded_at,
       if(isfinite(production), production, NULL) AS production,
       if(isfinite(harvested), harvested, NULL) AS harvested,
       if(isfinite(crop_yield), crop_yield, NULL) AS crop_yield
FROM monthly_harvest
WHERE crop IS NOT NULL AND district IS NOT NULL AND month_start IS NOT NULL"""

PANEL = f"FROM ({DATED_ROWS}) WHERE production >= 0 {LATEST_DELIVERY}"
HISTORY = f"FROM ({DATED_ROWS}) WHERE production IS NOT NULL {LATEST_DELIVERY}"
REPORTED_MONTHS = f"FROM ({DATED_ROWS}) {LATEST_DELIVERY}"

CLEAN_MONTHLY_PANEL = f"""
SELECT crop, district, month_start, row_id, production,
       coalesce(harvested, 0) AS harvested, coalesce(crop_yield, 0) AS crop_yield
FROM ({PANEL})"""

MERGE_MONTHLY_REVISIONS = f"""
WITH initial AS (FROM ({DATED_ROWS}) WHERE production >= 0 AND year(loaded_at) < 2024 {LATEST_DELIVERY})
SELECT crop, district, month_start, merged.row_id, merged.production, initial.production AS old_production,
       CASE WHEN initial.row_id IS NULL THEN 'inserted' WHEN initial.row_id = merged.row_id THEN 'kept'
            ELSE 'updated' END AS outcome
FROM ({PANEL}) merged LEFT JOIN initial USING (crop, district, month_start)"""

EXPORT_MONTHLY_PANEL = f"""
SELECT row_number() OVER (ORDER BY month_start, crop, district) AS line_no, year(month_start)::INT AS yr,
       monthname(month_start) AS month_name, district, crop, harvested, production, crop_yield
FROM ({PANEL})"""

MONTHLY_QUALITY_REPORT = f"""
SELECT year(loaded_at)::INT AS load_year, outcome,
       count(DISTINCT row_id) AS n_rows, count(*) - count(DISTINCT row_id) AS n_repeats
FROM (
    SELECT *, CASE WHEN crop IS NULL OR district IS NULL THEN 'no_key'
                   WHEN yr IS NULL OR yr NOT BETWEEN 1900 AND 2099 THEN 'bad_year'
                   WHEN {MONTH_START} IS NULL THEN 'bad_month'
                   WHEN production IS NULL OR NOT isfinite(production) THEN 'no_production'
                   WHEN production < 0 THEN 'negative'
                   WHEN row_id IN (SELECT row_id FROM ({PANEL})) THEN 'current'
                   ELSE 'superseded' END AS outcome
    FROM monthly_harvest)
GROUP BY ALL"""

LABEL_SPELLING_VARIANTS = r"""
WITH labels AS (
    SELECT 'crop' AS kind, crop AS label, count(DISTINCT row_id) AS n_rows FROM monthly_harvest GROUP BY crop
    UNION ALL
    SELECT 'district', district, count(DISTINCT row_id) FROM monthly_harvest GROUP BY district
), plain AS (
    SELECT *, lower(regexp_replace(label, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS lowered
    FROM labels WHERE label IS NOT NULL
), folded AS (
    SELECT kind, label, if(kind = 'crop', regexp_replace(lowered, 'e?s$', ''), lowered) AS folded, n_rows FROM plain
)
SELECT *, first(label) OVER (PARTITION BY kind, folded ORDER BY n_rows DESC, label) AS preferred
FROM folded
QUALIFY count(*) OVER (PARTITION BY kind, folded) > 1"""

CROP_DISTRICT_COVERAGE = f"""
WITH panel AS ({PANEL})
SELECT crop, count(DISTINCT district) AS n_districts,
       count(DISTINCT district) FILTER (year(month_start) >= 2022) AS n_testable,
       (SELECT count(DISTINCT district) FROM panel) - count(DISTINCT district) AS n_absent,
       count(*) AS n_rows, sum(production) AS total_production,
       min(month_start) AS first_month, max(month_start) AS last_month
FROM panel GROUP BY crop"""

CHRONOLOGICAL_SPLIT = f"""
SELECT crop, district, {SPLIT} AS split, count(*) AS n_rows,
       min(month_start) AS first_month, max(month_start) AS last_month, avg(production) AS mean_production
FROM ({PANEL}) GROUP BY ALL"""
