"""DuckDB reference queries for :mod:`sheafcast.plans.features`."""

from sheafcast.plans.panel_sql import (
    DATED_ROWS,
    LATEST_DELIVERY,
    PANEL,
    REPORTED_MONTHS,
    SPLIT,
)
from sheafcast.plans.series_sql import (
    FILL_SERIES_CALENDAR,
    SERIES_WINDOW,
    lags_and_means_sql,
)

MONTH_ON_CIRCLE = """
    sin(2 * pi() * month(month_start) / 12) AS month_sin, cos(2 * pi() * month(month_start) / 12) AS month_cos"""

_FEATURES = f"""
    crop, district, month_start, year(month_start)::INT AS yr, production, coalesce(harvested, 0) AS harvested,
    coalesce(crop_yield, 0) AS crop_yield, {MONTH_ON_CIRCLE}, {lags_and_means_sql()}"""

BUILD_FEATURE_TABLE = f"SELECT {_FEATURES} FROM ({PANEL}) {SERIES_WINDOW}"

EVALUATION_FEATURES = f"SELECT {_FEATURES} FROM ({REPORTED_MONTHS}) {SERIES_WINDOW} QUALIFY production IS NOT NULL"

PAST_ONLY_FEATURES = f"""
SELECT crop, district, month_start, production, {lags_and_means_sql(skip=1)} FROM ({PANEL}) {SERIES_WINDOW}"""

CALENDAR_LAG_FEATURES = f"""
SELECT crop, district, month_start, production, is_filled, {lags_and_means_sql()}
FROM ({FILL_SERIES_CALENDAR}) {SERIES_WINDOW}"""

REFRESH_FEATURE_TABLE = f"""
WITH built AS (
    SELECT crop, district, month_start, list(row_id) OVER (w ROWS 12 PRECEDING) AS sources
    FROM (FROM ({DATED_ROWS}) WHERE production >= 0 AND year(loaded_at) < 2026 {LATEST_DELIVERY}) {SERIES_WINDOW}
), rebuilt AS (
    SELECT *, list(row_id) OVER (w ROWS 12 PRECEDING) AS sources, {lags_and_means_sql()} FROM ({PANEL}) {SERIES_WINDOW}
)
SELECT crop, district, month_start, if(built.sources IS NULL, 'inserted', 'updated') AS outcome, production,
       COLUMNS('^(lag|mean)_')
FROM rebuilt LEFT JOIN built USING (crop, district, month_start)
WHERE rebuilt.sources IS DISTINCT FROM built.sources"""

LABEL_CODES = f"""
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY label) - 1 AS code
FROM (SELECT 'crop' AS kind, crop AS label FROM ({PANEL}) UNION SELECT 'district', district FROM ({PANEL}))"""

SCALER_STATISTICS = f"""
SELECT feature, count(*) AS n_rows, avg(amount) AS center,
       if(count(DISTINCT amount) = 1, 1, stddev_pop(amount)) AS spread
FROM (
    SELECT unnest(['yr', 'month_sin', 'month_cos', 'harvested', 'crop_yield']) AS feature,
           unnest([yr, month_sin, month_cos, harvested, crop_yield]) AS amount
    FROM ({BUILD_FEATURE_TABLE}) WHERE yr < 2020)
GROUP BY feature"""

JOIN_CODES = f"""
JOIN (SELECT label AS crop, code AS crop_code FROM ({LABEL_CODES}) WHERE kind = 'crop') USING (crop)
JOIN (SELECT label AS district, code AS district_code FROM ({LABEL_CODES}) WHERE kind = 'district') USING (district)"""


def _standardised_columns_sql(*columns: str) -> str:
    template = (
        "(SELECT ({0} - center) / spread FROM scaler WHERE feature = '{0}') AS {0}_z"
    )
    return ", ".join(map(template.format, columns))


MODEL_MATRIX = f"""
WITH scaler AS MATERIALIZED ({SCALER_STATISTICS})
SELECT crop, district, month_start, {SPLIT} AS split, production, {_standardised_columns_sql("yr", "month_sin", "month_cos")},
       coalesce(COLUMNS('^(lag|mean)_'), 0), {_standardised_columns_sql("harvested", "crop_yield")}, crop_code, district_code
FROM ({BUILD_FEATURE_TABLE}) {JOIN_CODES}
WHERE EXISTS (FROM scaler)"""
