"""DuckDB SQL equivalents of the jobs in :mod:`sheafcast.plans.seasons`."""

from sheafcast.functions.months import MONTH_NAMES

TYPED_SEASONAL_ROWS = r"""
SELECT * REPLACE (if(isfinite(harvested), harvested, NULL) AS harvested,
                  if(isfinite(production), production, NULL) AS production),
       CASE WHEN regexp_full_match(yr, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trunc(try_cast(yr AS DOUBLE)) AS INT) END AS year_no
FROM seasonal_harvest"""

SEASON_MONTHS = "SELECT if(range BETWEEN 4 AND 9, 'Yala', 'Maha') AS season, range AS month_no FROM range(1, 13)"

EXPAND_SEASONS_TO_MONTHS = f"""
SELECT row_id, year_no AS yr, {MONTH_NAMES}[month_no] AS month_name, district, crop,
       harvested / 6 AS harvested, production / 6 AS production,
       if(harvested = 0, 0, (production / 6) / (harvested / 6)) AS crop_yield
FROM ({TYPED_SEASONAL_ROWS}) JOIN ({SEASON_MONTHS}) USING (season)
WHERE year_no IS NOT NULL"""

SEASONAL_REJECTS = f"""
SELECT row_id, if(year_no IS NULL, 'bad_year', 'unknown_season') AS reason, yr AS raw_yr, season, crop, district,
       count(*) AS n_copies
FROM ({TYPED_SEASONAL_ROWS})
WHERE year_no IS NULL OR season IS NULL OR season NOT IN ('Yala', 'Maha')
GROUP BY ALL"""

EXPAND_CUSTOM_SEASONS = f"""
WITH calendar AS (
    SELECT if(range <= 8, 'Yala', 'Maha') AS season, if(range <= 8, 4, 7) AS n_months, range - 1 AS months_on
    FROM range(5, 16)
)
SELECT DISTINCT row_id, (make_date(year_no, 1, 1) + to_months(months_on::INT))::DATE AS month_start,
       crop, district, season, harvested / n_months AS harvested, production / n_months AS production
FROM ({TYPED_SEASONAL_ROWS}) JOIN calendar USING (season)
WHERE year_no BETWEEN 1900 AND 2099"""
