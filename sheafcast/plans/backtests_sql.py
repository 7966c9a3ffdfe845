"""DuckDB reference queries for the jobs in :mod:`sheafcast.plans.backtests` that can be expressed in SQL."""

from sheafcast.plans.series_sql import HOLDOUT_LAST_MONTHS

BASELINE_BACKTEST = f"""
WITH months AS MATERIALIZED ({HOLDOUT_LAST_MONTHS}), last_years AS (
    SELECT crop, district, list(production ORDER BY month_start)[-12:] AS last_year
    FROM months WHERE split = 'train' GROUP BY ALL
), guesses AS (
    SELECT crop, district, production, unnest(['last_value', 'last_year', 'mean_12']) AS baseline,
           unnest([last_year[12], last_year[step], list_avg(last_year)]) AS guess
    FROM months JOIN last_years USING (crop, district) WHERE split = 'test'
), scores AS (
    SELECT crop, district, baseline, avg(abs(production - guess)) AS mae, sqrt(avg((production - guess) ** 2)) AS rmse,
           min(avg(abs(production - guess))) OVER (PARTITION BY crop, district) AS least_mae
    FROM guesses GROUP BY crop, district, baseline
)
SELECT crop, district, baseline, mae, rmse,
       baseline = min(baseline) FILTER (mae - least_mae <= 1e-9 * greatest(1, least_mae))
                  OVER (PARTITION BY crop, district) AS is_best
FROM scores"""
