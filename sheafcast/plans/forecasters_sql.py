"""DuckDB SQL equivalents of the :mod:`sheafcast.plans.forecasters` jobs that can be expressed in SQL."""

from sheafcast.plans.series_sql import SERIES_ELIGIBILITY

SERIES_MODEL_BACKLOG = f"""
WITH keys AS (
    SELECT series_key, count(crop) AS n_series, (max(last_month) - INTERVAL 12 MONTH)::DATE AS due_through,
           trained_through
    FROM (SELECT crop || '_' || district AS series_key, * FROM ({SERIES_ELIGIBILITY}) WHERE eligible)
    FULL JOIN series_models USING (series_key)
    GROUP BY ALL
)
SELECT series_key,
       CASE WHEN n_series = 0 THEN 'orphan' WHEN n_series > 1 THEN 'shared_key'
            WHEN trained_through IS NULL THEN 'missing' WHEN trained_through < due_through THEN 'stale'
            ELSE 'current' END AS status,
       n_series, due_through, trained_through
FROM keys"""
