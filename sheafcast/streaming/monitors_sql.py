"""DuckDB SQL reference queries for the final results of :mod:`sheafcast.streaming.monitors`."""

from sheafcast.plans.logged_errors_sql import MAE, PAIRS, RMSE
from sheafcast.plans.requests_sql import REQUESTS

STREAM_ERROR_MONITOR = f"""
SELECT crop, model_name, year(month_start)::INT AS yr, count(*) AS n_pairs, {MAE} AS mae, {RMSE} AS rmse
FROM ({PAIRS}) GROUP BY ALL"""

STREAM_REQUEST_DEMAND = f"""
SELECT received_at::DATE AS request_day, crop, count(*) AS n_requests,
       count(*) FILTER (district IS NULL OR month_start IS NULL) AS n_invalid,
       count(*) FILTER (district IS NOT NULL AND month_start IS NOT NULL AND series_key IS NULL) AS n_unmapped
FROM ({REQUESTS}) LEFT JOIN champion_map ON series_key = crop || '_' || district
WHERE crop IS NOT NULL
GROUP BY ALL"""
