"""DuckDB SQL equivalents of the :mod:`sheafcast.plans.pages` jobs that can be expressed in SQL."""

LAND_CROP_PAGES = """
WITH landed AS (
    SELECT file_path, fetch_id, strlen(html) AS html_bytes, count(*) OVER (PARTITION BY file_path) AS n_fetched
    FROM crop_pages WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at, fetch_id) = 1
)
SELECT file_path, if(fetch_id IS NULL, 'pending', 'landed') AS status, fetch_id, html_bytes,
       n_attempts - coalesce(n_fetched, 0) AS n_failed, coalesce(n_fetched - 1, 0) AS n_skipped
FROM (SELECT file_path, count(*) AS n_attempts FROM crop_pages GROUP BY ALL) LEFT JOIN landed USING (file_path)"""
