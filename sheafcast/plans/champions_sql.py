"""DuckDB reference queries for :mod:`sheafcast.plans.champions`."""

from sheafcast.functions.labels import GLOBAL_MODELS, SERIES_MODELS
from sheafcast.plans.logged_errors_sql import (
    CURRENT_PREDICTIONS,
    MAE,
    MAPE_EPSILON,
    PAIRS,
    PLAIN_ACCURACY,
    RMSE,
    TEST_PAIRS,
)
from sheafcast.plans.reports_sql import SCORED_TEST_MONTHS

SERVING_MODEL = "if(best_model IN ('Linear Regression', 'Random Forest'), best_model, 'Boosted Trees')"


def _best_model_sql(
    scores_sql: str, model_priority: list[str], error_col: str = "mae"
) -> str:
    return f"""
    SELECT *, model_name AS best_model
    FROM (SELECT *, count(*) OVER w AS n_models, min({error_col}) OVER w AS least_error
          FROM ({scores_sql}) WHERE model_name IN {tuple(model_priority)} WINDOW w AS (PARTITION BY crop, district))
    WHERE {error_col} <= least_error * (1 + 1e-9)
    QUALIFY row_number() OVER (PARTITION BY crop, district ORDER BY list_position({model_priority}, model_name)) = 1"""


_SCORES = f"SELECT crop, district, model_name, {MAE} AS mae, {PLAIN_ACCURACY} AS accuracy, count(*) AS n_test"

PUBLISH_CHAMPION_MAP = f"""
SELECT crop, district, crop || '_' || district AS series_key, best_model, mae, accuracy, n_test
FROM ({_best_model_sql(f"{_SCORES} FROM ({SCORED_TEST_MONTHS}) GROUP BY ALL", GLOBAL_MODELS)})"""

PICK_GLOBAL_CHAMPIONS = f"""
SELECT crop, district, best_model, n_models, mae, accuracy
FROM ({_best_model_sql(f"{_SCORES} FROM ({TEST_PAIRS}) GROUP BY ALL", GLOBAL_MODELS)})"""

_COMPLETE_SCORES = f"""
SELECT crop, district, model_name, {MAE} AS mae, {RMSE} AS rmse, {MAPE_EPSILON} AS mape
FROM ({CURRENT_PREDICTIONS}) WHERE actual IS NOT NULL GROUP BY ALL HAVING count(predicted) = count(*)"""

PICK_SERIES_CHAMPIONS = f"""
SELECT crop, district, best_model, n_models, mae, rmse, mape FROM ({_best_model_sql(_COMPLETE_SCORES, SERIES_MODELS)})"""

REFRESH_CHAMPION_MAP = f"""
WITH chosen AS (
    SELECT crop || '_' || district AS series_key, * FROM ({PICK_GLOBAL_CHAMPIONS})
    QUALIFY row_number() OVER (PARTITION BY series_key ORDER BY crop DESC) = 1
)
SELECT series_key,
       CASE WHEN champion_map.best_model IS NULL THEN 'added' WHEN chosen.best_model IS NULL THEN 'removed'
            WHEN champion_map.best_model = chosen.best_model THEN 'confirmed' ELSE 'switched' END AS outcome,
       champion_map.best_model AS old_model, chosen.best_model, chosen.mae, chosen.accuracy
FROM champion_map FULL JOIN chosen USING (series_key)"""

CHAMPIONS_BY_VALIDATION = f"""
WITH scores AS (
    SELECT crop, district, model_name, {MAE} FILTER (year(month_start) IN (2020, 2021)) AS val_mae,
           {MAE} FILTER (year(month_start) >= 2022) AS test_mae
    FROM ({PAIRS}) GROUP BY ALL HAVING val_mae IS NOT NULL AND test_mae IS NOT NULL
)
SELECT crop, district, on_val.best_model AS val_model, on_test.best_model AS test_model,
       on_val.test_mae AS honest_mae, on_test.test_mae AS optimistic_mae,
       on_val.best_model = on_test.best_model AS agree
FROM ({_best_model_sql("FROM scores", GLOBAL_MODELS, "val_mae")}) on_val
JOIN ({_best_model_sql("FROM scores", GLOBAL_MODELS, "test_mae")}) on_test USING (crop, district)"""

GLOBAL_VS_SERIES_MODELS = f"""
WITH errors AS (SELECT *, model_name AS best_model, abs(actual - predicted) AS miss FROM ({PAIRS})),
shared AS (FROM errors SEMI JOIN ({PICK_GLOBAL_CHAMPIONS}) USING (crop, district, best_model)),
own AS (FROM errors SEMI JOIN ({PICK_SERIES_CHAMPIONS}) USING (crop, district, best_model))
SELECT crop, district, shared.model_name AS global_model, own.model_name AS series_model, count(*) AS n_months,
       avg(shared.miss) AS global_mae, avg(own.miss) AS series_mae,
       if(avg(own.miss) < avg(shared.miss) * (1 - 1e-9), 'series', 'global') AS winner
FROM shared JOIN own USING (crop, district, month_start) GROUP BY ALL"""

CHAMPION_SUMMARY = """
WITH entries AS (
    SELECT 'global' AS family, best_model AS model_name, mae, accuracy FROM champion_map
    UNION ALL
    SELECT 'series', model_name, NULL, NULL FROM series_models
)
SELECT family, model_name, count(*) AS n_series, count(*) / sum(count(*)) OVER (PARTITION BY family) AS share,
       avg(mae) FILTER (isfinite(mae)) AS mean_mae, median(mae) FILTER (isfinite(mae)) AS median_mae,
       avg(accuracy) FILTER (isfinite(accuracy)) AS mean_accuracy
FROM entries GROUP BY family, model_name"""

CHAMPION_LOOKUP = f"""
SELECT DISTINCT request_id, crop || '_' || district AS series_key, best_model IS NOT NULL AS is_mapped,
       {SERVING_MODEL} AS model_name, coalesce(mae, 0) AS mae, coalesce(accuracy, 0) AS accuracy
FROM forecast_requests LEFT JOIN champion_map ON champion_map.series_key = crop || '_' || district"""
