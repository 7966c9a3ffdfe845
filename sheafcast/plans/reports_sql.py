"""DuckDB SQL equivalents of the :mod:`sheafcast.plans.reports` jobs."""

from sheafcast.functions.labels import GLOBAL_MODELS
from sheafcast.plans.features_sql import EVALUATION_FEATURES, JOIN_CODES
from sheafcast.plans.logged_errors_sql import (
    MAE,
    MAPE_MASKED,
    RMSE,
    VOLUME_ACCURACY,
    pivot_predictions_sql,
)
from sheafcast.plans.panel_sql import SPLIT


def score_with_all_models_sql(features_query: str) -> str:
    """Return SQL that scores a query of the 15 features, yielding each row once per saved global model with ``predicted``."""
    return f"""
    WITH RECURSIVE cases AS MATERIALIZED (SELECT *, row_number() OVER () AS case_no FROM ({features_query})),
    amounts AS (
        SELECT case_no, unnest(range(15)) AS input_pos,
               unnest([yr, month_sin, month_cos, lag_1, lag_2, lag_3, lag_6, lag_12, mean_3, mean_6, mean_12,
                       harvested, crop_yield, crop_code, district_code]) AS amount
        FROM cases
    ), scaled AS MATERIALIZED (
        SELECT case_no, model_name, input_pos, intercept, weight, (coalesce(amount, 0) - center) / spread AS z
        FROM amounts JOIN (
            SELECT model_name, intercept, unnest(range(15)) AS input_pos, unnest(inputs, recursive := true)
            FROM global_models) USING (input_pos)
    ), nodes AS MATERIALIZED (
        SELECT model_name, tree_no, unnest(range(len(tree))) AS node_no, unnest(tree, recursive := true)
        FROM (SELECT model_name, unnest(range(len(trees))) AS tree_no, unnest(trees) AS tree FROM global_models)
    ), walk AS (
        SELECT case_no, nodes.* FROM scaled JOIN nodes USING (model_name) WHERE scaled.input_pos = 0 AND node_no = 0
        UNION ALL
        SELECT case_no, nodes.*
        FROM (SELECT case_no, model_name, tree_no, if(z < threshold, low_child, high_child) AS node_no
              FROM walk JOIN scaled USING (case_no, model_name, input_pos))
        JOIN nodes USING (model_name, tree_no, node_no)
    ), parts AS (
        SELECT case_no, model_name, any_value(intercept) + sum(weight * z) AS part FROM scaled GROUP BY ALL
        UNION ALL
        SELECT case_no, model_name, leaf_value FROM walk WHERE input_pos IS NULL
    )
    FROM cases JOIN (SELECT case_no, model_name, sum(part) AS predicted FROM parts GROUP BY ALL) USING (case_no)"""


SCORED_TEST_MONTHS = score_with_all_models_sql(
    f"SELECT *, production AS actual FROM ({EVALUATION_FEATURES}) {JOIN_CODES} WHERE yr >= 2022"
)

ACTUAL_VS_PREDICTED_GLOBAL = f"""
SELECT crop, district, month_start, {SPLIT} AS split, production, {pivot_predictions_sql(GLOBAL_MODELS)}
FROM ({score_with_all_models_sql(f"FROM ({EVALUATION_FEATURES}) {JOIN_CODES}")})
GROUP BY ALL"""

EVALUATION_REPORTS = f"""
WITH scores AS MATERIALIZED (
    SELECT crop, district, model_name AS model_used, {MAE} AS mae, {RMSE} AS rmse, {MAPE_MASKED} AS mape,
           avg(actual) < 10 AS low_volume, {VOLUME_ACCURACY} AS accuracy
    FROM ({SCORED_TEST_MONTHS}) GROUP BY ALL
), named AS (
    SELECT report_id, crop, district, lower(coalesce(model_name, best_model)) AS asked,
           CASE WHEN asked LIKE '%boosted%' THEN 'Boosted Trees' WHEN asked LIKE '%linear%' THEN 'Linear Regression'
                WHEN asked LIKE '%random forest%' THEN 'Random Forest' END AS model_used
    FROM report_requests LEFT JOIN champion_map ON series_key = crop || '_' || district
)
SELECT report_id,
       CASE WHEN asked IS NULL THEN 'no_mapping' WHEN has_data IS NULL THEN 'no_data'
            WHEN asked IN ('arima', 'sarima') THEN 'series_model' WHEN mae IS NULL THEN 'bad_model'
            ELSE 'ok' END AS status,
       scores.model_used, mae, rmse, mape, low_volume, accuracy
FROM named LEFT JOIN (SELECT DISTINCT crop, district, true AS has_data FROM scores) USING (crop, district)
LEFT JOIN scores USING (crop, district, model_used)"""
