"""DuckDB SQL equivalents of the :mod:`sheafcast.plans.logged_errors` jobs."""

from sheafcast.functions.labels import PREDICTION_COLUMNS
from sheafcast.plans.panel_sql import HISTORY, SPLIT
from sheafcast.plans.series_sql import SERIES_DIFFERENCES, twelfth_difference_sql

CURRENT_PREDICTIONS = """
SELECT * REPLACE (if(isfinite(actual), actual, NULL) AS actual, if(isfinite(predicted), predicted, NULL) AS predicted)
FROM prediction_log
WHERE crop IS NOT NULL AND district IS NOT NULL AND month_start IS NOT NULL AND model_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY crop, district, month_start, model_name ORDER BY logged_at DESC, log_id DESC) = 1"""

PAIRS = (
    f"FROM ({CURRENT_PREDICTIONS}) WHERE actual IS NOT NULL AND predicted IS NOT NULL"
)
TEST_PAIRS = f"FROM ({PAIRS}) WHERE year(month_start) >= 2022"

MAE = "avg(abs(actual - predicted))"
RMSE = "sqrt(avg((actual - predicted) ** 2))"
MAPE_MASKED = "coalesce(100 * avg(abs((actual - predicted) / nullif(actual, 0))), 0)"
MAPE_EPSILON = "if(bool_or(actual + 1e-8 = 0), NULL, 100 * avg(abs((actual - predicted) / nullif(actual + 1e-8, 0))))"
PLAIN_ACCURACY = f"greatest(0, 100 - {MAPE_MASKED})"
VOLUME_ACCURACY = f"""
    CASE WHEN avg(actual) >= 10 THEN {PLAIN_ACCURACY}
         WHEN avg(actual) + 5 != 0 THEN greatest(0, 100 * (1 - {MAE} / (avg(actual) + 5))) END"""

PREDICTION_ERROR_METRICS = f"""
SELECT crop, district, model_name, count(*) AS n_pairs, count(*) FILTER (actual != 0) AS n_nonzero,
       {MAE} AS mae, {RMSE} AS rmse, {MAPE_MASKED} AS mape_masked, {MAPE_EPSILON} AS mape_epsilon
FROM ({TEST_PAIRS}) GROUP BY ALL"""

PREDICTION_ACCURACY = f"""
SELECT crop, district, model_name, avg(actual) AS mean_actual, {MAE} AS mae, {PLAIN_ACCURACY} AS plain_accuracy,
       avg(actual) < 10 AS low_volume, {VOLUME_ACCURACY} AS volume_accuracy
FROM ({TEST_PAIRS}) GROUP BY ALL"""

SCALED_ERRORS = f"""
WITH scores AS (
    SELECT crop, district, model_name, {MAE} AS mae, coalesce(avg(abs(difference)), 1) AS own_scale
    FROM ({twelfth_difference_sql(TEST_PAIRS, "actual", "crop, district, model_name")})
    GROUP BY ALL
), movement AS (
    SELECT crop, district, avg(abs(diff_1)) AS monthly, avg(abs(diff_year)) AS yearly
    FROM ({SERIES_DIFFERENCES}) WHERE year(month_start) < 2022 GROUP BY ALL
)
SELECT crop, district, model_name, mae, if(monthly >= 1e-6, mae / monthly, NULL) AS mase_naive,
       if(yearly >= 1e-6, mae / yearly, NULL) AS mase_seasonal,
       if(own_scale >= 1e-6, mae / own_scale, NULL) AS mase_order_12
FROM scores LEFT JOIN movement USING (crop, district)"""

ERRORS_BY_SPLIT = f"""
SELECT model_name, {SPLIT} AS split, count(*) AS n_pairs, count(DISTINCT (crop, district)) AS n_series,
       {MAE} AS mae, {RMSE} AS rmse, {MAPE_MASKED} AS mape
FROM ({PAIRS}) GROUP BY ALL"""


def pivot_predictions_sql(model_names) -> str:
    """Return SQL aggregate expressions that pivot predictions into one column per model."""
    return ", ".join(
        f"max(predicted) FILTER (model_name = '{name}') AS {PREDICTION_COLUMNS[name]}"
        for name in model_names
    )


ALIGN_PREDICTIONS = f"""
WITH logged AS ({CURRENT_PREDICTIONS})
SELECT crop, district, month_start, production, {pivot_predictions_sql(PREDICTION_COLUMNS)}
FROM (FROM ({HISTORY}) SEMI JOIN logged USING (crop, district)) LEFT JOIN logged USING (crop, district, month_start)
GROUP BY ALL"""
