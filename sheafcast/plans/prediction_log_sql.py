"""DuckDB SQL equivalent of the :mod:`sheafcast.plans.prediction_log` job."""

from sheafcast.functions.labels import SERIES_MODELS
from sheafcast.plans.features_sql import EVALUATION_FEATURES, JOIN_CODES
from sheafcast.plans.logged_errors_sql import CURRENT_PREDICTIONS
from sheafcast.plans.outlooks_sql import forecaster_steps_sql
from sheafcast.plans.reports_sql import score_with_all_models_sql
from sheafcast.plans.series_sql import FILL_SERIES_CALENDAR

UPDATE_PREDICTION_LOG = f"""
WITH filled AS MATERIALIZED ({FILL_SERIES_CALENDAR}),
due AS (
    SELECT crop, district, month_start, model_name, production AS actual, predicted
    FROM ({score_with_all_models_sql(f"FROM ({EVALUATION_FEATURES}) {JOIN_CODES}")})
    UNION ALL
    SELECT crop, district, filled.month_start, model_name, production, forecast
    FROM filled JOIN ({forecaster_steps_sql("month_start < (SELECT max(month_start) FROM filled)")}) ahead
      ON series_key = crop || '_' || district AND ahead.month_start = filled.month_start
    WHERE model_name IN {tuple(SERIES_MODELS)}
)
SELECT crop, district, month_start, model_name,
       CASE WHEN log_id IS NULL THEN 'new' WHEN logged.predicted IS NULL AND isfinite(due.predicted) THEN 'retried'
            WHEN logged.actual IS NULL OR abs(logged.actual - due.actual) > 1e-6 THEN 'revised' END AS outcome,
       due.actual, if(isfinite(due.predicted), due.predicted, NULL) AS predicted
FROM due LEFT JOIN ({CURRENT_PREDICTIONS}) logged USING (crop, district, month_start, model_name)
WHERE outcome IS NOT NULL"""
