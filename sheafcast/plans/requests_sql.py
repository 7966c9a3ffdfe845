"""DuckDB SQL equivalents of the jobs in :mod:`sheafcast.plans.requests` that can be expressed in SQL."""

from sheafcast.functions.months import MONTH_NAMES
from sheafcast.plans.champions_sql import CHAMPION_LOOKUP
from sheafcast.plans.features_sql import JOIN_CODES, MONTH_ON_CIRCLE
from sheafcast.plans.outlooks_sql import forecaster_steps_sql
from sheafcast.plans.panel_sql import HISTORY, MONTH_START
from sheafcast.plans.reports_sql import score_with_all_models_sql
from sheafcast.plans.series_sql import SERIES_TAIL_STATE

REQUESTS = f"""
SELECT DISTINCT request_id, crop, district, yr, month_name, received_at, {MONTH_START} AS month_start
FROM forecast_requests"""

LOOKUP_PAST_PRODUCTION = f"""
WITH history AS MATERIALIZED ({HISTORY}), found AS (
    SELECT request_id, crop IS NULL OR district IS NULL OR asked.month_start IS NULL AS is_bad, asked.month_start,
           max(history.month_start) AS last_month,
           max(history.month_start) FILTER (history.month_start <= asked.month_start) AS source_month,
           arg_max(production, history.month_start) FILTER (history.month_start <= asked.month_start) AS production
    FROM ({REQUESTS}) asked LEFT JOIN history USING (crop, district) GROUP BY ALL
)
SELECT request_id,
       CASE WHEN is_bad THEN 'bad_request' WHEN last_month IS NULL THEN 'no_history'
            WHEN source_month IS NULL THEN 'before' WHEN source_month = month_start THEN 'exact'
            WHEN month_start < last_month THEN 'gap' ELSE 'after' END AS status,
       source_month, production, date_diff('month', source_month, month_start)::INT AS age_months
FROM found"""

_ONE_SHOT_INPUTS = f"""
SELECT * REPLACE ({", ".join(f"if(n_rows < {w}, 0, mean_{w}) AS mean_{w}" for w in (3, 6, 12))}), {MONTH_ON_CIRCLE}
FROM (SELECT * REPLACE (make_date(yr, coalesce(list_position({MONTH_NAMES}, month_name), 1), 1) AS month_start)
      FROM ({REQUESTS}) WHERE yr BETWEEN 1900 AND 2099)
JOIN ({SERIES_TAIL_STATE}) USING (crop, district) {JOIN_CODES}"""

ANSWER_REQUESTS_ONE_SHOT = f"""
WITH answers AS (
    SELECT request_id, model_name, accuracy, greatest(0, predicted) AS predicted
    FROM ({score_with_all_models_sql(_ONE_SHOT_INPUTS)}) JOIN ({CHAMPION_LOOKUP}) USING (request_id, model_name)
)
SELECT request_id,
       CASE WHEN crop IS NULL OR district IS NULL OR yr IS NULL OR yr NOT BETWEEN 1900 AND 2099 THEN 'bad_request'
            WHEN predicted IS NULL THEN 'no_history' ELSE 'ok' END AS status,
       model_name, accuracy, predicted
FROM ({REQUESTS}) LEFT JOIN answers USING (request_id)"""

ANSWER_REQUESTS_SERIES_MODELS = f"""
WITH assessed AS MATERIALIZED (
    SELECT request_id, series_key, month_start, production,
           CASE WHEN status = 'bad_request' THEN status WHEN series_key IS NULL THEN 'no_model'
                WHEN production IS NULL THEN 'no_history' WHEN status = 'after' THEN 'forecast'
                ELSE 'actual' END AS verdict,
           CASE verdict WHEN 'actual' THEN 0 WHEN 'forecast' THEN age_months END AS horizon,
           if(verdict = 'forecast', date_diff('month', trained_through, month_start), NULL) AS aligned_step
    FROM ({REQUESTS}) JOIN ({LOOKUP_PAST_PRODUCTION}) USING (request_id)
    LEFT JOIN series_models ON series_key = crop || '_' || district
), paths AS MATERIALIZED ({forecaster_steps_sql("step < (SELECT max(greatest(horizon, aligned_step)) FROM assessed)")})
SELECT request_id, verdict AS status, plain.model_name, horizon,
       if(verdict = 'actual', production, plain.forecast) AS answer, aligned.forecast AS aligned_answer
FROM assessed
LEFT JOIN paths plain ON plain.series_key = assessed.series_key AND plain.step = horizon
LEFT JOIN paths aligned ON aligned.series_key = assessed.series_key AND aligned.step = aligned_step"""
