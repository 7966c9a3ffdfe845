"""DuckDB SQL equivalents of the :mod:`sheafcast.plans.outlooks` jobs that can be expressed in SQL."""

from sheafcast.plans.series_sql import FILL_SERIES_CALENDAR


def forecaster_steps_sql(continue_condition: str) -> str:
    """Return SQL that forecasts recursively with every saved model while ``continue_condition`` holds for the previous step."""
    return f"""
    WITH RECURSIVE steps AS (
        SELECT series_key, 0 AS step, trained_through AS month_start, 0::DOUBLE AS forecast,
               past_values AS earlier, past_errors AS misses
        FROM series_models
        UNION ALL
        SELECT series_key, step + 1, next_month, next_value,
               list_prepend(next_value, earlier)[:len(ar)], list_prepend(0::DOUBLE, misses)[:len(ma)]
        FROM (
            SELECT *, intercept + slope * (step + 1) + list_sum([0::DOUBLE]
                      || list_transform(harmonics, lambda wave, k:
                             wave.sin_weight * sin(2 * pi() * k * month(next_month) / 12)
                             + wave.cos_weight * cos(2 * pi() * k * month(next_month) / 12))
                      || list_transform(ar, lambda weight, i: weight * earlier[i])
                      || list_transform(ma, lambda weight, j: weight * misses[j])) AS next_value
            FROM (SELECT *, (month_start + INTERVAL 1 MONTH)::DATE AS next_month FROM steps WHERE {continue_condition})
            JOIN series_models USING (series_key))
    )
    SELECT series_key, step, model_name, month_start, forecast
    FROM steps JOIN series_models USING (series_key) WHERE step > 0"""


SERIES_MODEL_OUTLOOK = forecaster_steps_sql("step < 36")

CROP_OUTLOOK_TOTALS = f"""
SELECT crop, ahead.month_start, count(*) AS n_series, sum(forecast) AS forecast_total, sum(production) AS prior_total,
       if(sum(production) > 0, sum(forecast) / sum(production), 0) AS ratio
FROM ({FILL_SERIES_CALENDAR}) filled
JOIN ({forecaster_steps_sql("month_start < DATE '2026-12-01'")}) ahead
  ON series_key = crop || '_' || district AND ahead.month_start = filled.month_start + INTERVAL 12 MONTH
WHERE year(filled.month_start) = 2025
  AND series_key IN (SELECT series_key FROM series_models WHERE year(trained_through) < 2026)
GROUP BY ALL"""
