"""DuckDB SQL equivalents of the :mod:`sheafcast.plans.other_panels` jobs."""

from sheafcast.plans.series_sql import lags_and_means_sql

ORDERS_MONTHLY_FEATURES = f"""
SELECT *, {lags_and_means_sql("revenue")}
FROM (
    SELECT c_mktsegment AS segment, n_name AS nation_name, date_trunc('month', o_orderdate)::DATE AS month_start,
           count(*) AS n_orders, sum(o_totalprice) AS revenue
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice) AND c_mktsegment IS NOT NULL
    GROUP BY ALL)
WINDOW w AS (PARTITION BY segment, nation_name ORDER BY month_start)"""

EVENTS_DAILY_FEATURES = f"""
WITH sums AS (
    SELECT user_id, event_type, ts::DATE AS event_day, sum(value) AS day_value
    FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), calendar AS (
    SELECT user_id, event_type,
           unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS event_day
    FROM sums GROUP BY user_id, event_type
), filled AS (
    SELECT calendar.*, day_value, sums.event_day < calendar.event_day AS is_filled
    FROM calendar ASOF JOIN sums USING (user_id, event_type, event_day)
)
SELECT *, {lags_and_means_sql("day_value", (1, 7), (7,))}
FROM filled WINDOW w AS (PARTITION BY user_id, event_type ORDER BY event_day)"""

LONG_SERIES_FEATURES = f"""
WITH readings AS (
    SELECT event_type, event_id, if(isfinite(value), value, NULL) AS reading,
           row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id NULLS FIRST, reading NULLS LAST) AS seq_no
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL
), filled AS (
    SELECT event_type, seq_no, event_id, reading IS NULL AS is_missing,
           last_value(reading IGNORE NULLS) OVER (PARTITION BY event_type ORDER BY seq_no) AS filled_value
    FROM readings
)
SELECT *, {lags_and_means_sql("filled_value")} FROM filled WINDOW w AS (PARTITION BY event_type ORDER BY seq_no)"""
