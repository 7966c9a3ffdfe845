"""DuckDB SQL equivalents of the jobs in :mod:`sheafcast.plans.series`."""

from sheafcast.plans.panel_sql import DATED_ROWS, HISTORY

SERIES_WINDOW = "WINDOW w AS (PARTITION BY crop, district ORDER BY month_start)"


def lags_and_means_sql(
    value_col: str = "production",
    lags=(1, 2, 3, 6, 12),
    windows=(3, 6, 12),
    skip: int = 0,
) -> str:
    """Build lag and rolling mean expressions over window ``w``. Means end ``skip`` rows before the current row."""
    exprs = [f"lag({value_col}, {offset}) OVER w AS lag_{offset}" for offset in lags]
    for length in windows:
        frame = f"(w ROWS BETWEEN {length - 1 + skip} PRECEDING AND {skip} PRECEDING)"
        exprs.append(
            f"if(count({value_col}) OVER {frame} = {length}, avg({value_col}) OVER {frame}, NULL) AS mean_{length}"
        )
    return ", ".join(exprs)


def twelfth_difference_sql(query: str, value_col: str, partition_by: str) -> str:
    """Wrap ``query`` to add ``difference``, the 12th-order difference of ``value_col`` ordered by month."""
    query = f"SELECT *, {value_col} AS difference FROM ({query})"
    for _ in range(12):
        lag_expr = (
            f"lag(difference) OVER (PARTITION BY {partition_by} ORDER BY month_start)"
        )
        query = (
            f"SELECT * REPLACE (difference - {lag_expr} AS difference) FROM ({query})"
        )
    return query


FILL_SERIES_CALENDAR = f"""
WITH history AS ({HISTORY}), calendar AS (
    SELECT crop, district,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM history GROUP BY crop, district
)
SELECT crop, district, calendar.month_start, production, history.month_start AS source_month,
       history.month_start < calendar.month_start AS is_filled
FROM calendar ASOF JOIN history USING (crop, district, month_start)"""

BUILD_BUCKETED_HISTORY = f"""
SELECT crop, district, month_start, production, is_filled, {lags_and_means_sql()},
       production - lag_1 AS diff_1, production - lag_12 AS diff_year
FROM ({FILL_SERIES_CALENDAR}) {SERIES_WINDOW}"""

SERIES_ELIGIBILITY = f"""
WITH reported AS (
    SELECT crop, district, count(DISTINCT month_start) AS n_months FROM ({DATED_ROWS}) GROUP BY ALL
)
SELECT crop, district, n_months, count(DISTINCT source_month) AS n_observed,
       min(month_start) AS first_month, max(month_start) AS last_month, count(month_start) AS n_calendar,
       coalesce(max(date_diff('month', source_month, month_start)), 0) AS longest_gap,
       n_months >= 24 AND count(month_start) >= 24 AS eligible
FROM reported LEFT JOIN ({FILL_SERIES_CALENDAR}) USING (crop, district)
GROUP BY crop, district, n_months"""

SERIES_TAIL_STATE = f"""
SELECT crop, district, count(*) AS n_rows, max(month_start) AS last_month,
       {", ".join(f"coalesce(max(production) FILTER (age = {k}), 0) AS lag_{k}" for k in (1, 2, 3, 6, 12))},
       {", ".join(f"avg(production) FILTER (age <= {w}) AS mean_{w}" for w in (3, 6, 12))},
       coalesce(avg(harvested), 0) AS harvested, coalesce(avg(crop_yield), 0) AS crop_yield,
       list(production ORDER BY month_start) FILTER (age <= 12) AS last_values
FROM (SELECT *, row_number() OVER (PARTITION BY crop, district ORDER BY month_start DESC) AS age FROM ({HISTORY}))
GROUP BY crop, district"""

SERIES_DIFFERENCES = f"""
SELECT crop, district, month_start, production, production - lag(production) OVER w AS diff_1,
       production - lag(production, 12) OVER w AS diff_year, difference AS diff_order_12
FROM ({twelfth_difference_sql(FILL_SERIES_CALENDAR, "production", "crop, district")})
{SERIES_WINDOW}"""

HOLDOUT_LAST_MONTHS = f"""
SELECT crop, district, month_start, production, if(months_left < 12, 'test', 'train') AS split,
       if(months_left < 12, 12 - months_left, NULL)::INT AS step
FROM (
    SELECT *, date_diff('month', month_start, max(month_start) OVER (PARTITION BY crop, district)) AS months_left
    FROM ({FILL_SERIES_CALENDAR})
    QUALIFY count(*) OVER (PARTITION BY crop, district) >= 24)"""
