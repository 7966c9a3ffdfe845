"""DuckDB SQL equivalents of the final results of :mod:`sheafcast.streaming.ingest`, where expressible in SQL."""

from sheafcast.plans.panel_sql import LATEST_DELIVERY
from sheafcast.plans.seasons_sql import SEASON_MONTHS, TYPED_SEASONAL_ROWS
from sheafcast.plans.series_sql import SERIES_TAIL_STATE

STREAM_SEASONS_TO_PANEL = f"""
SELECT crop, district, make_date(year_no, month_no, 1) AS month_start, row_id, harvested / 6 AS harvested,
       production / 6 AS production, if(harvested = 0, 0, (production / 6) / (harvested / 6)) AS crop_yield
FROM ({TYPED_SEASONAL_ROWS}) seasonal JOIN ({SEASON_MONTHS}) USING (season)
WHERE crop IS NOT NULL AND district IS NOT NULL AND seasonal.production >= 0 AND year_no BETWEEN 1900 AND 2099
{LATEST_DELIVERY}"""

STREAM_TAIL_STATE = f"SELECT * EXCLUDE (n_rows, harvested, crop_yield, last_values) FROM ({SERIES_TAIL_STATE})"
