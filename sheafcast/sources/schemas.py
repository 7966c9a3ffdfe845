"""Declared schemas for job input tables."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

FORECASTER_TYPES = {
    "intercept": "double",
    "slope": "double",
    "harmonics": "array<struct<sin_weight: double, cos_weight: double>>",
    **dict.fromkeys(("ar", "past_values", "ma", "past_errors"), "array<double>"),
}
FORECASTER_FIELDS = ", ".join(
    f"{name} {dtype}" for name, dtype in FORECASTER_TYPES.items()
)

_TABLE_SCHEMAS = {
    "monthly_harvest": """
        row_id bigint, yr int, month_name string, district string, crop string,
        harvested double, production double, crop_yield double, loaded_at timestamp_ntz""",
    "seasonal_harvest": """
        row_id bigint, yr string, season string, district string, crop string,
        harvested double, production double, loaded_at timestamp_ntz""",
    "harvest_files": "file_path string, landed_at timestamp_ntz, file_text string",
    "crop_pages": "fetch_id bigint, file_path string, fetched_at timestamp_ntz, http_status int, html string",
    "forecast_requests": """
        request_id bigint, yr int, month_name string, crop string, district string,
        received_at timestamp_ntz""",
    "request_bodies": "message_id bigint, received_at timestamp_ntz, body_text string",
    "report_requests": "report_id bigint, model_name string, crop string, district string",
    "prediction_log": """
        log_id bigint, crop string, district string, month_start date, model_name string,
        actual double, predicted double, logged_at timestamp_ntz""",
    "feature_table": """
        crop string, district string, month_start date, yr int, production double, harvested double,
        crop_yield double, month_sin double, month_cos double, lag_1 double, lag_2 double, lag_3 double,
        lag_6 double, lag_12 double, mean_3 double, mean_6 double, mean_12 double""",
    "champion_map": "series_key string, best_model string, mae double, accuracy double",
    "label_codes": "kind string, label string, code bigint",
    "series_models": f"series_key string, model_name string, trained_through date, {FORECASTER_FIELDS}",
    "global_models": """
        model_name string, intercept double,
        inputs array<struct<feature: string, center: double, spread: double, weight: double>>,
        trees array<array<struct<
            input_pos: int, threshold: double, low_child: int, high_child: int, leaf_value: double>>>""",
    "orders": "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}

# Columns that the input may omit; they are read as null.
OPTIONAL_COLUMNS = {
    "monthly_harvest": ("harvested", "crop_yield"),
    "forecast_requests": ("received_at",),
    "report_requests": ("model_name",),
    "events": ("event_id",),
}


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of the named table."""
    return StructType.fromDDL(_TABLE_SCHEMAS[table])


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str = "The input"
) -> None:
    """Raise :class:`MissingColumnsError` listing all missing required columns, if there are any."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")
