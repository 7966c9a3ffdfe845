"""Series keys, model names and label normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lower, regexp_replace, when

SERIES_KEYS = ["crop", "district"]
SERIES_MONTH_KEYS = [*SERIES_KEYS, "month_start"]

# Model names. The order within a family breaks ties between models with equal scores.
LINEAR, FOREST, BOOSTED = GLOBAL_MODELS = [
    "Linear Regression",
    "Random Forest",
    "Boosted Trees",
]
ARIMA, SARIMA, ADDITIVE = SERIES_MODELS = ["ARIMA", "SARIMA", "Additive"]

# Each model's prediction column in wide-format tables.
PREDICTION_COLUMNS = {
    LINEAR: "pred_linear",
    FOREST: "pred_forest",
    BOOSTED: "pred_boosted",
    ARIMA: "pred_arima",
    SARIMA: "pred_sarima",
    ADDITIVE: "pred_additive",
}


def series_key() -> Column:
    """Build the published series key. Labels may contain underscores, so keys of different series can collide."""
    return concat("crop", lit("_"), "district")


def matches_series_filter(crops: Sequence[str], districts: Sequence[str]) -> Column:
    """Return whether a row matches both the crop and the district filter. An empty list matches everything."""

    def matches_filter(col_name: str, allowed_values: Sequence[str]) -> Column:
        return col(col_name).isin(*allowed_values) if allowed_values else lit(True)

    return matches_filter("crop", crops) & matches_filter("district", districts)


def resolve_serving_model(best_model: Column) -> Column:
    """Return the global model that serves a champion entry, falling back to boosted trees for unknown names."""
    return when(best_model.isin(LINEAR, FOREST), best_model).otherwise(BOOSTED)


def extract_model_name(free_text: Column) -> Column:
    """Extract a global model name from free text, case-insensitively. Return null if none matches."""
    text = lower(free_text)
    return (
        when(text.contains("boosted"), BOOSTED)
        .when(text.contains("linear"), LINEAR)
        .when(text.contains("random forest"), FOREST)
    )


def normalize_label(label: Column) -> Column:
    """Trim leading and trailing Unicode whitespace and lowercase the label. Accents are preserved."""
    return lower(
        regexp_replace(label, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    )


def canonicalize_label(label_type: Column, label: Column) -> Column:
    """Apply :func:`normalize_label` and strip the plural suffix from crop labels."""
    normalized = normalize_label(label)
    return when(
        label_type == "crop", regexp_replace(normalized, r"e?s\z", "")
    ).otherwise(normalized)
