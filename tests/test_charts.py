"""Tests that requested charts match the timelines computed for all series."""

from collections import Counter
from datetime import date

from sheafcast.plans.charts import (
    CHART_MODELS,
    requested_timelines,
    build_single_request,
)
from sheafcast.plans.forecasters import (
    actual_vs_fitted_seasonal,
    actual_vs_fitted_series,
)
from sheafcast.plans.reports import actual_vs_predicted_global
from sheafcast.sources.store import OutputFolder
from tests.compare import assert_rows_equal, assert_row_values_equal, collect_rows
from tests.tables import add_months, make_feed_series, read_table_rows, write_tables

CHART_SOURCE_COLUMNS = {
    actual_vs_predicted_global: {
        "linear": "pred_linear",
        "random forest": "pred_forest",
        "boosted": "pred_boosted",
    },
    actual_vs_fitted_series: {"arima": "predicted"},
    actual_vs_fitted_seasonal: {"sarima": "predicted"},
}


def chart_of(request: dict) -> tuple:
    return (request["model_name"] or "").lower(), request["crop"], request["district"]


def get_split_name(month: date) -> str:
    return "train" if month.year < 2020 else "val" if month.year < 2022 else "test"


def test_each_request_gets_matching_timeline_or_rejection_reason(
    spark, tables, tmp_path
):
    requests = read_table_rows(tables, "report_requests")
    request_counts = Counter(map(chart_of, requests))
    expected = [
        {
            "model_used": model,
            "crop": row["crop"],
            "district": row["district"],
            "month_start": row["month_start"],
        }
        | {"n_requests": n_requests, "split": get_split_name(row["month_start"])}
        | {"production": row["production"], "predicted": row[column]}
        for job, columns in CHART_SOURCE_COLUMNS.items()
        for row in collect_rows(job(spark, tables))
        for model, column in columns.items()
        if (n_requests := request_counts[model, row["crop"], row["district"]])
    ]
    assert {row["model_used"] for row in expected} == set(CHART_MODELS)
    assert_rows_equal(
        requested_timelines(spark, tables, str(tmp_path)), expected, tolerance=1e-7
    )

    matched_keys = {
        (row["model_used"], row["crop"], row["district"]) for row in expected
    }
    expected_rejected = [
        request
        | {
            "reason": (
                "no_data" if chart_of(request)[0] in CHART_MODELS else "unknown_model"
            )
        }
        for request in requests
        if chart_of(request) not in matched_keys
    ]
    assert {row["reason"] for row in expected_rejected} == {"no_data", "unknown_model"}
    assert_rows_equal(
        OutputFolder(spark, str(tmp_path)).table("refused_timelines").read(),
        expected_rejected,
    )


def test_refitted_chart_does_not_require_saved_model(spark, tmp_path):
    start_month = date(2019, 12, 1)
    linear_values = [10.0 * i for i in range(27)]
    feed = make_feed_series(
        "Red", "Hill", start_month, linear_values
    ) + make_feed_series("Red", "Dale", start_month, linear_values)
    data_dir = write_tables(tmp_path, monthly_harvest=feed)
    points = [
        (add_months(start_month, i), value, value if i >= 6 else None)
        for i, value in enumerate(linear_values)
    ]
    assert_row_values_equal(
        requested_timelines(
            spark,
            data_dir,
            requests=build_single_request(spark, "Arima", "Red", "Hill"),
        ),
        *[
            ("arima", "Red", "Hill", month, 1, get_split_name(month), value, fitted)
            for month, value, fitted in points
        ],
    )
    assert requested_timelines(
        spark, data_dir, requests=build_single_request(spark, "arima ", "Red", "Hill")
    ).isEmpty()
