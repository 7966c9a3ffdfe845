"""Test the per-series forecasting jobs against reference implementations and holdout data."""

from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import udf
from sheafcast.operators.series import series_profile
from sheafcast.plans import backtests, forecasters, forecasters_sql, reports
from tests import brute_force
from tests.compare import assert_rows_equal, run_duckdb_query
from tests.odd_rows import SEASONAL_SERIES
from tests.tables import add_months, make_feed_series, write_tables

TEST_START_DATE = date(2022, 1, 1)


@pytest.fixture(scope="module")
def series(tables):
    return brute_force.load_gap_filled_series(tables)


@pytest.fixture(scope="module")
def many_series(medium_sample):
    filled = brute_force.load_gap_filled_series(medium_sample)
    return {
        key: np.array(list(months.values()))
        for key, months in filled.items()
        if len(months) >= 24
    }


def split_train_test(
    values_by_month: dict, origin: date = TEST_START_DATE
) -> tuple[list[float], list[float]]:
    n_train = sum(month < origin for month in values_by_month)
    return (
        list(values_by_month.values())[:n_train],
        list(values_by_month.values())[n_train:],
    )


def group_by_series(df) -> dict:
    return dict(
        list(df.toPandas().sort_values("month_start").groupby(["crop", "district"]))
    )


def compute_holdout_metrics(actuals, forecasts) -> list[float]:
    errors = np.subtract(actuals, forecasts)
    scale = np.abs(np.diff(actuals, 12)).mean() if len(actuals) > 12 else 1
    mae = np.abs(errors).mean()
    return [
        mae,
        np.sqrt((errors**2).mean()),
        100 * np.abs(errors / np.add(actuals, 1e-8)).mean(),
        mae / scale,
    ]


@pytest.mark.parametrize(
    ("job", "baseline", "limit"),
    [
        (forecasters.arima_order_search, slice(-13, -12), 1.2),
        (forecasters.sarima_order_search, slice(-24, -12), 1.5),
        (forecasters.additive_trend_forecast, slice(-13, -12), 0.85),
    ],
    ids=[
        "ARIMA against the last value",
        "SARIMA against the last year",
        "additive against the last value",
    ],
)
def test_pooled_holdout_error(spark, medium_sample, many_series, job, baseline, limit):
    result = group_by_series(job(spark, medium_sample))
    assert result.keys() == many_series.keys()
    error = naive_error = 0.0
    for key, values in many_series.items():
        pdf = result[key]
        assert list(pdf.production) == list(values[-12:])
        assert np.isfinite(pdf.forecast).all()
        if "trend" in pdf:
            assert list(pdf.trend + pdf.seasonal) == pytest.approx(list(pdf.forecast))
            assert np.diff(pdf.trend, 2) == pytest.approx(0, abs=1e-8)
            assert pdf.seasonal.sum() == pytest.approx(0, abs=1e-6)
        error += np.abs(values[-12:] - pdf.forecast).sum()
        naive_error += np.abs(values[-12:] - values[baseline]).sum()
    assert error <= limit * naive_error
    orders = {
        tuple(pdf.filter(regex="^(order|season)_").iloc[0]) for pdf in result.values()
    }
    assert len(orders) > 5 or job is forecasters.additive_trend_forecast
    assert all(
        0 <= term <= max_term
        for order in orders
        for term, max_term in zip(order, (5, 2, 5, 2, 1, 2))
    )


def test_best_model_mae_is_within_tolerance_of_seasonal_naive(
    spark, medium_sample, many_series
):
    best_models = forecasters.train_series_models(spark, medium_sample).collect()
    naive_maes = [
        np.abs(many_series[row[:2]][-12:] - many_series[row[:2]][-24:-12]).mean()
        for row in best_models
    ]
    assert len(best_models) >= 100 and fmean(
        row.mae for row in best_models
    ) <= 1.1 * fmean(naive_maes)


def test_short_increasing_series_have_increasing_trend(spark, tmp_path):
    linear_series = {
        length: [100.0 + 10 * month for month in range(length)]
        for length in (24, 30, 35, 36)
    }
    feed = [
        row
        for length in linear_series
        for row in make_feed_series(
            "Red", str(length), date(2015, 1, 1), linear_series[length]
        )
    ]
    result = group_by_series(
        forecasters.additive_trend_forecast(
            spark, write_tables(tmp_path, monthly_harvest=feed)
        )
    )
    assert (np.diff(result["Red", "24"].trend) > 0).all()
    for length in (30, 35, 36):
        assert list(result["Red", str(length)].forecast) == pytest.approx(
            linear_series[length][-12:], rel=1e-3
        )


def test_custom_holdout_does_not_leak_into_forecasts_of_selected_series(
    spark, tmp_path
):
    holdouts = {
        "Same": SEASONAL_SERIES[-18:],
        "Other": [3 * value for value in SEASONAL_SERIES[:18]],
        "Unwanted": SEASONAL_SERIES[-18:],
    }
    feed = [
        row
        for name in holdouts
        for row in make_feed_series(
            "Red", name, date(2015, 1, 1), SEASONAL_SERIES[:-18] + holdouts[name]
        )
    ]
    result = forecasters.compare_series_methods(
        spark,
        write_tables(tmp_path, monthly_harvest=feed),
        holdout=18,
        crops=["Red"],
        districts=["Same", "Other"],
    ).collect()
    assert len(result) == 6
    assert len({(row.model_name, row.n_train, *row.forecasts) for row in result}) == 3
    for row in result:
        assert row[-4:] == pytest.approx(
            compute_holdout_metrics(holdouts[row.district], row.forecasts)
        )


def test_refresh_trains_only_missing_and_stale_models(spark, tables, tmp_path):
    backlog = {
        row["series_key"]: row["status"]
        for row in run_duckdb_query(tables, forecasters_sql.SERIES_MODEL_BACKLOG)
    }
    pending = {
        key: status for key, status in backlog.items() if status in ("missing", "stale")
    }
    trained = forecasters.refresh_series_models(spark, tables, str(tmp_path)).collect()
    assert (
        pending == {f"{row.crop}_{row.district}": row.reason for row in trained} != {}
    )
    status_df = forecasters.series_model_backlog(
        spark, tables, model_dir=str(tmp_path)
    ).select("series_key", "status")
    assert dict(status_df.collect()) == backlog | dict.fromkeys(pending, "current")
    assert forecasters.refresh_series_models(spark, tables, str(tmp_path)).isEmpty()


def compute_one_step_errors(diffs: np.ndarray, ar, ma) -> np.ndarray:
    errors = [0 * (ar + ma)]
    for prev_diff, diff in zip([0, *diffs], diffs):
        errors.append(diff - ar * prev_diff - ma * errors[-1])
    return np.array(errors)


@pytest.mark.parametrize(
    "is_seasonal", [False, True], ids=["(1,1,1)", "(0,1,1)(0,1,0,12)"]
)
def test_fixed_order_models_match_grid_search_fit_and_forecast_equation(
    spark, tables, series, is_seasonal
):
    result = group_by_series(
        (forecasters.fit_fixed_sarima if is_seasonal else forecasters.fit_fixed_arima)(
            spark, tables
        )
    )
    splits = {key: split_train_test(months) for key, months in series.items()}
    assert result.keys() == {
        key for key, (train, test) in splits.items() if len(train) >= 24 and test
    }
    grid = np.linspace(-0.99, 0.99, 45)
    is_near_best = []
    for key, pdf in result.items():
        values, test = splits[key]
        ar = 0.0 if is_seasonal else pdf.ar.iloc[0]
        ma = pdf.ma.iloc[0]
        assert max(abs(ar), abs(ma)) <= 0.99
        diffs = (
            np.diff(values)[12:] - np.diff(values)[:-12]
            if is_seasonal
            else np.diff(values)
        )
        errors = compute_one_step_errors(diffs, ar, ma)
        min_sse = (
            (
                compute_one_step_errors(
                    diffs, 0 if is_seasonal else grid[:, None], grid
                )
                ** 2
            )
            .sum(axis=0)
            .min()
        )
        is_near_best.append((errors**2).sum() <= 1.05 * min_sse + 1e-12)
        for step in range(len(test)):
            diff = (
                values[-12] - values[-13]
                if is_seasonal
                else ar * (values[-1] - values[-2])
            )
            values.append(values[-1] + diff + (ma * errors[-1] if step == 0 else 0))
        assert list(pdf.production) == test
        assert list(pdf.forecast) == pytest.approx(
            values[-len(test) :], rel=1e-8, abs=1e-7
        )
    assert fmean(is_near_best) >= 0.9


def test_actual_vs_fitted_matches_reference_arima_510(spark, tables, series):
    expected = [
        {
            "crop": crop,
            "district": district,
            "month_start": month,
            "production": months[month],
        }
        | {
            "kind": "fitted" if month < TEST_START_DATE else "forecast",
            "predicted": predicted,
        }
        for (crop, district), months in series.items()
        for train, test in [split_train_test(months)]
        if len(train) >= 24
        for month, predicted in zip(
            months, brute_force.fit_predict_arima_510(train, len(test))
        )
    ]
    assert_rows_equal(
        forecasters.actual_vs_fitted_series(spark, tables), expected, tolerance=1e-7
    )


def test_seasonal_fit_beats_naive_baseline_and_forecast_error_is_bounded(
    spark, medium_sample
):
    fit_errors, forecast_errors = [], []
    for pdf in group_by_series(
        forecasters.actual_vs_fitted_seasonal(spark, medium_sample)
    ).values():
        assert list(pdf.predicted.isna()) == [i < 14 for i in range(len(pdf))]
        fitted, holdout = pdf[pdf.kind == "fitted"], pdf[pdf.kind == "forecast"]
        naive = fitted.production.shift()
        fit_errors.append(
            [
                (fitted.production - predicted).abs().mean()
                for predicted in (fitted.predicted, naive)
            ]
        )
        seasonal_naive = np.resize(fitted.production.tail(12), len(holdout))
        forecast_errors.append(
            [
                (holdout.production - predicted).abs().mean()
                for predicted in (holdout.predicted, seasonal_naive)
            ]
        )
    assert np.divide(*np.nanmean(fit_errors, axis=0)) < 1
    assert np.divide(*np.nanmean(forecast_errors, axis=0)) < 2


def test_rolling_origin_backtest(spark, tables, series):
    errors = defaultdict(list)
    for (crop, _), months in series.items():
        for origin in backtests.ORIGINS:
            train, test = split_train_test(months, origin)
            forecasts = (
                brute_force.fit_predict_arima_510(train, 12)[-12:]
                if len(train) >= 24
                else []
            )
            for step, (actual, forecast, seasonal_naive) in enumerate(
                zip(test, forecasts, train[-12:]), 1
            ):
                errors[crop, origin, step].append(
                    (abs(actual - forecast), abs(actual - seasonal_naive))
                )
    expected = [
        {"crop": crop, "origin": origin, "step": step, "n_series": len(abs_errors)}
        | dict(zip(("mae", "naive_mae"), map(fmean, zip(*abs_errors))))
        for (crop, origin, step), abs_errors in errors.items()
    ]
    assert_rows_equal(
        backtests.rolling_origin_backtest(spark, tables), expected, tolerance=1e-7
    )


def test_sarima_report_extrapolates_linear_trend_and_seasonality_exactly(
    spark, tmp_path
):
    values = [100.0 + 2 * month + 30 * (month % 12 < 5) for month in range(54)]
    request = {
        "report_id": 1,
        "model_name": "sarima",
        "crop": "Red",
        "district": "Hill",
    }
    feed = make_feed_series("Red", "Hill", date(2018, 1, 1), values[:48] + [0.0] * 6)
    data_dir = write_tables(tmp_path, monthly_harvest=feed, report_requests=[request])
    assert reports.evaluation_reports_series(
        spark, data_dir
    ).first().forecasts == pytest.approx(values[48:])


def test_refresh_profiles_each_series_once(spark, tmp_path, monkeypatch):
    n_profiled = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_calls(is_eligible):
        n_profiled.add(1)
        return is_eligible

    def spy_series_profile(feed):
        return series_profile(feed).withColumn(
            "eligible", count_calls.asNondeterministic()("eligible")
        )

    monkeypatch.setattr(forecasters, "series_profile", spy_series_profile)
    feed = [
        row
        for crop in ("Red", "Yam")
        for row in make_feed_series(crop, "Hill", date(2010, 1, 1), [5.0] * 30)
    ]
    data_dir = write_tables(tmp_path, monthly_harvest=feed, series_models=[])
    assert (
        forecasters.refresh_series_models(spark, data_dir).count()
        == n_profiled.value
        == 2
    )
