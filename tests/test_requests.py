"""Test request serving and multi-step forecasting with the saved global models."""

from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest

from sheafcast.plans import backtests, requests
from sheafcast.sources.store import OutputFolder
from sheafcast.streaming.serving import serve_request_stream
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.tables import add_months, read_table_rows


@pytest.fixture(scope="module")
def by_hand(tables):
    return brute_force.GlobalForecaster(tables)


@pytest.fixture(scope="module")
def bodies(tables) -> dict[int, tuple[dict, dict]]:
    return {
        row["message_id"]: brute_force.parse_request_body(row["body_text"])
        for row in read_table_rows(tables, "request_bodies")
    }


def get_requested_series_and_month(fields: dict) -> tuple[tuple, date]:
    return (fields["crop"], fields["district"]), brute_force.parse_month_start(
        fields
    ) or date(fields["yr"], 1, 1)


def test_answer_requests_recursive(spark, tables, by_hand):
    expected = {}
    for request in read_table_rows(tables, "forecast_requests"):
        series_key = (request["crop"], request["district"])
        month = brute_force.parse_month_start(request)
        response = (
            "bad_request" if None in (*series_key, month) else "no_history",
            None,
            None,
        )
        if month and by_hand.knows(series_key):
            history = by_hand.histories[series_key]
            last_month = max(history)
            horizon = (
                (month.year - last_month.year) * 12 + month.month - last_month.month
            )
            response = (
                "actual",
                0,
                history.get(month, history[last_month])["production"],
            )
            if horizon > 0:
                response = (
                    "forecast",
                    horizon,
                    by_hand.recursive(series_key, "Boosted Trees", horizon)[-1],
                )
        row = request["request_id"], *response
        expected[row[0]] = dict(zip(("request_id", "status", "horizon", "answer"), row))
    assert_rows_equal(
        requests.answer_requests_recursive(spark, tables), expected.values()
    )


def test_recursive_backtest(spark, tables, by_hand):
    origin = date(2022, 1, 1)
    errors = defaultdict(list)
    for series_key, history in by_hand.histories.items():
        for model in (
            by_hand.models
            if by_hand.knows(series_key) and date(2021, 12, 1) in history
            else ()
        ):
            for step, forecast in enumerate(
                by_hand.recursive(series_key, model, 24, before=origin), 1
            ):
                if (month := add_months(origin, step - 1)) in history:
                    predictions = forecast, by_hand.one_shot(
                        series_key, model, month, before=origin
                    )
                    errors[model, step].append(
                        [
                            abs(history[month]["production"] - predicted)
                            for predicted in predictions
                        ]
                    )
    expected = [
        {"model_name": model, "step": step, "n_series": len(abs_errors)}
        | dict(zip(("recursive_mae", "one_shot_mae"), map(fmean, zip(*abs_errors))))
        for (model, step), abs_errors in errors.items()
    ]
    assert_rows_equal(backtests.recursive_backtest(spark, tables), expected)


def test_validation_quarantines_invalid_bodies(spark, tables, bodies, tmp_path):
    expected = [
        {"message_id": message_id} | fields
        for message_id, (fields, _) in bodies.items()
    ]
    assert_rows_equal(
        requests.validate_request_bodies(spark, tables, str(tmp_path)), expected
    )
    rejected_df = (
        OutputFolder(spark, str(tmp_path))
        .table("refused_bodies")
        .read()
        .select("message_id", "status")
    )
    assert dict(rejected_df.collect()) == {
        row["message_id"]: row["status"] for row in expected if row["status"] != "ok"
    }


def test_what_if_forecasts(spark, tables, by_hand, bodies):
    expected = []
    for message_id, (fields, overrides) in bodies.items():
        if overrides and by_hand.knows(get_requested_series_and_month(fields)[0]):
            series_key, month = get_requested_series_and_month(fields)
            model = by_hand.champion(series_key)
            expected.append(
                {
                    "message_id": message_id,
                    "model_name": model,
                    "n_overrides": len(overrides),
                }
                | {"base_forecast": by_hand.one_shot(series_key, model, month)}
                | {
                    "what_if_forecast": by_hand.one_shot(
                        series_key, model, month, overrides
                    )
                }
            )
    assert_rows_equal(requests.what_if_forecasts(spark, tables), expected)


def test_serve_request_stream(spark, tables, by_hand, bodies):
    expected = []
    for message_id, (fields, _) in bodies.items():
        status_code = 400
        error = fields["status"]
        predicted = None
        if error == "ok":
            series_key, month = get_requested_series_and_month(fields)
            status_code, error = (
                (200, None) if by_hand.knows(series_key) else (500, "no_history")
            )
            predicted = (
                round(
                    by_hand.one_shot(series_key, by_hand.champion(series_key), month), 2
                )
                if status_code == 200
                else None
            )
        request_fields = {
            name: fields[name] for name in ("yr", "month_name", "crop", "district")
        }
        header = {
            "message_id": message_id,
            "reply_code": status_code,
            "error_name": error,
        }
        expected.append(header | request_fields | {"predicted_production": predicted})
    assert_rows_equal(serve_request_stream(spark, tables), expected)


def test_approx_requested_series_is_exact_at_low_cardinality(spark, tables):
    keys_by_day = defaultdict(list)
    for request in read_table_rows(tables, "forecast_requests"):
        if None not in (
            key := (
                request["crop"],
                request["district"],
                brute_force.parse_month_start(request),
            )
        ):
            keys_by_day[request["received_at"].date()].append(key)
    expected = [
        {"request_day": day, "n_rows": len(keys)}
        | {
            "approx_series": len({key[:2] for key in keys}),
            "approx_forecasts": len(set(keys)),
        }
        for day, keys in keys_by_day.items()
    ]
    assert_rows_equal(requests.approx_requested_series(spark, tables), expected)


def test_approx_requested_series_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark, tmp_path
):
    requests_df = spark.range(120_000).selectExpr(
        "id AS request_id",
        "int(2026 + id % 2) AS yr",
        "'May' AS month_name",
        "'Red' AS crop",
        "string(id DIV 2) AS district",
        "timestamp_ntz'2026-06-01 23:59:59' AS received_at",
    )
    estimates = []
    for name, df in {
        "once": requests_df,
        "twice": requests_df.union(requests_df).repartition(3),
    }.items():
        df.write.parquet(str(tmp_path / name / "forecast_requests.parquet"))
        estimates.append(
            requests.approx_requested_series(spark, str(tmp_path / name)).first()[2:]
        )
    assert estimates[0] == estimates[1] == pytest.approx((60_000, 120_000), rel=0.03)
