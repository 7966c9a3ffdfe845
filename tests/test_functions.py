"""Test column expressions and window operators against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql.functions import arrays_zip, inline, lit

from sheafcast.functions.errors import Errors
from sheafcast.functions.months import (
    DateSplits,
    calendar_features,
    month_name,
    parse_month_name,
    month_start,
)
from sheafcast.functions.numbers import (
    parse_grid_figure,
    parse_truncated_int,
    parse_whole_int,
)
from sheafcast.functions.projection import forecast_array
from sheafcast.functions.tails import lag_features
from sheafcast.operators.windows import (
    SeriesSpec,
    add_lags_and_means,
    fill_calendar,
    hold_out_last,
)

METRIC_NAMES = [
    "mae",
    "rmse",
    "mape_masked",
    "mape_epsilon",
    "plain_accuracy",
    "low_volume",
    "volume_accuracy",
]


@pytest.fixture(params=["true", "false"], ids=["ANSI", "not ANSI"])
def session(spark, request):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.ansi.enabled", request.param)
    return isolated_session


def evaluate_columns(session, *columns) -> tuple:
    return tuple(session.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            parse_grid_figure,
            {
                "1,234.5": 1234.5,
                "-.5e1": -5,
                "": None,
                "7d": None,
                "NaN": None,
                "1e999": None,
            },
        ),
        (
            parse_truncated_int,
            {
                " 2009.9 ": 2009,
                "-0.9": 0,
                "2e3": 2000,
                "2014/1": None,
                "99999999999": None,
            },
        ),
        (parse_whole_int, {"7.0": 7, "7.5": None, "1e10": None, "7\n": None}),
    ],
)
def test_parses_numeric_strings(session, parse, cases):
    assert evaluate_columns(session, *[parse(lit(text)) for text in cases]) == tuple(
        cases.values()
    )


def test_month_functions(session):
    assert evaluate_columns(
        session, *[parse_month_name(lit(name)) for name in ("May", "may", "5")]
    ) == (5, None, None)
    assert evaluate_columns(
        session, *[month_name(lit(number)) for number in (12, 0, 13)]
    ) == ("December", None, None)
    month_starts = [
        month_start(lit(year), lit(month))
        for year, month in ((2099, 2), (2100, 2), (2000, 13))
    ]
    assert evaluate_columns(session, *month_starts) == (date(2099, 2, 1), None, None)
    assert evaluate_columns(
        session, *calendar_features(lit(date(2020, 9, 1))).values()
    ) == (2020, -1, 0)


@pytest.mark.parametrize(
    ("actuals", "forecasts", "expected"),
    [
        ([100.0, 200.0], [90.0, 270.0], [40, 50, 22.5, 22.5, 77.5, False, 77.5]),
        ([0.0, 10.0], [1.0, 3.0], [4, 5, 70, 5e9, 30, True, 60]),
        ([0.0, 0.0], [7.0, 7.0], [7, 7, 0, 7e10, 100, True, 0]),
        ([-5.0, -5.0], [-5.0, -5.0], [0, 0, 0, 0, 100, True, None]),
    ],
    ids=["ordinary", "one zero", "all zero", "zero divisor"],
)
def test_error_metrics_match_over_rows_and_arrays(
    session, actuals, forecasts, expected
):
    arrays_df = session.range(1).select(
        lit(actuals).alias("actuals"), lit(forecasts).alias("forecasts")
    )
    exploded_df = arrays_df.select(
        inline(arrays_zip("actuals", "forecasts")).alias("actual", "predicted")
    )
    assert list(
        arrays_df.select(Errors.over_arrays().columns(*METRIC_NAMES)).first()
    ) == pytest.approx(expected)
    assert list(
        exploded_df.select(Errors.over_rows().columns(*METRIC_NAMES)).first()
    ) == pytest.approx(expected)


def test_lag_features_with_short_history(spark):
    values = lit([1.0, 2.0, 3.0, 10.0])
    assert evaluate_columns(spark, *lag_features(values).values()) == (
        10,
        3,
        2,
        0,
        0,
        5,
        4,
        4,
    )
    assert evaluate_columns(
        spark, *lag_features(values, whole_windows_only=True).values()
    )[5:] == (5, 0, 0)


def test_saved_forecaster_predicts_recursively(session):
    forecaster_df = session.sql("""
        SELECT DATE'2020-02-01' AS trained_through, 10D AS intercept, 1D AS slope, 2 AS steps,
               array(named_struct('sin_weight', 0D, 'cos_weight', 8D)) AS harmonics,
               array(0.5D, 0.25D) AS ar, array(8D, 4D) AS past_values,
               array(1D, 2D) AS ma, array(3D, 5D) AS past_errors""")
    march = 10 + 1 + 0 + (4 + 1) + (3 + 10)
    april = 10 + 2 - 4 + (march / 2 + 2) + 6
    assert forecaster_df.select(forecast_array("steps")).first()[0] == pytest.approx(
        [march, april]
    )


def test_window_operators_accept_arbitrary_column_names(spark):
    spec = SeriesSpec(["shop name"], "sold on", "net turnover", frequency="day")
    rows = [
        ("a", date(2024, 2, 27), 2.0),
        ("a", date(2024, 3, 1), 6.0),
        ("b", date(2024, 3, 1), 9.0),
    ]
    filled_df = fill_calendar(
        spark.createDataFrame(rows, [*spec.keys, spec.time, spec.value]), spec
    )
    result = hold_out_last(
        add_lags_and_means(filled_df, spec, lags=(3,), windows=(2,)), 1, 2, spec
    ).orderBy(spec.time)
    assert [
        (row["sold on"].day, row.is_filled, row.lag_3, row.mean_2, row.step)
        for row in result.collect()
    ] == [
        (27, False, None, None, None),
        (28, True, None, 2, None),
        (29, True, None, 2, None),
        (1, False, 2, 4, 1),
    ]


def test_invalid_config_raises_value_error():
    with pytest.raises(ValueError, match="frequency"):
        SeriesSpec(["key"], "time", "value", "week")
    with pytest.raises(ValueError, match="Validation months"):
        DateSplits(date(2023, 1, 1), date(2022, 1, 1))
