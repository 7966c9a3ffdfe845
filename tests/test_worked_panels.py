"""Test panel, series and feature jobs on small synthetic datasets against hand-computed values."""

from datetime import date, datetime
from math import inf, nan, sqrt

import pytest

from sheafcast.operators.windows import SeriesSpec, fill_calendar
from sheafcast.plans import backtests, other_panels, seasons, series
from tests.compare import assert_row_values_equal
from tests.tables import make_feed_row, make_feed_series, write_tables

JAN, FEB, MAR, APR, MAY = (date(2019, month, 1) for month in range(1, 6))
LATER_TIMESTAMP = datetime(2024, 1, 1)
RED_SERIES_KEY = ("Red", "Hill")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, feed=(), **extra_tables: job(
        spark, write_tables(tmp_path, monthly_harvest=feed, **extra_tables)
    )


def test_seasonal_rejects(run):
    year_seasons = [
        (" 2009.5 ", "Yala"),
        ("2014/1", "Total"),
        ("99999999999", "Maha"),
        ("2e3", "yala"),
        ("2001", None),
    ]
    rows = [
        {"row_id": i, "yr": year, "season": season, "crop": "Red"}
        for i, (year, season) in enumerate(year_seasons)
    ]
    assert_row_values_equal(
        run(seasons.seasonal_rejects, seasonal_harvest=[*rows, rows[1]]),
        (1, "bad_year", "2014/1", "Total", "Red", None, 2),
        (2, "bad_year", "99999999999", "Maha", "Red", None, 1),
        (3, "unknown_season", "2e3", "yala", "Red", None, 1),
        (4, "unknown_season", "2001", None, "Red", None, 1),
    )


def test_fill_series_calendar(run):
    assert_row_values_equal(
        run(
            series.fill_series_calendar,
            make_feed_series(*RED_SERIES_KEY, JAN, [-2.0, None, nan, 5.0, None]),
        ),
        (*RED_SERIES_KEY, JAN, -2.0, JAN, False),
        (*RED_SERIES_KEY, FEB, -2.0, JAN, True),
        (*RED_SERIES_KEY, MAR, -2.0, JAN, True),
        (*RED_SERIES_KEY, APR, 5.0, APR, False),
    )


def test_fill_calendar_fills_very_large_gap(spark):
    start_date = date(1990, 1, 1)
    end_date = date(9999, 12, 31)
    df = spark.createDataFrame(
        [(1, start_date, 1.0), (1, end_date, 2.0)], "shop int, day date, sold double"
    )
    filled_df = fill_calendar(
        df, SeriesSpec(keys=["shop"], time="day", value="sold", frequency="day")
    )
    n_days = (end_date - start_date).days + 1
    expected = n_days, n_days * (n_days - 1) // 2
    assert (
        filled_df.selectExpr("count(*)", f"sum(datediff(day, '{start_date}'))").first()
        == expected
    )


def test_holdout_last_months(run):
    feed = make_feed_series(
        *RED_SERIES_KEY, JAN, [1.0, *[None] * 22, 9.0]
    ) + make_feed_series("Yam", "Hill", JAN, [1.0] * 23)
    assert_row_values_equal(
        run(series.holdout_last_months, feed),
        *[
            (*RED_SERIES_KEY, date(2019, month, 1), 1.0, "train", None)
            for month in range(1, 13)
        ],
        *[
            (*RED_SERIES_KEY, date(2020, month, 1), 1.0, "test", month)
            for month in range(1, 12)
        ],
        (*RED_SERIES_KEY, date(2020, 12, 1), 9.0, "test", 12),
    )


def test_series_differences(run):
    result = run(
        series.series_differences,
        make_feed_series(*RED_SERIES_KEY, JAN, [3.0, 1.0, 0.0, *[None] * 9, 5.0, 0.0]),
    )
    assert_row_values_equal(
        result.filter("month(month_start) <= 2"),
        (*RED_SERIES_KEY, JAN, 3.0, None, None, None),
        (*RED_SERIES_KEY, FEB, 1.0, -2.0, None, None),
        (*RED_SERIES_KEY, date(2020, 1, 1), 5.0, 5.0, 2.0, 5.0 - 12 * 1 + 3),
        (*RED_SERIES_KEY, date(2020, 2, 1), 0.0, -5.0, -1.0, 0.0 - 12 * 5 + 1),
    )


def test_series_eligibility(run):
    last_month = date(2020, 12, 1)
    feed = make_feed_series(*RED_SERIES_KEY, JAN, [1.0, *[None] * 22, -1.0])
    feed += [
        make_feed_row("Yam", "Sparse", month, 1.0) for month in (JAN, last_month)
    ] + [make_feed_row("Yam", "Blank", JAN, nan)]
    assert_row_values_equal(
        run(series.series_eligibility, feed * 2),
        (*RED_SERIES_KEY, 24, 2, JAN, last_month, 24, 22, True),
        ("Yam", "Sparse", 2, 2, JAN, last_month, 24, 22, False),
        ("Yam", "Blank", 1, 0, None, None, 0, 0, False),
    )


def test_series_tail_state(run):
    feed = make_feed_series(
        *RED_SERIES_KEY, JAN, [10.0, None, 1.0, 2.0], crop_yield=nan
    )
    feed.append(
        make_feed_row(*RED_SERIES_KEY, MAY, -6.0, harvested=6.0, crop_yield=None)
    )
    assert_row_values_equal(
        run(series.series_tail_state, feed),
        (
            *RED_SERIES_KEY,
            4,
            MAY,
            -6.0,
            2.0,
            1.0,
            0.0,
            0.0,
            -1.0,
            1.75,
            1.75,
            3.0,
            0.0,
            [10.0, 1.0, 2.0, -6.0],
        ),
    )


def test_baseline_backtest(run):
    feed = make_feed_series(
        *RED_SERIES_KEY, JAN, [0.0] * 6 + [8.0] * 6 + [1.0] * 6 + [9.0] * 6
    )
    feed += make_feed_series("Yam", "Flat", JAN, [5.0] * 24)
    assert_row_values_equal(
        run(backtests.baseline_backtest, feed),
        (*RED_SERIES_KEY, "last_value", 4.0, 5.0, False),
        (*RED_SERIES_KEY, "last_year", 1.0, 1.0, True),
        (*RED_SERIES_KEY, "mean_12", 4.0, sqrt(17), False),
        ("Yam", "Flat", "last_value", 0.0, 0.0, True),
        ("Yam", "Flat", "last_year", 0.0, 0.0, False),
        ("Yam", "Flat", "mean_12", 0.0, 0.0, False),
    )


SCALED_FEED = [
    make_feed_row(*RED_SERIES_KEY, date(2015, 3, 1), 3.0, harvested=None),
    make_feed_row(*RED_SERIES_KEY, date(2019, 6, 1), 6.0, harvested=8.0),
    make_feed_row(
        *RED_SERIES_KEY, date(2020, 9, 1), 9.0, harvested=12.0, crop_yield=5.0
    ),
    make_feed_row("Bean", "hill", date(2022, 12, 1), 1.0),
]


def test_orders_monthly_features(run):
    order_values = [
        (1, 1, 10.0),
        (1, 1, -4.0),
        (1, 2, nan),
        (1, 3, 3.0),
        (1, 4, 9.0),
        (2, 1, 7.0),
        (3, 1, 7.0),
        (4, 1, 7.0),
    ]
    orders = [
        {
            "o_custkey": customer,
            "o_orderdate": datetime(2019, month, 28, 23, 59),
            "o_totalprice": price,
        }
        for customer, month, price in order_values
    ]
    customers = [
        {"c_custkey": key, "c_nationkey": nation, "c_mktsegment": segment}
        for key, nation, segment in [(1, 1, "FARM"), (2, 1, None), (3, 9, "FARM")]
    ]
    nations = [{"n_nationkey": 1, "n_name": "PERU"}]
    assert_row_values_equal(
        run(
            other_panels.orders_monthly_features,
            orders=orders,
            customer=customers,
            nation=nations,
        ),
        ("FARM", "PERU", JAN, 2, 6.0, *[None] * 8),
        ("FARM", "PERU", MAR, 1, 3.0, 6.0, *[None] * 7),
        ("FARM", "PERU", APR, 1, 9.0, 3.0, 6.0, None, None, None, 6.0, None, None),
    )


def test_events_daily_features(run):
    event_values = [(1, 3.5), (1, 3.5), (2, inf), (7, 0.0), (8, 21.0)]
    events = [
        {
            "user_id": 5,
            "event_type": "buy",
            "ts": datetime(2024, 1, day, 23),
            "value": value,
        }
        for day, value in event_values
    ]
    assert_row_values_equal(
        run(other_panels.events_daily_features, events=events),
        (5, "buy", date(2024, 1, 1), 7.0, False, None, None, None),
        *[
            (5, "buy", date(2024, 1, day), 7.0, True, 7.0, None, None)
            for day in range(2, 7)
        ],
        (5, "buy", date(2024, 1, 7), 0.0, False, 7.0, None, 6.0),
        (5, "buy", date(2024, 1, 8), 21.0, False, 0.0, 7.0, 8.0),
    )
