"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

import json
from datetime import date, datetime
from math import inf, nan

from tests.tables import (
    make_feed_row,
    make_feed_series,
    make_fetch_row,
    make_crop_page_html,
    new_id,
)

LATE = datetime(2024, 12, 31, 23, 59, 59)
LATER = datetime(2026, 1, 1)
MARCH = date(2022, 3, 1)
SEASONAL_SERIES = [
    float(40 + 25 * (month % 12 < 6) + month % 5 + month / 4) for month in range(80)
]
EDGE_CASE_LABELS = [
    "",
    " ",
    ' a,"b" ',
    "line\nbreak",
    "return\r\nfeed\r",
    "\\",
    "#1",
    "null",
    "Ünï\u00a0",
    "\uff5e",
    "\U0001f33e",
]

_MONTHLY_ROWS = [
    # Two series that collide on the series key Red_Bean_Hill.
    *make_feed_series("Red_Bean", "Hill", date(2019, 1, 1), SEASONAL_SERIES),
    *make_feed_series("Red", "Bean_Hill", date(2019, 3, 1), SEASONAL_SERIES[3:]),
    *[
        row
        for n in (1, 2, 5, 11, 12, 13, 23, 24)
        for row in make_feed_series(
            "Short", f"{n}", date(2021, 8, 1), SEASONAL_SERIES[:n]
        )
    ],
    *make_feed_series("Flat", "Plain", date(2019, 1, 1), [7.1] * 60),
    *make_feed_series("Flat", "Zero", date(2020, 1, 1), [0.0, -0.0] * 15),
    # All values are negative, so the series has a history but no label encodings.
    *make_feed_series("Loss", "Sink", date(2021, 6, 1), [-5.0] * 30),
    # Two rows that span the maximum supported date range.
    make_feed_row("Flat", "Ages", date(1900, 1, 1), 1.0),
    make_feed_row("Flat", "Ages", date(2099, 12, 1), 2.0),
    *[
        make_feed_row(label, label, MARCH, 1.5, harvested=inf, crop_yield=None)
        for label in EDGE_CASE_LABELS
    ],
    *[
        make_feed_row(crop, "Hill", MARCH, 4.0)
        for crop in ("Tomato", "tomatoes", " TOMATOS\u00a0", "Tomatoe")
    ],
    *make_feed_series("Gap", "Hill", date(2019, 1, 1), SEASONAL_SERIES[:14]),
    *make_feed_series("Gap", "Hill", date(2022, 5, 1), SEASONAL_SERIES[:20]),
    make_feed_row("Gap", "Hill", date(2021, 1, 1), 9.0, loaded_at=LATER),
    # Revisions with tied timestamps, an unchanged value, and invalid values.
    make_feed_row("Red_Bean", "Hill", date(2020, 2, 1), 11.0, loaded_at=LATE),
    make_feed_row("Red_Bean", "Hill", date(2020, 2, 1), 12.0, loaded_at=LATE),
    make_feed_row(
        "Red_Bean", "Hill", date(2019, 1, 1), SEASONAL_SERIES[0], loaded_at=LATER
    ),
    *make_feed_series(
        "Red_Bean", "Hill", MARCH, [None, nan, inf, -inf, -3.0], loaded_at=LATER
    ),
    *[
        make_feed_row("Red", "Hill", MARCH, 1.0, yr=year)
        for year in (None, 1899, 2100, -(2**31), 2**31 - 1)
    ],
    *[
        make_feed_row("Red", "Hill", MARCH, 1.0, month_name=name)
        for name in (None, "", "march", "March ", "3")
    ],
    make_feed_row(None, "Hill", MARCH, 1.0),
    make_feed_row("Red", None, MARCH, 1.0),
    make_feed_row("Void", "Hill", MARCH, None),
]

_SEASONAL_ROWS = [
    {
        "row_id": new_id(),
        "yr": "2010",
        "season": "Maha",
        "district": "Hill",
        "crop": "Red",
        "harvested": 12.0,
        "production": 60.0,
        "loaded_at": LATE,
    }
    | overrides
    for overrides in [
        *[
            {"yr": year}
            for year in (
                None,
                "",
                " 2011 ",
                "2011\n",
                "\t2011",
                "+2.012e3",
                "-0.9",
                ".5e4",
                "2013.",
            )
        ],
        *[
            {"yr": year}
            for year in ("2099", "2147483647.9", "2147483648", "-2147483648.9")
        ],
        *[{"yr": year} for year in ("1e999", "Infinity", "0x7DA", "\u0662\u0660")],
        *[{"season": season} for season in (None, "", "maha", "Yala ")],
        *[
            {"yr": f"{1990 + i}", "harvested": area}
            for i, area in enumerate((0.0, -0.0, -6.0, None, nan, inf))
        ],
        *[
            {"yr": "1980", "harvested": 0.0, "production": amount}
            for amount in (6.0, None, nan, -1.0)
        ],
        {"crop": None},
        {"district": None},
    ]
]

_YEAR_HEADER_HTML = (
    '<td>District</td><td colspan="6">2019</td><td colspan="6">Year 2020/2021</td>'
)
_NUMERIC_CELLS = [
    "1,200.5",
    "&nbsp;",
    "1,200.5",
    "3e3",
    "7d",
    "3000",
    "-4",
    "0",
    "-4",
    "NaN",
    "1e999",
    "9",
]
_PAGE_ROWS = [
    make_fetch_row("raw/a/Red.html", None, day=1, http_status=503),
    make_fetch_row(
        "raw/a/Red.html",
        make_crop_page_html(
            _YEAR_HEADER_HTML,
            ["Hill", *_NUMERIC_CELLS],
            ["Gone", *_NUMERIC_CELLS],
            ["Hill", *range(12)],
        ),
        day=2,
    ),
    make_fetch_row(
        "raw/a/Red.html",
        make_crop_page_html(
            _YEAR_HEADER_HTML,
            ["Hill", "1200.50", *_NUMERIC_CELLS[1:6], *range(6)],
            ["New", *_NUMERIC_CELLS],
        ),
        day=2,
    ),
    make_fetch_row("raw/a/Red.html", "<p>Closed</p>", day=3),
    make_fetch_row("raw/a/Late.html", "<p>Closed</p>", day=1),
    make_fetch_row(
        "raw/a/Late.html",
        make_crop_page_html(_YEAR_HEADER_HTML, ["Hill", *_NUMERIC_CELLS]),
        day=2,
    ),
    make_fetch_row(
        "raw/a/Never.html",
        make_crop_page_html(_YEAR_HEADER_HTML, ["Hill", *_NUMERIC_CELLS]),
        http_status=None,
    ),
    make_fetch_row("raw/a/Blank.html", None),
    make_fetch_row("raw/a/Empty.html", ""),
    make_fetch_row(
        "raw/a/Red.HTML",
        make_crop_page_html(_YEAR_HEADER_HTML, ["Hill", *_NUMERIC_CELLS]),
    ),
    make_fetch_row(
        "raw/b/Pea.html.html",
        make_crop_page_html(
            _YEAR_HEADER_HTML,
            ["TOTAL", *_NUMERIC_CELLS],
            ["National Total", *_NUMERIC_CELLS[:11]],
            [],
            [" ", *_NUMERIC_CELLS],
        ),
    ),
    *[
        make_fetch_row(
            f"raw/b/{crop}.html", make_crop_page_html(header, ["Över", *range(14)])
        )
        for crop, header in {
            "Mean": "<td colspan=6>1999</td><td colspan=2>Mean</td><td>2001</td>",
            "Wide": "<td colspan=3></td><td colspan=2147483647>2001</td><td>2002</td>",
            "Words": "<td>x2019</td><td>20190</td><td>é2019</td><td>2019_</td><td>2100</td>",
            **{
                span: f'<td colspan="{span}">D</td>{_YEAR_HEADER_HTML}'
                for span in ("0", "-1", "", "2147483648")
            },
        }.items()
    ],
    make_fetch_row("raw/c/Bare.html", make_crop_page_html(_YEAR_HEADER_HTML)),
    make_fetch_row("raw/c/Two.html", "<table><tr><td>2019<tr><td>x</table>"),
    make_fetch_row(
        "raw/c/None.html",
        "<table></table>"
        + make_crop_page_html(_YEAR_HEADER_HTML, ["Hill", *_NUMERIC_CELLS]),
    ),
    make_fetch_row(
        "raw/c/Cut.html",
        make_crop_page_html(_YEAR_HEADER_HTML, ["Hill", *_NUMERIC_CELLS]).removesuffix(
            "</td></tr></table>"
        ),
    ),
]

_SEASONAL_HEADER = "year,Season,Location_district,Crop_nam,harvested,Productio"
_FILE_ROWS = [
    {"file_path": path, "landed_at": LATE, "file_text": text}
    for path, text in {
        "seasonal/quoted.csv": f"\ufeff\r\n{_SEASONAL_HEADER}\r\n"
        + '2001.9,"Yala","Hill,\r\n""Top""",, 1e1 ,"1,200"\r\n\r\n \n',
        "seasonal/twice.csv": f"Productio,{_SEASONAL_HEADER}\n"
        + '-1,2002,maha,5" pipe,"",NaN,2\nx,n/a,Yala,A,B,1,2\n1,2\n',
        "seasonal/unclosed.csv": f'{_SEASONAL_HEADER},remark\n2003,Yala,A,B,1,2,"open\n2004,Yala,A,B,1,2,\n',
        "seasonal/header.csv": _SEASONAL_HEADER,
        "seasonal/lower.csv": _SEASONAL_HEADER.lower(),
        "seasonal/blank.csv": "\ufeff\n\r\n",
        "seasonal/upper.CSV": _SEASONAL_HEADER,
        "monthly/empty.csv": "",
        "monthly/numbers.csv": "month,month_num,year,Location_district,Crop_nam,Productio\n"
        + "".join(
            f"May,{month},2e3,A,B,x\n"
            for month in ("7.0", " 12 ", "13", "1.5", "June", "")
        ),
        "other/names.csv": "year,month,Location_district,Crop_nam,Productio,yield\n"
        + "1900,May,,B,1,inf\n2100,May,A,B,1,2\n2000.5,May,A,B,1,2\n2000,may,A,B,1,2",
        "monthly/lacking.csv": "year,Crop_nam\n2000,B\n",
    }.items()
]

_REQUESTED_SERIES = [
    ("Red_Bean", "Hill"),
    ("Red", "Bean_Hill"),
    ("Gap", "Hill"),
    ("Loss", "Sink"),
    ("Flat", "Ages"),
    ("Short", "1"),
    ("Short", "5"),
    ("Short", "11"),
    ("Flat", "Plain"),
    ("Flat", "Zero"),
    ("Void", "Hill"),
    ("", ""),
    ("Red", None),
    (None, "Hill"),
]
_REQUESTED_MONTHS = [
    (1900, "January"),
    (2019, "January"),
    (2020, "July"),
    (2022, "March"),
    (2025, "August"),
    (2025, "September"),
    (2028, "June"),
    (2027, "june"),
    (2027, None),
    (None, "May"),
    (2100, "May"),
]
_REQUEST_ROWS = [
    {
        "request_id": new_id(),
        "yr": year,
        "month_name": month,
        "crop": crop,
        "district": district,
        "received_at": LATE,
    }
    for crop, district in _REQUESTED_SERIES
    for year, month in _REQUESTED_MONTHS
]

_BASE_REQUEST_BODY = {
    "year": 2027,
    "month": "June",
    "crop": "Red_Bean",
    "district": "Hill",
}
_REQUEST_BODY_ROWS = [
    {"message_id": new_id(), "received_at": LATE, "body_text": text}
    for text in [
        *[
            None,
            "",
            "null",
            "[]",
            "{}",
            "7",
            "[" * 100_000,
            str(_BASE_REQUEST_BODY),
            f"[{json.dumps(_BASE_REQUEST_BODY)}]",
        ],
        *[json.dumps(_BASE_REQUEST_BODY) + suffix for suffix in (" \n", " x", "{}")],
        *[
            json.dumps(_BASE_REQUEST_BODY)[:-1] + suffix
            for suffix in (",}", ', "year": 2030}', ', "crop": null}')
        ],
        json.dumps(_BASE_REQUEST_BODY)[:-1] + f', "extra": {"9" * 5000}}}',
        *[
            json.dumps(_BASE_REQUEST_BODY | {"year": year})
            for year in (2099.9, 1899.9, True, nan, 1e300, [2027])
        ],
        *[
            json.dumps(_BASE_REQUEST_BODY | {"year": year})
            for year in ("02027", " 2027", "2027.0", "")
        ],
        *[
            json.dumps(_BASE_REQUEST_BODY | overrides)
            for overrides in (
                {"month": 6},
                {"month": ""},
                {"crop": "Loss", "district": "Sink"},
            )
        ],
        json.dumps({"Year": 2027, "district": "Hill", "month": None}),
        json.dumps(
            _BASE_REQUEST_BODY
            | {
                "lag_values": {
                    "lag_1": 500,
                    "lag_2": "9",
                    "lag_3": True,
                    "lag_5": 1,
                    "mean_3": 2,
                }
            }
        ),
        json.dumps(
            _BASE_REQUEST_BODY
            | {
                "month": "Juin",
                "lag_values": [1],
                "rolling_values": {"mean_3": -1e4, "mean_6": None},
            }
        ),
        json.dumps(
            _BASE_REQUEST_BODY
            | {"crop": "Short", "district": "5", "rolling_values": {"mean_12": 0}}
        ),
        json.dumps(_BASE_REQUEST_BODY)[:-1] + ', "lag_values": {"lag_1": 1e999}}',
    ]
]


def _make_log_row(
    district, model, actual, predicted, month=MARCH, logged_at=LATE, crop="Red"
):
    key = {
        "crop": crop,
        "district": district,
        "month_start": month,
        "model_name": model,
    }
    return {
        "log_id": new_id(),
        **key,
        "actual": actual,
        "predicted": predicted,
        "logged_at": logged_at,
    }


_MODEL_NAMES = [
    "Linear Regression",
    "Random Forest",
    "Boosted Trees",
    "ARIMA",
    "SARIMA",
    "Additive",
    "Ridge",
]
_PREDICTION_LOG_ROWS = [
    *[
        _make_log_row("Tie", model, 10.0, 11.0 - 1e-12 * i, month)
        for i, model in enumerate(_MODEL_NAMES)
        for month in (
            date(2019, 12, 1),
            date(2020, 1, 1),
            date(2021, 12, 1),
            date(2022, 1, 1),
        )
    ],
    *[
        _make_log_row(f"Is {actual}", model, actual, 1.0)
        for model in _MODEL_NAMES
        for actual in (0.0, -5.0, -1e-8, -20.0, nan)
    ],
    _make_log_row("Failed", "ARIMA", 5.0, 5.0),
    _make_log_row("Failed", "ARIMA", 5.0, inf, date(2022, 4, 1)),
    _make_log_row("Failed", "Additive", 5.0, 9.0),
    _make_log_row("Withdrawn", "Random Forest", 5.0, 9.0, crop="Gone"),
    _make_log_row(
        "Withdrawn", "Random Forest", 5.0, None, crop="Gone", logged_at=LATER
    ),
    _make_log_row("Bean_Hill", "Random Forest", 5.0, 6.0),
    _make_log_row("Hill", "Boosted Trees", 5.0, 7.0, crop="Red_Bean"),
    _make_log_row("Hill", "Ridge", None, None, crop="Gap"),
    _make_log_row("Plain", None, 1.0, 1.0, crop="Flat"),
    _make_log_row("Zero", "ARIMA", 1.0, 1.0, month=None, crop="Flat"),
]


def _make_forecaster_row(series_key, trained_through, **overrides):
    empty_arrays = dict.fromkeys(
        ("harmonics", "ar", "past_values", "ma", "past_errors"), ()
    )
    metadata = {
        "series_key": series_key,
        "model_name": "ARIMA",
        "trained_through": trained_through,
    }
    return metadata | {"intercept": 1.0, "slope": 0.0} | empty_arrays | overrides


EDGE_CASE_ROWS = {
    "monthly_harvest": _MONTHLY_ROWS + _MONTHLY_ROWS[::7],
    "seasonal_harvest": _SEASONAL_ROWS + _SEASONAL_ROWS[::3],
    "crop_pages": _PAGE_ROWS,
    "harvest_files": _FILE_ROWS,
    "forecast_requests": _REQUEST_ROWS + _REQUEST_ROWS[::5],
    "request_bodies": _REQUEST_BODY_ROWS + _REQUEST_BODY_ROWS[::4],
    "report_requests": [
        {"report_id": new_id(), "model_name": model, "crop": crop, "district": district}
        for crop, district in _REQUESTED_SERIES
        for model in (
            None,
            "",
            "Sarima",
            "ARIMA",
            " arima",
            "linear or BOOSTED",
            "my random forest",
        )
    ],
    "prediction_log": _PREDICTION_LOG_ROWS + _PREDICTION_LOG_ROWS[::3],
    "champion_map": [
        {"series_key": key, "best_model": model, "mae": mae, "accuracy": accuracy}
        for key, model, mae, accuracy in [
            ("Red_Bean_Hill", "Random Forest", 2.0, 90.0),
            ("Short_5", "Linear Regression", inf, 50.0),
            ("Gap_Hill", "sarima", 1.0, 10.0),
            ("_", "linear regression", 3.0, 20.0),
            ("Stale_Key", "Old", nan, nan),
        ]
    ],
    "series_models": [
        _make_forecaster_row(
            "Red_Bean_Hill",
            date(2024, 8, 1),
            slope=0.5,
            harmonics=[(1.0, 2.0), (-3.0, 0.5)],
            ar=[0.5, -0.2],
            past_values=[40.0, 30.0],
            ma=[0.3, 0.2, 0.1],
            past_errors=[1.0, -2.0, 4.0],
        ),
        _make_forecaster_row(
            "Gap_Hill", date(2026, 1, 1), ar=[1.0], past_values=[-50.0]
        ),
        _make_forecaster_row("Loss_Sink", date(2010, 5, 1), slope=-1.0),
        _make_forecaster_row("Flat_Ages", date(2025, 12, 1), model_name="arima "),
        _make_forecaster_row("Void_Hill", date(2024, 12, 1)),
    ],
    "global_models": [],
    "nation": [],
    "customer": [
        {"c_custkey": -1, "c_nationkey": 1, "c_mktsegment": ""},
        {"c_custkey": -2, "c_nationkey": 1, "c_mktsegment": None},
        {"c_custkey": -3, "c_nationkey": 99, "c_mktsegment": "X"},
    ],
    "orders": [
        {"o_custkey": customer_key, "o_totalprice": price, "o_orderdate": order_date}
        for customer_key in (-1, -2, -3, -4, None)
        for price in (-5.5, nan, inf, None)
        for order_date in (LATE, None)
    ],
    "events": [
        {"ts": timestamp, "user_id": user_id, "event_type": event_type, "value": value}
        for timestamp in (LATE, datetime(2025, 1, 1), datetime(2025, 1, 12, 5), None)
        for user_id, event_type in ((-1, ""), (None, "view"), (-1, None))
        for value in (2.0, 2.0, nan, None)
    ],
}
