"""Naive single-machine reference implementations of the jobs that cannot be expressed in SQL."""

import calendar
import json
import math
import re
from collections import defaultdict
from datetime import date
from html.parser import HTMLParser
from statistics import fmean
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from tests.tables import add_months, read_table_rows

MONTHS = list(calendar.month_name)[1:]


def number(text: str) -> float | None:
    if not set(text) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def is_finite_number(value) -> bool:
    return type(value) in (int, float) and math.isfinite(value)


class _TreeBuilder(HTMLParser):
    """HTML parser that builds an element tree of only the table structure and text of a page."""

    def __init__(self):
        super().__init__()
        self.open = [Element("page")]
        self.in_script = False
        self.text_node = None

    def close_element(self, *tags):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag == "table":
                return

    def handle_starttag(self, tag, attributes):
        self.in_script, self.text_node = tag in ("script", "style"), None
        if tag in ("td", "th", "tr"):
            self.handle_endtag(tag)
        if tag in ("table", "tr", "td", "th"):
            self.open.append(SubElement(self.open[-1], tag, dict(reversed(attributes))))

    def handle_endtag(self, tag):
        self.in_script, self.text_node = False, None
        if tag in ("td", "th", "tr"):
            self.close_element("td", "th")
        if tag in ("tr", "table"):
            self.close_element(tag)

    def handle_comment(self, text):
        self.text_node = None

    def handle_data(self, text):
        """Append to the current text node, since the parser may split contiguous text across calls."""
        if self.text_node is None:
            self.text_node = SubElement(self.open[-1], "text")
        self.text_node.text = (
            "" if self.in_script else (self.text_node.text or "") + text
        )


def parse_first_table(html: str) -> list[list[tuple[str, int | None]]] | None:
    def parse_colspan(cell):
        text = (cell.get("colspan", "1") or "").strip()
        return int(text) if text.isdigit() and 0 < int(text) < 2**31 else None

    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    table = builder.open[0].find(".//table")
    if table is None:
        return None
    rows = [row.iter("td") for row in table.iter("tr")]
    return [
        [
            ("".join(map(str.strip, cell.itertext())), parse_colspan(cell))
            for cell in row
        ]
        for row in rows
    ]


def parse_page(page: dict) -> dict:
    """Parse a fetched page into its status, years, district count and complete six-cell blocks."""
    empty_result = {"years": None, "blocks": []}
    if page["http_status"] != 200 or page["html"] is None:
        return empty_result | {"status": "not_fetched"}
    if not page["file_path"].endswith(".html"):
        return empty_result | {"status": "not_html"}
    rows = parse_first_table(page["html"])
    if rows is None or len(rows) < 3:
        return empty_result | {"status": "no_table" if rows is None else "too_few_rows"}
    if any(span is None for _, span in rows[0]):
        return empty_result | {"status": "bad_colspan"}
    years, start = [], 1
    for position, (text, span) in enumerate(rows[0]):
        cell_years = [
            int(word)
            for word in re.split(r"\W", text)
            if re.fullmatch("(19|20)[0-9][0-9]", word)
        ]
        years += [(cell_years[0], start)] if cell_years else []
        start += span if cell_years or position else 0
    if not years:
        return empty_result | {"status": "no_years"}
    district_rows = [
        (row_no, row)
        for row_no, row in enumerate(rows)
        if row_no >= 3 and row and row[0][0].lower() not in ("", "total")
    ]
    crop = page["file_path"].split("/")[-1].removesuffix(".html")
    blocks = [
        {
            "crop": crop,
            "district": row[0][0],
            "yr": year,
            "row_no": row_no,
            "start": start,
            "texts": texts,
        }
        for row_no, row in district_rows
        for year, start in years
        if len(texts := [text for text, _ in row[start : start + 6]]) == 6
    ]
    status = "ok" if blocks else "no_records"
    return {
        "status": status,
        "years": [year for year, _ in years],
        "n_districts": len(district_rows),
        "blocks": blocks,
    }


def parse_numeric_cell(text: str) -> float:
    return number(text.replace(",", "")) or 0.0


def extract_page_records(page: dict) -> list[dict]:
    records = []
    for block in parse_page(page)["blocks"]:
        for offset, season in enumerate(("Yala", "Maha")):
            area = parse_numeric_cell(block["texts"][offset])
            production = parse_numeric_cell(block["texts"][offset + 3])
            dimensions = {
                "yr": block["yr"],
                "season": season,
                "district": block["district"],
                "crop": block["crop"],
            }
            measures = {
                "harvested": area,
                "production": production,
                "crop_yield": production / area if area > 0 else 0.0,
            }
            records.append({"fetch_id": page["fetch_id"]} | dimensions | measures)
    return records


def group_fetches_by_path(folder: str) -> dict[str, list[dict]]:
    """Group successful fetches by file path, oldest first."""
    by_path = defaultdict(list)
    for page in sorted(
        read_table_rows(folder, "crop_pages"),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
    ):
        if page["http_status"] == 200 and page["html"] is not None:
            by_path[page["file_path"]].append(page)
    return by_path


def parse_csv(text: str) -> list[list[str]]:
    text = text.removeprefix("\ufeff")
    records = []
    fields = [""]
    record_start = 0
    field_start = 0
    is_quoted = False
    pos = 0
    while pos < len(text):
        step = 2 if text.startswith('""' if is_quoted else "\r\n", pos) else 1
        token = text[pos : pos + step]
        if token == '"' and (is_quoted or pos == field_start):
            is_quoted = not is_quoted
        elif is_quoted or token not in (",", "\n", "\r\n"):
            fields[-1] += token[0]
        elif token == ",":
            fields.append("")
            field_start = pos + 1
        else:
            records += [fields] if pos > record_start else []
            fields = [""]
            record_start = pos + step
            field_start = pos + step
        pos += step
    return records + ([fields] if pos > record_start else [])


def parse_request_body(text: str | None) -> tuple[dict, dict]:
    """Parse a JSON request body into its validated fields and feature overrides."""
    fields = {
        "status": "malformed",
        "missing": None,
        "yr": None,
        "month_name": None,
        "crop": None,
        "district": None,
    }
    constants = []
    try:
        body = json.loads(text, parse_constant=constants.append, parse_int=float)
    except (TypeError, ValueError, RecursionError):
        return fields, {}
    if constants or not isinstance(body, dict):
        return fields, {}
    missing = [
        key for key in ("year", "month", "crop", "district") if body.get(key) is None
    ]
    if missing:
        return fields | {"status": "missing_fields", "missing": ",".join(missing)}, {}
    year = body["year"]
    text_values = [body["month"], body["crop"], body["district"]]
    is_numeric_year = is_finite_number(year) or (
        isinstance(year, str) and year.isascii() and year.isdigit()
    )
    if (
        not is_numeric_year
        or not 1900 <= int(year) <= 2099
        or not all(isinstance(value, str) for value in text_values)
    ):
        return fields | {"status": "bad_value"}, {}
    allowed_overrides = {
        "lag_values": [f"lag_{k}" for k in (1, 2, 3, 6, 12)],
        "rolling_values": ["mean_3", "mean_6", "mean_12"],
    }
    overrides = {
        name: body[key][name]
        for key, names in allowed_overrides.items()
        for name in names
        if isinstance(body.get(key), dict) and is_finite_number(body[key].get(name))
    }
    return dict(zip(fields, ["ok", None, int(year), *text_values])), overrides


def parse_month_start(row: dict) -> date | None:
    has_valid_date = (
        row["yr"] is not None
        and 1900 <= row["yr"] <= 2099
        and row["month_name"] in MONTHS
    )
    return (
        date(row["yr"], MONTHS.index(row["month_name"]) + 1, 1)
        if has_valid_date
        else None
    )


def histories(folder: str) -> dict[tuple[str, str], dict[date, dict]]:
    """Return the latest valid feed row for each series and month, oldest month first."""
    series = defaultdict(dict)
    for row in sorted(
        read_table_rows(folder, "monthly_harvest"),
        key=lambda row: (row["loaded_at"], row["row_id"]),
    ):
        if None not in (
            row["crop"],
            row["district"],
            parse_month_start(row),
        ) and is_finite_number(row["production"]):
            series[row["crop"], row["district"]][parse_month_start(row)] = row
    return {key: dict(sorted(months.items())) for key, months in series.items()}


def load_gap_filled_series(folder: str) -> dict[tuple[str, str], dict[date, float]]:
    filled = defaultdict(dict)
    for key, months in histories(folder).items():
        month, last_month = min(months), max(months)
        while month <= last_month:
            filled[key][month] = (
                months[month]["production"]
                if month in months
                else filled[key][add_months(month, -1)]
            )
            month = add_months(month, 1)
    return dict(filled)


def fit_predict_arima_510(train: list[float], horizon: int) -> list[float | None]:
    """Fit ARIMA(5,1,0) and return the in-sample one-step predictions followed by ``horizon`` forecasts."""
    diffs = np.diff(train)
    weights = (
        np.linalg.pinv([diffs[t - 5 : t] for t in range(5, len(diffs))], rcond=1e-12)
        @ diffs[5:]
    )
    history, predicted = list(train), [None] * 6
    for t in range(6, len(train) + horizon):
        predicted.append(float(history[t - 1] + np.diff(history[t - 6 : t]) @ weights))
        history += predicted[-1:] if t >= len(train) else []
    return predicted


class GlobalForecaster:
    """Reference forecaster that evaluates a folder's saved global models one series and month at a time."""

    def __init__(self, folder: str):
        self.histories = histories(folder)
        self.models = {
            model["model_name"]: model
            for model in read_table_rows(folder, "global_models")
        }
        self.champions = {
            entry["series_key"]: entry["best_model"]
            for entry in read_table_rows(folder, "champion_map")
        }
        valid_keys = [
            (row["crop"], row["district"])
            for row in read_table_rows(folder, "monthly_harvest")
            if None not in (row["crop"], row["district"], parse_month_start(row))
            if is_finite_number(row["production"]) and row["production"] >= 0
        ]
        self.crops, self.districts = (
            sorted(set(labels)) for labels in zip(*valid_keys)
        )

    def knows(self, series: tuple) -> bool:
        return (
            series in self.histories
            and series[0] in self.crops
            and series[1] in self.districts
        )

    def champion(self, series: tuple) -> str:
        model_name = self.champions.get("_".join(series))
        return (
            model_name
            if model_name in ("Linear Regression", "Random Forest")
            else "Boosted Trees"
        )

    def one_shot(
        self, series, model_name, month: date, overrides=None, before=date.max
    ) -> float:
        rows = [
            row
            for row_month, row in self.histories[series].items()
            if row_month < before
        ]
        short_history_defaults = {
            f"mean_{window}": 0.0 for window in (3, 6, 12) if len(rows) < window
        }
        features = self._inputs(
            series, rows, [row["production"] for row in rows], month
        )
        return self._predict(
            model_name, features | short_history_defaults | (overrides or {})
        )

    def recursive(
        self, series, model_name, n_steps: int, before=date.max
    ) -> list[float]:
        rows = [
            row
            for row_month, row in self.histories[series].items()
            if row_month < before
        ]
        values = [row["production"] for row in rows]
        for step in range(1, n_steps + 1):
            month = add_months(parse_month_start(rows[-1]), step)
            values.append(
                self._predict(model_name, self._inputs(series, rows, values, month))
            )
        return values[len(rows) :]

    def _inputs(self, series, rows, values, month) -> dict:
        angle = 2 * math.pi * month.month / 12
        return {
            "yr": month.year,
            "month_sin": math.sin(angle),
            "month_cos": math.cos(angle),
            **{
                f"lag_{k}": values[-k] if len(values) >= k else 0.0
                for k in (1, 2, 3, 6, 12)
            },
            **{f"mean_{w}": fmean(values[-w:]) for w in (3, 6, 12)},
            "harvested": fmean(
                [row["harvested"] for row in rows if is_finite_number(row["harvested"])]
                or [0]
            ),
            "crop_yield": fmean(
                [
                    row["crop_yield"]
                    for row in rows
                    if is_finite_number(row["crop_yield"])
                ]
                or [0]
            ),
            "crop_code": self.crops.index(series[0]),
            "district_code": self.districts.index(series[1]),
        }

    def _predict(self, model_name, features) -> float:
        model = self.models[model_name]
        scaled = [
            (features[spec["feature"]] - spec["center"]) / spec["spread"]
            for spec in model["inputs"]
        ]
        prediction = model["intercept"] + sum(
            spec["weight"] * value for spec, value in zip(model["inputs"], scaled)
        )
        for tree in model["trees"]:
            node = tree[0]
            while node["input_pos"] is not None:
                node = tree[
                    node[
                        (
                            "low_child"
                            if scaled[node["input_pos"]] < node["threshold"]
                            else "high_child"
                        )
                    ]
                ]
            prediction += node["leaf_value"]
        return max(0.0, prediction)
