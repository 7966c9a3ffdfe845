"""Helpers for building test input tables."""

import calendar
from collections.abc import Iterable
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sheafcast.sources.schemas import get_schema

new_id = count(10**12).__next__


def build_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(get_schema(table_name)))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            build_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each file path to its modification time, for checking that a rerun writes nothing."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def add_months(month: date, n_months: int) -> date:
    year, month_index = divmod(month.year * 12 + month.month - 1 + n_months, 12)
    return date(year, month_index + 1, 1)


def make_feed_row(crop, district, month: date, production, **fields) -> dict:
    return {
        "row_id": new_id(),
        "yr": month.year,
        "month_name": calendar.month_name[month.month],
        "district": district,
        "crop": crop,
        "harvested": 2.0,
        "production": production,
        "crop_yield": 3.0,
        "loaded_at": datetime(2023, 6, 1),
    } | fields


def make_feed_series(
    crop, district, start_month: date, values: Iterable, **fields
) -> list[dict]:
    return [
        make_feed_row(crop, district, add_months(start_month, i), value, **fields)
        for i, value in enumerate(values)
    ]


def make_fetch_row(
    file_path: str, html: str | None, day: int = 1, http_status: int | None = 200
) -> dict:
    metadata = {
        "fetch_id": new_id(),
        "file_path": file_path,
        "fetched_at": datetime(2026, 1, day),
    }
    return metadata | {"http_status": http_status, "html": html}


def make_crop_page_html(header_html: str, *rows: Iterable) -> str:
    """Build the HTML for a crop page from its first header row and its district rows."""
    html_rows = [
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    ]
    return f"<table><tr>{header_html}</tr><tr><td>Extent</td></tr><tr><td>Yala</td></tr>{''.join(html_rows)}</table>"
