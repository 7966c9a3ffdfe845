"""Tests for validating and loading CSV files from the drop folder. The malformed files are synthetic."""

import random
from datetime import date

from sheafcast.plans import files
from sheafcast.sources.store import OutputFolder
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.tables import get_file_mtimes, read_table_rows

REQUIRED_COLUMNS = {
    "seasonal": "year Season Location_district Crop_nam harvested Productio".split(),
    "monthly": "year month Location_district Crop_nam Productio".split(),
}


def validate_file(file: dict) -> dict:
    kind = "seasonal" if file["file_path"].startswith("seasonal/") else "monthly"
    result = {"file_path": file["file_path"], "kind": kind}
    result |= dict.fromkeys(("status", "missing", "n_records", "n_ragged"))
    header, *records = brute_force.parse_csv(file["file_text"]) or [None]
    if not file["file_path"].endswith(".csv"):
        return result | {"status": "bad_format"}
    if header is None:
        return result | {"status": "empty"}
    missing_columns = [
        name
        for name in REQUIRED_COLUMNS[kind]
        if name not in header and not (name == "month" and "month_num" in header)
    ]
    if missing_columns:
        return result | {
            "status": "missing_columns",
            "missing": ",".join(missing_columns),
        }
    n_ragged = sum(len(record) != len(header) for record in records)
    return result | {"status": "ok", "n_records": len(records), "n_ragged": n_ragged}


def iter_complete_records(folder: str, kind: str):
    for file in read_table_rows(folder, "harvest_files"):
        validation = validate_file(file)
        if (validation["kind"], validation["status"]) == (kind, "ok"):
            header, *records = brute_force.parse_csv(file["file_text"])
            for record_no, record in enumerate(records, 1):
                if len(record) == len(header):
                    first_value_by_column = dict(zip(header[::-1], record[::-1]))
                    yield {
                        "file_path": file["file_path"],
                        "record_no": record_no,
                    }, first_value_by_column


def number(fields: dict, column: str) -> float | None:
    return brute_force.number(fields.get(column, "").strip(" "))


def labels(fields: dict) -> dict:
    return {
        "district": fields["Location_district"] or None,
        "crop": fields["Crop_nam"] or None,
    }


def test_validates_files_and_quarantines_invalid_ones(spark, tables, tmp_path):
    expected = [
        validate_file(file) for file in read_table_rows(tables, "harvest_files")
    ]
    assert_rows_equal(files.check_harvest_files(spark, tables, str(tmp_path)), expected)
    quarantined_df = OutputFolder(spark, str(tmp_path)).table("refused_files").read()
    assert dict(quarantined_df.select("file_path", "status").collect()) == {
        row["file_path"]: row["status"] for row in expected if row["status"] != "ok"
    }


def test_seasonal_load(spark, tables):
    expected = [
        record_key
        | {"yr": int(year), "season": fields["Season"] or None}
        | labels(fields)
        | {
            "harvested": number(fields, "harvested"),
            "production": number(fields, "Productio"),
        }
        for record_key, fields in iter_complete_records(tables, "seasonal")
        if (year := number(fields, "year")) is not None
        and -(2**31) <= int(year) < 2**31
    ]
    assert_rows_equal(files.load_seasonal_files(spark, tables), expected)


def test_monthly_load(spark, tables):
    expected = []
    for record_key, fields in iter_complete_records(tables, "monthly"):
        month_column = "month_num" if "month_num" in fields else "month"
        is_month_name = fields[month_column] in brute_force.MONTHS
        month = (
            brute_force.MONTHS.index(fields[month_column]) + 1
            if is_month_name
            else number(fields, month_column)
        )
        if month in range(1, 13) and (year := number(fields, "year")) in range(
            1900, 2100
        ):
            measures = {
                "harvested": number(fields, "harvested") or 0.0,
                "production": number(fields, "Productio"),
                "crop_yield": number(fields, "yield") or 0.0,
            }
            expected.append(
                record_key
                | {"month_start": date(int(year), int(month), 1)}
                | labels(fields)
                | measures
            )
    assert_rows_equal(files.load_monthly_files(spark, tables), expected)


def test_reruns_load_only_new_files_and_quarantine_invalid_input(spark, tmp_path):
    drop_dir = tmp_path / "drops" / "seasonal"
    output = OutputFolder(spark, str(tmp_path / "out"))
    drop_dir.mkdir(parents=True)
    header = ",".join(REQUIRED_COLUMNS["seasonal"])
    (drop_dir / "a.csv").write_text(
        f"{header}\n2001,Yala,A,B,1,2\nsoon,Yala,A,B,1,2\n2001,Yala\n"
    )
    (drop_dir / "b.xlsx").write_text(header)

    def load() -> list:
        loaded_df = files.load_seasonal_files(
            spark, "", output.path, drop_folder=str(drop_dir.parent)
        )
        return sorted(map(tuple, loaded_df.select("file_path", "yr").collect()))

    assert load() == [("seasonal/a.csv", 2001)]
    mtimes_before = get_file_mtimes(output.path)
    assert load() == [("seasonal/a.csv", 2001)]
    assert get_file_mtimes(output.path) == mtimes_before

    (drop_dir / "c.csv").write_text(f"{header}\n2002,Maha,A,B,1,2\n")
    assert load() == [("seasonal/a.csv", 2001), ("seasonal/c.csv", 2002)]
    rejected_df = (
        output.table("seasonal_rejected_records").read().select("record_no", "reason")
    )
    assert sorted(map(tuple, rejected_df.collect())) == [(2, "bad_year"), (3, "ragged")]
    assert [
        row.status for row in output.table("seasonal_refused_files").read().collect()
    ] == ["bad_format"]
