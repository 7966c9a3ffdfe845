"""Validation and parsing of CSV files from the drop folder, each of which has its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    nullif,
    size,
    when,
    zeroifnull,
)

from sheafcast.functions.months import parse_month_name_or_number, month_start
from sheafcast.functions.numbers import (
    parse_padded_decimal,
    parse_truncated_int,
    parse_whole_int,
)
from sheafcast.runtime import repartition_small_scan
from sheafcast.sources.csv_text import csv_fields, csv_records

# Required header names for each kind of file. Monthly files may provide month_num instead of month.
REQUIRED_HEADERS = {
    "seasonal": [
        "year",
        "Season",
        "Location_district",
        "Crop_nam",
        "harvested",
        "Productio",
    ],
    "monthly": ["year", "month", "Location_district", "Crop_nam", "Productio"],
}


def file_kind() -> Column:
    """Classify a file as 'seasonal' or 'monthly' based on its folder."""
    return when(col("file_path").startswith("seasonal/"), "seasonal").otherwise(
        "monthly"
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``kind``, ``status``, ``missing`` columns, ``header`` and ``records``."""
    lines_df = repartition_small_scan(files_df, "file_path").select(
        "file_path",
        "landed_at",
        file_kind().alias("kind"),
        csv_records(col("file_text")).alias("lines"),
    )
    parsed_df = lines_df.withColumns(
        {
            "header": csv_fields(get("lines", 0)),
            "records": F.slice("lines", 2, size("lines")),
        }
    )
    aliased_header = when(
        array_contains("header", "month_num"), array_append("header", "month")
    )
    required = when(col("kind") == "seasonal", lit(REQUIRED_HEADERS["seasonal"]))
    missing = array_except(
        required.otherwise(lit(REQUIRED_HEADERS["monthly"])),
        coalesce(aliased_header, "header"),
    )
    status = (
        when(~col("file_path").endswith(".csv"), "bad_format")
        .when(isnull("header"), "empty")
        .when(size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    missing_text = when(col("status") == "missing_columns", array_join(missing, ","))
    return parsed_df.withColumn("status", status).select(
        "file_path",
        "landed_at",
        "kind",
        "status",
        missing_text.alias("missing"),
        "header",
        "records",
    )


def count_ragged_records() -> Column:
    """Count the records of an inspected file whose field count differs from the header's."""
    return size(
        F.filter("records", lambda record: size(csv_fields(record)) != size("header"))
    )


def seasonal_file_records(inspected: DataFrame) -> DataFrame:
    """Parse all records of the accepted seasonal files into typed columns, setting ``reason`` on invalid ones."""
    records_df = _parse_records(inspected).select(
        "file_path",
        "record_no",
        parse_truncated_int(_get_field("year")).alias("yr"),
        _get_label("Season").alias("season"),
        _get_label("Location_district").alias("district"),
        _get_label("Crop_nam").alias("crop"),
        _number("harvested").alias("harvested"),
        _number("Productio").alias("production"),
        "landed_at",
        "record",
        "reason",
    )
    return records_df.withColumn(
        "reason", coalesce("reason", when(isnull("yr"), "bad_year"))
    )


def monthly_file_records(inspected: DataFrame) -> DataFrame:
    """Parse all records of the accepted monthly files into typed columns, setting ``reason`` on invalid ones."""
    month_text = coalesce(_get_field("month_num"), _get_field("month"))
    dated_df = _parse_records(inspected).withColumns(
        {
            "yr": parse_whole_int(_get_field("year")),
            "month_no": parse_month_name_or_number(month_text),
        }
    )
    records_df = dated_df.select(
        "file_path",
        "record_no",
        month_start(col("yr"), col("month_no")).alias("month_start"),
        _get_label("Location_district").alias("district"),
        _get_label("Crop_nam").alias("crop"),
        zeroifnull(_number("harvested")).alias("harvested"),
        _number("Productio").alias("production"),
        zeroifnull(_number("yield")).alias("crop_yield"),
        "landed_at",
        "record",
        "reason",
    )
    return records_df.withColumn(
        "reason", coalesce("reason", when(isnull("month_start"), "bad_date"))
    )


def _parse_records(inspected: DataFrame) -> DataFrame:
    records_df = inspected.selectExpr(
        "file_path",
        "landed_at",
        "header",
        "posexplode(if(status = 'ok', records, NULL)) AS (position, record)",
    )
    parsed_df = records_df.withColumns(
        {"record_no": expr("position + 1L"), "fields": csv_fields(col("record"))}
    )
    return parsed_df.withColumn(
        "reason", when(size("fields") != size("header"), "ragged")
    )


def _get_field(name: str) -> Column:
    """Return the record's value for the first header matching ``name``, or null if the file has no such header."""
    return get("fields", array_position("header", name).cast("int") - 1)


def _get_label(name: str) -> Column:
    return nullif(_get_field(name), lit(""))


def _number(name: str) -> Column:
    return parse_padded_decimal(_get_field(name))
