"""CSV ingestion jobs. Pass ``drop_folder`` to read files from a directory instead of the ``harvest_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, size, when, year

from sheafcast.functions.months import month_name
from sheafcast.operators.dropped_files import (
    count_ragged_records,
    file_kind,
    inspect_files,
    monthly_file_records,
    seasonal_file_records,
)
from sheafcast.operators.ordering import add_row_numbers
from sheafcast.operators.seasons import expand_to_months
from sheafcast.runtime import checkpoint, run_concurrently
from sheafcast.sources.schemas import get_schema
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_drop_folder, read_table

_FILE_STATUS_COLUMNS = ["file_path", "kind", "status", "missing"]
_RECORD_PARSERS = {"seasonal": seasonal_file_records, "monthly": monthly_file_records}


def check_harvest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop_folder: str | None = None,
) -> DataFrame:
    """Validate each input file's extension and required columns, and count its total and ragged records.

    Rejected files are written to ``refused_files`` with the rejection reason.
    """
    output = OutputFolder(spark, output_dir)
    counts = {"n_records": size("records"), "n_ragged": count_ragged_records()}
    report = inspect_files(_read_harvest_files(spark, data_dir, drop_folder)).select(
        *_FILE_STATUS_COLUMNS,
        *[
            when(col("status") == "ok", n).cast("bigint").alias(name)
            for name, n in counts.items()
        ],
    )
    report = output.publish("file_checks", report)
    output.table("refused_files").replace(
        report.filter("status != 'ok'").select(_FILE_STATUS_COLUMNS)
    )
    return report


def load_seasonal_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop_folder: str | None = None,
) -> DataFrame:
    """Load seasonal files, regardless of column order, into the typed table ``seasonal_records``.

    Rejected files, ragged records and records with invalid years are quarantined. A rerun loads only new files.
    """
    return _load(
        _read_harvest_files(spark, data_dir, drop_folder),
        "seasonal",
        OutputFolder(spark, output_dir),
    ).drop("landed_at")


def load_monthly_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop_folder: str | None = None,
) -> DataFrame:
    """Load monthly files, whose optional columns may vary by file, into the typed table ``monthly_records``.

    Rejected files, ragged records and records with invalid dates are quarantined. A rerun loads only new files.
    """
    return _load(
        _read_harvest_files(spark, data_dir, drop_folder),
        "monthly",
        OutputFolder(spark, output_dir),
    ).drop("landed_at")


def build_feed_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop_folder: str | None = None,
) -> DataFrame:
    """Load seasonal and monthly files and publish them as ``monthly_harvest`` for downstream jobs.

    Seasonal records are expanded to monthly rows. Row IDs are ordered by landing time and then by
    position in the file, so later records supersede earlier ones.
    """
    output = OutputFolder(spark, output_dir)
    files = _read_harvest_files(spark, data_dir, drop_folder)
    seasonal, monthly = run_concurrently(
        spark,
        lambda: _load(files, "seasonal", output),
        lambda: _load(files, "monthly", output),
    )
    monthly = monthly.withColumns(
        {"yr": year("month_start"), "month_no": month("month_start")}
    )
    combined = monthly.unionByName(expand_to_months(seasonal).drop("season"))
    numbered = add_row_numbers(
        combined, ["landed_at", "file_path", "record_no", "month_no"], "row_id"
    )
    feed = numbered.withColumns(
        {"month_name": month_name(col("month_no")), "loaded_at": col("landed_at")}
    )
    return output.publish(
        "monthly_harvest", feed.select(get_schema("monthly_harvest").names)
    )


def _read_harvest_files(
    spark: SparkSession, data_dir: str, drop_folder: str | None
) -> DataFrame:
    return (
        read_drop_folder(spark, drop_folder)
        if drop_folder
        else read_table(spark, data_dir, "harvest_files")
    )


def _load(files: DataFrame, kind: str, output: OutputFolder) -> DataFrame:
    loaded_records, rejected_records, rejected_files, processed_files = (
        output.table(f"{kind}_{name}", ["file_path"])
        for name in ("records", "rejected_records", "refused_files", "seen_files")
    )
    inspected = checkpoint(
        inspect_files(processed_files.missing(files.filter(file_kind() == kind)))
    )
    records = _RECORD_PARSERS[kind](inspected)
    invalid_records = records.filter("reason IS NOT NULL").select(
        "file_path", "record_no", "reason", "record"
    )
    # Writes are idempotent per file and files are marked as processed last, so an interrupted load is safe to retry.
    run_concurrently(
        output.spark,
        lambda: loaded_records.add_missing(
            records.filter("reason IS NULL").drop("record", "reason")
        ),
        lambda: rejected_records.add_missing(invalid_records),
        lambda: rejected_files.add_missing(
            inspected.filter("status != 'ok'").select(_FILE_STATUS_COLUMNS)
        ),
    )
    processed_files.add_missing(inspected.select("file_path"))
    return loaded_records.read()
