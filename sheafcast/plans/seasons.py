"""Jobs that expand the seasonal feed into monthly rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull

from sheafcast.functions.months import month_name
from sheafcast.operators.ordering import sort_with_salt
from sheafcast.operators.seasons import (
    MAHA_MONTHS,
    YALA_MONTHS,
    SeasonCalendar,
    drop_reason,
    expand_to_months,
)
from sheafcast.runtime import repartition_small_scan, run_concurrently
from sheafcast.sources.schemas import get_schema
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_files, read_table


def expand_seasons_to_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    input_name: str = "seasonal_harvest.parquet",
    output_name: str = "monthly.csv",
    yala_months: Sequence[int] = YALA_MONTHS,
    maha_months: Sequence[int] = MAHA_MONTHS,
) -> DataFrame:
    """Split each seasonal row's area and production evenly across its months, within the same year.

    Duplicates and revisions are all kept. File formats are inferred from the extensions of ``input_name``
    and ``output_name``, and the output is sorted by year and month. Rows with an unparseable year or an
    unknown season are written to ``skipped_seasonal_rows``.
    """
    output = OutputFolder(spark, output_dir)
    calendar = SeasonCalendar({"Yala": yala_months, "Maha": maha_months})
    seasonal_df = read_files(
        spark,
        f"{data_dir}/{input_name}",
        get_schema("seasonal_harvest"),
        ("row_id", "loaded_at"),
    )
    monthly_df = expand_to_months(
        repartition_small_scan(seasonal_df), calendar
    ).withColumn("month_name", month_name(col("month_no")))
    columns = [
        "row_id",
        "yr",
        "month_name",
        "district",
        "crop",
        "harvested",
        "production",
        "crop_yield",
    ]
    skipped_df = seasonal_df.withColumn("reason", drop_reason(calendar)).filter(
        "reason IS NOT NULL"
    )
    sorted_df = sort_with_salt(monthly_df, expr("yr * 12L + month_no"), "row_id")
    run_concurrently(
        spark,
        lambda: output.file(output_name).replace(sorted_df.select(columns)),
        lambda: output.table("skipped_seasonal_rows").replace(skipped_df),
    )
    return monthly_df.select(columns)


def seasonal_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seasonal rows that the monthly expansion drops to ``seasonal_rejects``, with the reason."""
    seasonal_df = read_table(spark, data_dir, "seasonal_harvest").withColumn(
        "reason", drop_reason()
    )
    rejected_df = (
        seasonal_df.filter("reason IS NOT NULL")
        .groupBy(
            "row_id", "reason", col("yr").alias("raw_yr"), "season", "crop", "district"
        )
        .agg(count("*").alias("n_copies"))
    )
    return OutputFolder(spark, output_dir).publish("seasonal_rejects", rejected_df)


def expand_custom_seasons(
    spark: SparkSession,
    data_dir: str,
    *,
    yala_months: Sequence[int] = (5, 6, 7, 8),
    maha_months: Sequence[int] = (9, 10, 11, 12, 1, 2, 3),
) -> DataFrame:
    """Deduplicate the seasonal rows and expand them into months using a custom season calendar.

    Seasons may differ in length, and months listed after December roll over into the following year.
    """
    calendar = SeasonCalendar(
        {"Yala": yala_months, "Maha": maha_months}, roll_year=True
    )
    seasonal_df = (
        read_table(spark, data_dir, "seasonal_harvest").drop("loaded_at").distinct()
    )
    monthly_df = expand_to_months(seasonal_df, calendar).filter(
        isnotnull("month_start")
    )
    return monthly_df.select(
        "row_id", "month_start", "crop", "district", "season", "harvested", "production"
    )
