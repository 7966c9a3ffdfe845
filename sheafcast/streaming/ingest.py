"""Streaming ingestion for the seasonal table, the monthly table and each series' trailing window."""

from functools import cache
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from sheafcast.functions.labels import SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.functions.months import is_plausible_year
from sheafcast.functions.numbers import finite_or_null
from sheafcast.functions.tails import TAIL_LENGTH, take_last, lag_features
from sheafcast.operators.broadcasts import filter_by_keys
from sheafcast.operators.grids import (
    FETCH_ORDER,
    RECORD_COLUMNS,
    is_html_page,
    read_grids,
    seasonal_records,
)
from sheafcast.operators.latest import latest_per_key
from sheafcast.operators.panel import DELIVERY_ORDER, monthly_history
from sheafcast.operators.seasons import drop_reason, expand_to_months, seasonal_year
from sheafcast.runtime import held, listing_in_few_tasks, task_count, run_concurrently
from sheafcast.sources.layouts import KeyHashLayout, YearLayout
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import stream_page_folder
from sheafcast.streaming.micro_batches import (
    TriggerConfig,
    merge_new_files,
    merge_stream,
)

# Each file is a single page rather than a table part file, so it takes many to amortize the per-batch overhead.
PAGE_FOLDER_PACE = TriggerConfig(files_per_batch=100_000)


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the seasonal table as pages arrive; a newer fetch replaces all rows for its file.

    ``seasonal_by_file`` nests each file's rows in one record so that they are replaced atomically.
    Pages that yield no rows are still recorded there, with the reason in ``status``.
    """
    table = OutputFolder(spark, output_dir).table(
        "seasonal_by_file", ["file_path"], layout=KeyHashLayout(["file_path"])
    )

    def merge_batch(batch_df: DataFrame) -> None:
        pages_df = batch_df.filter(is_html_page()).select("file_path", *FETCH_ORDER)
        with (
            held(
                table.newer(
                    latest_per_key(pages_df, table.key, FETCH_ORDER), FETCH_ORDER
                )
            ) as latest_df,
            held(read_grids(filter_by_keys(batch_df, latest_df))) as grids_df,
        ):
            records_col = collect_list(struct(*RECORD_COLUMNS)).alias("records")
            records_df = seasonal_records(grids_df).groupBy("fetch_id").agg(records_col)
            table.upsert(
                grids_df.select("file_path", *FETCH_ORDER, "status").join(
                    records_df, "fetch_id", "left"
                )
            )

    return merge_new_files(table, data_dir, "crop_pages", merge_batch, pace).select(
        "file_path", "fetch_id", inline("records")
    )


def stream_raw_page_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = PAGE_FOLDER_PACE,
) -> DataFrame:
    """Stream raw ``*.html`` files from ``data_dir`` and append the rows of each new file to ``seasonal``.

    The stream tracks processed paths and never re-reads them, so a file must be fully written before it gets its
    final name. ``seen_pages`` records every page with a ``status`` that is either 'ok' or the reason it yielded
    no rows. ``run_no`` identifies the run that wrote a row. It starts at 1 and increments only for runs that
    find a new page; other runs are no-ops.
    """
    output = OutputFolder(spark, output_dir)
    key = ["file_path"]
    seasonal, seen = (
        output.table(name, key, layout=KeyHashLayout(key))
        for name in ("seasonal", "seen_pages")
    )
    # Only a run's first batch can be a replay of one interrupted between its two writes.
    # Later batches deduplicate against the much smaller seen_pages table.
    dedup_tables = chain([seasonal], repeat(seen))

    @cache
    def get_run_no() -> int:
        return (
            (seen.read().agg(F.max("run_no")).first()[0] or 1) + 1
            if seen.exists()
            else 1
        )

    def merge_batch(batch_df: DataFrame) -> None:
        # Both tables deduplicate by path, so a batch replayed after a failure adds only the missing rows.
        batch_df = batch_df.coalesce(task_count(spark, pace.files_per_batch))
        with held(
            read_grids(batch_df).withColumn("run_no", lit(get_run_no()))
        ) as grids_df:
            new_grids_df = next(dedup_tables).missing(grids_df)
            seasonal.append(
                seasonal_records(new_grids_df).select(*key, "run_no", *RECORD_COLUMNS)
            )
            seen.add_missing(grids_df.select(*key, "run_no", "status"))

    with listing_in_few_tasks(spark):
        merge_stream(
            seen,
            stream_page_folder(spark, data_dir, pace.files_per_batch),
            merge_batch,
            pace,
        )
    return seasonal.read()


def stream_seasons_to_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Expand incoming seasonal rows to months and upsert them into ``seasonal_months``, keeping the latest delivery.

    Rejected rows are written to ``unusable_seasonal_rows`` with a reason.
    """
    output = OutputFolder(spark, output_dir)
    months = output.table(
        "seasonal_months", SERIES_MONTH_KEYS, layout=YearLayout(year("month_start"))
    )
    rejects = output.table("unusable_seasonal_rows", ["row_id"], growing=["row_id"])
    columns = [*SERIES_MONTH_KEYS, "row_id", "harvested", "production", "crop_yield"]

    def merge_batch(batch_df: DataFrame) -> None:
        flagged_df = batch_df.withColumn("reason", _seasonal_reject_reason())
        valid_df = (
            flagged_df.filter("reason IS NULL")
            .withColumn("yr", seasonal_year())
            .drop("reason")
        )
        latest_df = latest_per_key(
            valid_df, [*SERIES_KEYS, "yr", "season"], DELIVERY_ORDER
        )
        rejected_df = flagged_df.filter("reason IS NOT NULL").distinct()
        with held(
            expand_to_months(latest_df).select(*columns, "loaded_at")
        ) as monthly_df:
            updates_df = months.newer(monthly_df, DELIVERY_ORDER)
            run_concurrently(
                spark,
                lambda: months.upsert(updates_df),
                lambda: rejects.add_missing(rejected_df),
            )

    return merge_new_files(
        months, data_dir, "seasonal_harvest", merge_batch, pace
    ).select(columns)


def stream_tail_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each series' latest lags and rolling means in ``series_tails``, handling late and revised months.

    Months are never deleted, so the state only needs the last twelve per series.
    """
    tails = OutputFolder(spark, output_dir).table(
        "series_tails", SERIES_KEYS, layout=KeyHashLayout(SERIES_KEYS)
    )

    def merge_batch(batch_df: DataFrame) -> None:
        monthly_df = monthly_history(batch_df, *DELIVERY_ORDER)
        if tails.exists():
            state_df = tails.read(
                matching=batch_df.select(SERIES_KEYS).distinct()
            ).select(*SERIES_KEYS, inline("tail"))
            monthly_df = latest_per_key(
                monthly_df.unionByName(state_df), SERIES_MONTH_KEYS, DELIVERY_ORDER
            )
        sorted_months = sort_array(
            collect_list(struct("month_start", "production", *DELIVERY_ORDER))
        )
        tail = take_last(sorted_months, TAIL_LENGTH).alias("tail")
        series_df = monthly_df.groupBy(SERIES_KEYS).agg(
            F.max("month_start").alias("last_month"), tail
        )
        tails.upsert(series_df.withColumns(lag_features("tail.production")))

    return merge_new_files(tails, data_dir, "monthly_harvest", merge_batch, pace).drop(
        "tail"
    )


def _seasonal_reject_reason() -> Column:
    """Return the reason a seasonal row is excluded from the monthly table, or null if it is valid."""
    production = finite_or_null("production")
    return coalesce(
        when(isnull("crop") | isnull("district"), "no_key").when(
            ~is_plausible_year(seasonal_year()), "bad_year"
        ),
        drop_reason(),
        when(production.isNull(), "no_production").when(production < 0, "negative"),
    )
