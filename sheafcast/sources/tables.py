"""Readers that apply declared schemas to plain files or another job's output."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    substr,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sheafcast.filesystem import glob_paths
from sheafcast.functions.months import parse_month_name_or_number, month_name
from sheafcast.operators.ordering import add_row_numbers
from sheafcast.sources.formats import FORMAT_BY_EXTENSION, READ_OPTIONS, infer_format
from sheafcast.sources.schemas import OPTIONAL_COLUMNS, require_columns, get_schema
from sheafcast.sources.store import Table

QUOTED_LINE_BREAKS_SETTING = "spark.sheafcast.csv.quotedLineBreaks"
# Maps the headers in source harvest files to this library's column names.
SOURCE_COLUMN_MAPPING = {
    "year": "yr",
    "Season": "season",
    "month": "month_name",
    "Location_district": "district",
    "Crop_nam": "crop",
    "Productio": "production",
    "yield": "crop_yield",
}
_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)


def is_multiline_csv_enabled(spark: SparkSession) -> bool:
    """Return whether ``spark.sheafcast.csv.quotedLineBreaks`` allows line breaks in quoted source CSV fields."""
    return spark.conf.get(QUOTED_LINE_BREAKS_SETTING, "false").lower() == "true"


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the named table in ``folder``, in any supported format, or None if it is not found."""
    paths = (
        path
        for ext in (".parquet", ".json", ".csv")
        for path in glob_paths(spark, folder, name + ext)
    )
    return next(paths, None)


def read_table(
    spark: SparkSession, folder: str, name: str, override: DataFrame | str | None = None
) -> DataFrame:
    """Read the named table from ``folder``, or from ``override``, a DataFrame or path with a compatible schema."""
    schema = get_schema(name)
    optional = OPTIONAL_COLUMNS.get(name, ())
    if isinstance(override, DataFrame):
        return _conform_to_schema(override, schema, optional, f"The {name} table")
    return read_files(
        spark, override or _require_table_path(spark, folder, name), schema, optional
    )


def read_files(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read CSV, JSON Lines or Parquet, depending on the path extension, and conform it to ``schema``.

    Columns are resolved by name. An unknown extension or a missing column that isn't ``optional`` raises
    an error. Values are cast to the declared type, or become null if the cast fails. CSV may use the
    source header names. A CSV feed may give months as numbers, including in a ``month_num`` column, and
    may omit ``row_id`` and ``loaded_at``, in which case later records supersede earlier ones.

    A source CSV file is split across tasks unless :func:`is_multiline_csv_enabled` is true.
    :func:`~sheafcast.sources.csv_scan.scan_csv` can split multiline files as well.
    """
    file_format = infer_format(path)
    if file_format is None:
        raise ValueError(
            f"Cannot read {path}: its ending is none of {', '.join(FORMAT_BY_EXTENSION)}."
        )
    is_versioned = Table(spark, path).exists()

    def load(read_schema: StructType | None) -> DataFrame:
        if is_versioned:
            return Table(spark, path, schema=read_schema).read()
        csv_options = (
            {"multiLine": is_multiline_csv_enabled(spark)}
            if file_format == "csv"
            else {}
        )
        return spark.read.load(
            path, file_format, read_schema, **(READ_OPTIONS[file_format] | csv_options)
        )

    raw_df = load(None)
    if file_format == "csv":
        csv_df = _add_feed_metadata(raw_df) if "row_id" in schema.names else raw_df
        return _conform_to_schema(
            csv_df.withColumnsRenamed(SOURCE_COLUMN_MAPPING), schema, optional, path
        )
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if file_format == "parquet" and any(
        expected_types.get(name, dtype) != dtype for name, dtype in raw_df.dtypes
    ):
        return _conform_to_schema(raw_df, schema, optional, path)
    # Empty JSON input has no inferred columns to validate.
    if raw_df.columns:
        require_columns(
            raw_df.columns,
            [name for name in schema.names if name not in optional],
            path,
        )
    return load(schema)


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int,
    follow: bool = False,
) -> DataFrame:
    """Read the named Parquet table as a file stream.

    For another job's output, only currently committed versions are read; the next run picks up later ones.
    Such tables are rejected when ``follow`` is set, because files appear before their version is committed.
    """
    if not glob_paths(spark, folder, f"{name}.parquet"):
        raise FileNotFoundError(f"{folder} holds no Parquet table {name}.")
    # Use a glob so that the path can be either a single file or a folder.
    path = f"{folder}/{{{name}.parquet}}"
    if versions := Table(spark, f"{folder}/{name}.parquet").live_versions():
        if follow:
            raise ValueError(
                f"{name} is another job's output and can't be polled; run the stream after each write."
            )
        if any(version.kind == "upsert" for version in versions):
            raise ValueError(
                f"{name} still holds rows that were replaced; compact() it before streaming it."
            )
        path += (
            f"/{{{','.join(version.path.rpartition('/')[2] for version in versions)}}}"
        )
    return _stream_reader(spark, files_per_batch).schema(get_schema(name)).parquet(path)


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``*.html`` file under ``folder`` as one UTF-8 document, using the ``crop_pages`` schema.

    Spark skips empty files and names that start with a dot or an underscore.
    """
    return _files_to_fetches(_read_whole_files(spark, spark.read, folder, "*.html"))


def stream_page_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of :func:`read_page_folder`. Files are tracked by path and read only once."""
    return _files_to_fetches(
        _read_whole_files(
            spark, _stream_reader(spark, files_per_batch), folder, "*.html"
        )
    )


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file under ``folder`` as a single string, using the ``harvest_files`` schema."""
    return _read_whole_files(spark, spark.read, folder, "*").toDF(
        "file_path", "landed_at", "file_text"
    )


def _add_feed_metadata(df: DataFrame) -> DataFrame:
    """Normalize months, and default ``loaded_at`` to the file modification time and ``row_id`` to record order."""
    columns = df.columns
    derived_cols = (
        {}
        if "loaded_at" in columns
        else {"loaded_at": _to_utc("_metadata.file_modification_time")}
    )
    if month_columns := [
        name for name in ("month_num", "month", "month_name") if name in columns
    ]:
        raw_month = coalesce(*month_columns)
        derived_cols["month_name"] = coalesce(
            month_name(parse_month_name_or_number(raw_month)), raw_month
        )
    if "row_id" in columns:
        return df.withColumns(derived_cols).drop("month")
    # The generated IDs increase monotonically within each file split.
    order_cols = {
        "_file": col("_metadata.file_path"),
        "_range_start": col("_metadata.file_block_start"),
    }
    order_cols["_record"] = monotonically_increasing_id()
    return add_row_numbers(
        df.withColumns(derived_cols | order_cols).drop("month"),
        list(order_cols),
        "row_id",
    )


def _to_utc(timestamp_col: str) -> Column:
    return convert_timezone(None, lit("UTC"), col(timestamp_col).cast("timestamp_ntz"))


def _conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str], source: str
) -> DataFrame:
    columns = df.columns
    require_columns(
        columns, [name for name in schema.names if name not in optional], source
    )
    exprs = [df[name] if name in columns else lit(None) for name in schema.names]
    return df.select(
        [
            expr.try_cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, schema)
        ]
    )


def _require_table_path(spark: SparkSession, folder: str, name: str) -> str:
    path = find_table(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"{folder} holds no table {name}.")
    return path


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores files that are more than a week older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _files_to_fetches(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        xxhash64("file_path", "changed_at").alias("fetch_id"),
        "file_path",
        col("changed_at").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("text").alias("html"),
    )


def _read_whole_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    pattern: str,
) -> DataFrame:
    root = next(iter(glob_paths(spark, folder)), None)
    if root is None:
        raise FileNotFoundError(f"There is no folder {folder}.")
    files_df = reader.load(
        folder,
        "binaryFile",
        _FILE_SCHEMA,
        pathGlobFilter=pattern,
        recursiveFileLookup="true",
    )
    return files_df.select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        _to_utc("modificationTime").alias("changed_at"),
        make_valid_utf8(col("content").cast("string")).alias("text"),
    )
