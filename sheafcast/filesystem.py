"""File utilities for any file system Spark can read, built on the Hadoop API since PySpark has no equivalent."""

import uuid
from contextlib import closing
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def glob_paths(spark: SparkSession, folder: str, pattern: str = "") -> list[str]:
    """Return the paths in ``folder`` that match a glob pattern, or the folder's own full path if none is given."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with scheme and host, so it resolves the same in other tools and on other machines."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or unreadable due to a concurrent write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError:
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def supports_concat(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's file system supports native file concatenation."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def write_single_text_file(lines_df: DataFrame, folder: str) -> str:
    """Write lines in order to one new file under ``folder`` and return its path. Requires :func:`supports_concat`.

    Each task writes its own part file. Concatenation deletes the parts, so they go in a new, dedicated directory.
    """
    spark = lines_df.sparkSession
    staging_dir = f"{folder}/{uuid.uuid4().hex}"
    lines_df.write.text(staging_dir, "none", "\n")
    fs, pattern = _get_fs_and_path(spark, f"{staging_dir}/part-*")
    part_paths = [
        status.getPath() for status in fs.globStatus(pattern) if status.getLen()
    ]
    part_paths.sort(key=lambda path: int(path.getName().split("-")[1]))
    output_path = f"{staging_dir}/joined.txt"
    write_text(spark, output_path, "")
    if part_paths:
        sc = spark.sparkContext
        sources = sc._gateway.new_array(
            getattr(sc._jvm, "org.apache.hadoop.fs.Path"), len(part_paths)
        )
        sources[:] = part_paths
        fs.concat(_get_fs_and_path(spark, output_path)[1], sources)
    return output_path


def count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files. PySpark's ``inputFiles`` would make one Py4J call per file name."""
    return len(df._jdf.inputFiles())


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files. Intended for a small number of files."""
    fs_paths = (
        _get_fs_and_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_paths)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
