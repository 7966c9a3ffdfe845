"""Bucketed table storage, so that windows and aggregations on the bucket key need no shuffle."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sheafcast.filesystem import glob_paths, read_text, write_text
from sheafcast.sources.versions import VersionLog


class BucketedTable:
    """A Parquet table with one sorted file per hash bucket, versioned like the other stored tables.

    Spark only uses bucketing for catalog tables, so each version's bucket spec is stored in a sidecar file and
    the reading session registers the version as an external table. Other readers see plain Parquet files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")
        self._versions = VersionLog(spark, self._path)

    def replace(
        self,
        df: DataFrame,
        bucket_cols: Sequence[str],
        order_cols: Sequence[str],
        n_buckets: int,
    ) -> "BucketedTable":
        """Overwrite the table with ``df``. Reads use one task per bucket, so size ``n_buckets`` to the data."""
        version_dir = self._versions.next_path("full")
        table_name = f"sheafcast_{uuid.uuid4().hex}"
        sort_cols = [*bucket_cols, *order_cols]
        spec = {
            "name": table_name,
            "columns": df.dtypes,
            "key": bucket_cols,
            "order": sort_cols,
            "n_buckets": n_buckets,
        }
        write_text(self._spark, _bucket_spec_path(version_dir), json.dumps(spec))
        # Use an absolute path, since the catalog resolves relative paths against the warehouse directory.
        (root,) = glob_paths(self._spark, self._path)
        # Repartitioning and bucketing use the same hash, so each task writes exactly one file.
        writer = (
            df.repartition(n_buckets, *bucket_cols)
            .write.bucketBy(n_buckets, *bucket_cols)
            .sortBy(*sort_cols)
        )
        writer.saveAsTable(
            table_name, "parquet", path=root + version_dir.removeprefix(self._path)
        )
        write_text(self._spark, f"{version_dir}/_SUCCESS", "")
        self._versions.update_pointer()
        return self

    def read(self) -> DataFrame:
        """Read the current version, partitioned by the bucket key."""
        live_versions = self._versions.live()
        spec_json = live_versions and read_text(
            self._spark, _bucket_spec_path(live_versions[0].path)
        )
        if not spec_json:
            raise FileNotFoundError(f"{self._path} holds no complete bucketed table.")
        spec = json.loads(spec_json)
        location = live_versions[0].path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {spec["name"]}
                ({", ".join(f"`{name}` {dtype}" for name, dtype in spec["columns"])})
            USING parquet
            CLUSTERED BY ({_quote_columns(spec["key"])}) SORTED BY ({_quote_columns(spec["order"])})
                INTO {spec["n_buckets"]} BUCKETS
            LOCATION '{location}'""")
        return self._spark.table(spec["name"])


def _bucket_spec_path(version_dir: str) -> str:
    parent, _, version = version_dir.rpartition("/")
    return f"{parent}/_{version}.json"


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
