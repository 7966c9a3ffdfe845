"""Versioned output tables with atomic writes on plain files.

Each write goes to a new numbered subfolder and becomes visible only once it is committed. Readers
therefore see a consistent snapshot, and an interrupted job leaves the last committed table in
place. Existing data is never overwritten or deleted. A table supports one writer at a time.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, isnull, lit, struct
from pyspark.sql.types import StructType

from sheafcast.filesystem import glob_paths, read_text, write_text
from sheafcast.operators.broadcasts import bloom_filter_by_keys, within_broadcast_limit
from sheafcast.operators.latest import latest_per_key
from sheafcast.runtime import (
    new_temp_path,
    held,
    force_sort_merge_join,
    run_concurrently,
)
from sheafcast.sources.formats import READ_OPTIONS, WRITE_OPTIONS, infer_format
from sheafcast.sources.layouts import KeyHashLayout, Layout
from sheafcast.sources.versions import COMPACTED, Version, VersionLog, row_version

log = logging.getLogger(__name__)

# Each live version adds read overhead, so exceeding this count triggers compaction.
MAX_LIVE_VERSIONS = 16
# Compaction rewrites the whole table only once the deltas reach this fraction of the base row count.
REWRITE_RATIO = 0.1

# Stored inside a version folder. Data readers skip names that start with an underscore.
_SCHEMA_FILE = "_schema.json"
_COMPANIONS_DIR = "_companions"


class Table:
    """A versioned table whose format is inferred from the path extension, defaulting to CSV.

    Lookups use ``layout`` to prune partitions and pages. ``growing`` lists columns whose values tend
    to increase over time, such as IDs and dates; a lookup on these columns skips files that contain
    only older values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        growing: Sequence[str] = (),
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._format = infer_format(path) or "csv"
        self._schema = schema
        self._growing = growing
        self._layout = layout
        self._versions = VersionLog(spark, self.path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.live_versions())

    def live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot: the latest full version and subsequent deltas."""
        return self._versions.live()

    def current_path(self) -> str:
        """Return the folder holding exactly the current rows, for external tools. ``_CURRENT`` also lists it."""
        base, *deltas = self._existing_versions()
        if deltas:
            raise ValueError(
                f"{self.path} has changed since it was written whole; compact() it first."
            )
        return base.path

    def superseded_paths(self) -> list[str]:
        """Return the folders that new readers no longer need, which a retention policy can delete."""
        return [version.path for version in self._versions.superseded()]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on all of its columns.

        Upserts must never change those columns for a given key. ``matching`` is evaluated several times.
        """
        live = self._existing_versions()
        first_upsert_idx = next(
            (i for i, version in enumerate(live) if version.kind == "upsert"), len(live)
        )
        deltas = live[first_upsert_idx:]
        if matching is not None:
            matched_df = self._look_up(live, matching)
            return (self._newest(matched_df, deltas) if deltas else matched_df).select(
                self._schema.names
            )
        base_df = self._scan(live[:first_upsert_idx])
        if not deltas:
            return base_df
        changed_df = self._newest(self._numbered(deltas), deltas)
        unchanged_df = base_df.join(
            self._scan(deltas), self._key_of(deltas), "left_anti"
        )
        return unchanged_df.unionByName(changed_df).select(base_df.columns)

    def companion(self, name: str) -> DataFrame | None:
        """Read the named companion table written by the last :meth:`replace`, or return None if there is none."""
        folders = [
            f"{base.path}/{_COMPANIONS_DIR}" for base in self.live_versions()[:1]
        ]
        paths = [
            path for folder in folders for path in glob_paths(self.spark, folder, name)
        ]
        return self.spark.read.parquet(*paths) if paths else None

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet."""
        if not self.exists():
            return df
        stored_keys = (
            self._look_up(self.live_versions(), df.select(self.key).distinct())
            .select(self.key)
            .distinct()
        )
        return df.join(stored_keys, self.key, "left_anti").select(df.columns)

    def newer(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        carry: Sequence[str] = (),
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` that have a new key or sort after the stored row by ``order_by``.

        ``df`` must be unique by key. The ``carry`` columns are copied from the stored row being replaced. Callers
        that have already :meth:`read` the stored rows for these keys can pass ``existing_df`` to skip the lookup.
        """
        if not carry and not self.exists():
            return df
        matched_df = (
            self.read(matching=df.select(self.key))
            if existing_df is None
            else existing_df
        )
        stored_df = matched_df.select(
            *self.key, *carry, struct(*order_by).alias("_stored")
        )
        joined = df.join(stored_df, self.key, "left")
        return joined.filter(
            isnull("_stored") | (struct(*order_by) > col("_stored"))
        ).select(*df.columns, *carry)

    def replace(
        self, df: DataFrame, companions: Mapping[str, DataFrame] | None = None
    ) -> "Table":
        """Replace the table contents with ``df``. ``companions`` are committed and superseded together with it."""
        return self._write(df, "full", companions)

    def append(self, df: DataFrame) -> "Table":
        """Append rows, whose keys must not be in the table yet. An empty append to an existing table is a no-op."""
        return self._change(df, "append")

    def append_staged(self, df: DataFrame) -> "Table":
        """Like :meth:`append`, but without caching on the executors, for input that is cheap to re-read."""
        if not self.exists():
            return self.replace(df)
        return self if df.isEmpty() else self._write(df, "append")._fold_if_due()

    def add_missing(self, df: DataFrame) -> "Table":
        """Append only the rows returned by :meth:`missing`. This operation is idempotent."""
        return self.append(self.missing(df))

    def upsert(self, df: DataFrame) -> "Table":
        """Insert or replace rows by their unique key, writing only the given rows."""
        return self._change(df, "upsert")

    def compact(self) -> "Table":
        """Rewrite the current rows as a single full version, unless the table is already compacted."""
        return self.replace(self.read()) if len(self.live_versions()) > 1 else self

    def _existing_versions(self) -> list[Version]:
        live = self.live_versions()
        if not live:
            raise FileNotFoundError(f"{self.path} holds no complete table.")
        return live

    def _scan(
        self, versions: list[Version], layout_filter: Column | None = None
    ) -> DataFrame:
        """Read the given versions. With ``layout_filter``, a year-partitioned table allows only one version."""
        paths = [version.path for version in versions]
        options = READ_OPTIONS[self._format]
        self._schema = self._schema or self._written_schema(versions[0])
        if layout_filter is None or self._schema is None:
            df = self.spark.read.load(
                paths, self._format, self._schema, recursiveFileLookup=True, **options
            )
            self._schema = self._schema or df.schema
            return df
        layout_field = self._layout.column
        df = self.spark.read.load(
            paths, self._format, StructType([*self._schema, layout_field]), **options
        )
        return df.filter(layout_filter | isnull(layout_field.name)).drop(
            layout_field.name
        )

    def _written_schema(self, version: Version) -> StructType | None:
        schema_json = read_text(self.spark, f"{version.path}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _numbered(
        self, versions: list[Version], layout_filter: Column | None = None
    ) -> DataFrame:
        if layout_filter is not None and isinstance(self._layout, KeyHashLayout):
            # A filter on many keys is slow to plan, so apply it to a single scan rather than one per version.
            return self._scan(versions, layout_filter).withColumn(
                "_version", row_version()
            )
        scans = [
            self._scan([v], layout_filter).withColumn("_version", lit(v.number))
            for v in versions
        ]
        return reduce(DataFrame.unionByName, scans)

    def _look_up(self, versions: list[Version], matching: DataFrame) -> DataFrame:
        """Return all versions of the matching rows."""
        range_cols = [name for name in self._growing if name in matching.columns]
        stats_df = matching.agg(
            within_broadcast_limit(self.spark),
            *[array(F.min(c), F.max(c)) for c in range_cols],
        )
        (can_broadcast, *ranges), layout_filter = run_concurrently(
            self.spark,
            stats_df.first,
            lambda: self._layout and self._layout.places_of(matching),
        )
        df = self._numbered(versions, layout_filter)
        for name, bounds in zip(range_cols, ranges):
            df = df.filter(col(name).between(*bounds))
        if can_broadcast:
            return df.join(broadcast(matching), matching.columns, "left_semi")
        # Use an inner join: Spark would push a semi join below the Bloom filter and shuffle every scanned row.
        return bloom_filter_by_keys(df, matching).join(
            force_sort_merge_join(matching.distinct()), matching.columns
        )

    def _newest(self, versioned_df: DataFrame, deltas: list[Version]) -> DataFrame:
        return latest_per_key(versioned_df, self._key_of(deltas), ["_version"]).drop(
            "_version"
        )

    def _key_of(self, deltas: list[Version]) -> list[str]:
        """Return the key columns. Writers tag them in the Parquet schema, so readers need not specify them."""
        if self.key:
            return self.key
        return [
            field.name
            for field in self.spark.read.parquet(deltas[0].path).schema
            if field.metadata.get("key")
        ]

    def _change(self, df: DataFrame, kind: str) -> "Table":
        if not self.exists():
            return self.replace(df)
        with held(df):
            return self._write(df, kind)._fold_if_due() if df.count() else self

    def _fold_if_due(self) -> "Table":
        base, *deltas = self.live_versions()
        if len(deltas) < MAX_LIVE_VERSIONS:
            return self
        if self._scan(deltas).count() >= REWRITE_RATIO * self._scan([base]).count():
            return self.compact()
        if all(version.kind == "append" for version in deltas):
            return self._write(self._scan(deltas), f"append-{COMPACTED}")
        return self._write(
            self._newest(self._numbered(deltas), deltas), f"upsert-{COMPACTED}"
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        companions: Mapping[str, DataFrame] | None = None,
    ) -> "Table":
        folder = self._versions.next_path(kind)
        for name, companion_df in (companions or {}).items():
            companion_df.write.parquet(f"{folder}/{_COMPANIONS_DIR}/{name}")
        if kind.startswith("upsert"):
            df = reduce(
                lambda acc, name: acc.withMetadata(name, {"key": True}), self.key, df
            )
        writer = self._layout.writer(df) if self._layout else df.write
        if self._layout:
            # Save the schema: the files contain an extra layout column, and an empty write may produce no files.
            write_text(self.spark, f"{folder}/{_SCHEMA_FILE}", df.schema.json())
        options = WRITE_OPTIONS[self._format] | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        writer.save(
            folder,
            self._format,
            "append" if companions or self._layout else "error",
            **options,
        )
        self._versions.update_pointer()
        if kind == "full":
            self._schema = df.schema
            log.info("Wrote %s", folder)
        return self


class OutputFolder:
    """The folder for a job's output tables: the given path, or a new temporary path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_temp_path(spark, "output")).rstrip("/")

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        growing: Sequence[str] = (),
        layout: Layout | None = None,
    ) -> Table:
        """Return the Parquet table with the given name."""
        return Table(
            self.spark,
            f"{self.path}/{name}.parquet",
            key,
            growing=growing,
            layout=layout,
        )

    def file(self, name: str, schema: StructType | None = None) -> Table:
        """Return an export table whose format is inferred from the extension of ``name``, defaulting to CSV."""
        return Table(self.spark, f"{self.path}/{name}", schema=schema)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table with ``df`` and read it back."""
        return self.table(name).replace(df).read()
