"""Physical Parquet layouts for stored tables, designed so that lookups can skip most of the data.

Each layout adds one internal column to the files, which is hidden from readers of the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    width_bucket,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StructField

# Maximum rows per Parquet page. A lookup reads about one page per key and version.
PAGE_ROWS = 500
# Lookups with more keys than this fall back to a table scan, because the filter would be too large.
MAX_LOOKUP_KEYS = 1000
# Spark pushes longer IN lists down to Parquet in a form that cannot skip the pages between the values.
_MAX_IN_LIST_VALUES = 10
# Number of hash bits that fit in a long alongside the year.
_HASH_BITS = 40


@dataclass(frozen=True)
class YearLayout:
    """Partition by year, for tables whose batches span few years. Lookups must include the inputs to ``year``."""

    year: Column
    column = StructField("in_year", IntegerType())

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that partitions the rows by year."""
        col_name = self.column.name
        return (
            df.withColumn(col_name, self.year)
            .hint("rebalance", col_name)
            .write.partitionBy(col_name)
        )

    def places_of(self, lookup_df: DataFrame) -> Column:
        """Return a partition filter that keeps every stored row matching ``lookup_df``."""
        return col(self.column.name).isin(
            lookup_df.agg(collect_set(self.year)).first()[0]
        )


@dataclass(frozen=True)
class KeyHashLayout:
    """Sort by a hash of ``key`` and write small pages, for tables whose batches touch scattered keys.

    Files and pages cover disjoint hash ranges, so Parquet statistics identify the page that holds a key.
    Lookup cost therefore depends on the number of keys rather than table size, with no bucket count to tune.
    """

    key: Sequence[str]
    column = StructField("key_hash", LongType())

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that sorts the rows by key hash and limits the page size."""
        sorted_df = df.withColumn(self.column.name, self._place()).orderBy(
            self.column.name
        )
        return sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)

    def places_of(self, lookup_df: DataFrame) -> Column:
        """Return a filter on the hash column that keeps every stored row matching ``lookup_df``."""
        hashes = (
            lookup_df.select(self._place())
            .dropna()
            .distinct()
            .limit(MAX_LOOKUP_KEYS + 1)
            .collect()
        )
        if len(hashes) > MAX_LOOKUP_KEYS:
            return self._places_of_many(lookup_df)
        return (
            expr(self._binary_search(sorted(value for (value,) in hashes)))
            if hashes
            else lit(False)
        )

    def _place(self) -> Column:
        return xxhash64(*self.key)

    def _places_of_many(self, lookup_df: DataFrame) -> Column:
        return lit(True)

    def _binary_search(self, hashes: list[int]) -> str:
        """Build a SQL predicate that binary-searches the sorted hashes, needing only a few comparisons per row."""
        col_name, mid = self.column.name, len(hashes) // 2
        if len(hashes) <= _MAX_IN_LIST_VALUES:
            return f"{col_name} IN ({', '.join(f'{value}L' for value in hashes)})"
        lower = self._binary_search(hashes[:mid])
        upper = self._binary_search(hashes[mid:])
        return f"({col_name} < {hashes[mid]}L AND {lower} OR {col_name} >= {hashes[mid]}L AND {upper})"


@dataclass(frozen=True)
class SinglePassKeyHashLayout(KeyHashLayout):
    """A :class:`KeyHashLayout` for full-table writes that are too large to cache and too expensive to recompute.

    A global sort reads its input twice, first to sample the range boundaries. Hashes are uniformly distributed, so
    equal-width ranges work just as well. Each shuffle partition produces a file, so prefer :class:`KeyHashLayout`
    for small incremental writes.
    """

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that repartitions the rows into equal-width hash ranges and sorts each partition."""
        col_name = self.column.name
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hash_range = width_bucket(col_name, lit(-(2.0**63)), lit(2.0**63), n_ranges) - 1
        partitioned_df = df.withColumn(col_name, self._place()).repartitionById(
            n_ranges, hash_range.cast("int")
        )
        return partitioned_df.sortWithinPartitions(col_name).write.option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )


@dataclass(frozen=True)
class YearKeyHashLayout(KeyHashLayout):
    """Apply :class:`KeyHashLayout` within each year. Lookups must include the inputs to ``year``.

    A small batch of corrections reads only the matching pages, and a batch covering all keys reads only the
    affected years.
    """

    year: Column

    def _place(self) -> Column:
        key_bits = shiftrightunsigned(super()._place(), 64 - _HASH_BITS)
        return shiftleft(self.year.cast("long"), _HASH_BITS).bitwiseOR(key_bits)

    def _places_of_many(self, lookup_df: DataFrame) -> Column:
        years = lookup_df.agg(collect_set(self.year)).first()[0]
        ranges = (
            [(year, year) for year in years]
            if len(years) <= _MAX_IN_LIST_VALUES
            else [(min(years), max(years))]
        )
        bounds = [
            (first << _HASH_BITS, ((last + 1) << _HASH_BITS) - 1)
            for first, last in ranges
        ]
        return expr(
            " OR ".join(
                f"{self.column.name} BETWEEN {low}L AND {high}L" for low, high in bounds
            )
        )


Layout = YearLayout | KeyHashLayout
