"""Incremental updates of per-series ARIMA(5,1,0) weights as new feed batches arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, get, greatest, lit

from sheafcast.functions.labels import SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.models.change_sums import N_LAGS, extend_fits, with_weights
from sheafcast.operators.latest import latest_per_key
from sheafcast.operators.panel import DELIVERY_ORDER, monthly_history
from sheafcast.operators.series import MIN_MONTHS
from sheafcast.runtime import held, force_sort_merge_join, stage
from sheafcast.sources.layouts import KeyHashLayout, SinglePassKeyHashLayout
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_table


class ArimaStore:
    """State store for ``arima_fits`` (per-series weights and running sums) and ``arima_months`` (training history)."""

    def __init__(self, spark: SparkSession, folder: str):
        output = OutputFolder(spark, folder)
        self.fits = output.table(
            "arima_fits", SERIES_KEYS, layout=KeyHashLayout(SERIES_KEYS)
        )
        self.months = output.table("arima_months", layout=KeyHashLayout(SERIES_KEYS))
        self._first_months = output.table(
            "arima_months", layout=SinglePassKeyHashLayout(SERIES_KEYS)
        )

    def weights(self) -> DataFrame:
        """Return the current weights and next forecast for each series with at least two years of history."""
        weight_cols = [
            get("weights", lag).alias(f"weight_{lag + 1}") for lag in range(N_LAGS)
        ]
        eligible_fits = self.fits.read().filter(col("n_months") >= MIN_MONTHS)
        return eligible_fits.select(
            *SERIES_KEYS, "n_months", "trained_through", *weight_cols, "next_forecast"
        )

    def update(self, batch_df: DataFrame) -> "ArimaStore":
        """Apply a batch of feed rows. The resulting weights match a full refit regardless of batch order.

        Append-only series are updated from their stored sums. Stored months are read only for series with
        late-arriving or revised months. Their sums are recomputed, because subtracting the old products would
        leave rounding error. Replaying a batch writes nothing, and an interrupted update is safe to retry.
        """
        history = monthly_history(batch_df, *DELIVERY_ORDER)
        if not (self.months.exists() and self.fits.exists()):
            return self._start_with(history)
        incremental_fits, months = self._sort_out(
            stage(history.withColumn("is_stored", lit(False)), "arrived")
        )
        # Write the months last. Until then they count as new, so a retry recomputes their series.
        self.fits.upsert(with_weights(extend_fits(incremental_fits, months)))
        self.months.append(months.filter("NOT is_stored").drop("is_stored"))
        return self

    def _start_with(self, history: DataFrame) -> "ArimaStore":
        """Write the initial batch and fit from the stored copy. A retry starts over until both tables exist."""
        months = self._first_months.replace(history).read()
        # Sorting scans the fits twice, the first time to sample range partition boundaries.
        with held(with_weights(extend_fits(None, months))) as fits:
            self.fits.upsert(fits)
        return self

    def _sort_out(self, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the append-only fits and the months to aggregate: new months for those, full history for the rest."""
        with held(
            incoming.groupBy(SERIES_KEYS).agg(F.min("month_start").alias("earliest"))
        ) as earliest_months:
            fits = self.fits.read(matching=earliest_months.select(SERIES_KEYS))
            existing_fits = stage(
                fits.join(force_sort_merge_join(earliest_months), SERIES_KEYS),
                "known-fits",
            )
        is_append_only = col("earliest") > col("trained_through")
        refit_keys = existing_fits.filter(~is_append_only).select(SERIES_KEYS)
        if refit_keys.isEmpty():
            return existing_fits, incoming
        combined = incoming.unionByName(
            self.months.read(matching=refit_keys).withColumn("is_stored", lit(True))
        )
        months = latest_per_key(
            combined, SERIES_MONTH_KEYS, [*DELIVERY_ORDER, "is_stored"]
        )
        flagged = months.withColumn(
            "is_unchanged", bool_and("is_stored").over(Window.partitionBy(SERIES_KEYS))
        )
        return existing_fits.filter(is_append_only), stage(
            flagged.filter("NOT is_unchanged").select(incoming.columns), "months"
        )


def update_arima_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_load_year: int = 2023,
) -> DataFrame:
    """Fit ARIMA(5,1,0) on rows loaded through ``first_load_year``, then update it for each later load year.

    ``arima_weights_by_year`` stores a snapshot of the weights after each year. A rerun resumes from the latest
    stored year, since more rows may have been loaded for that year in the meantime.
    """
    output = OutputFolder(spark, output_dir)
    store = ArimaStore(spark, output.path)
    snapshots = output.table("arima_weights_by_year", [*SERIES_KEYS, "load_year"])
    (last_stored_year,) = (
        snapshots.read().agg(F.max("load_year")).first()
        if snapshots.exists()
        else [None]
    )
    feed = read_table(spark, data_dir, "monthly_harvest")
    load_year = greatest(F.year("loaded_at"), lit(first_load_year))
    start_year = last_stored_year or first_load_year
    later_loads = stage(feed.filter(load_year > start_year), "later-deliveries")
    for year in [
        start_year,
        *sorted(year for (year,) in later_loads.select(load_year).distinct().collect()),
    ]:
        weights = store.update(
            (feed if year == start_year else later_loads).filter(load_year == year)
        ).weights()
        snapshot = weights.select(
            *SERIES_KEYS,
            lit(year).alias("load_year"),
            *weights.columns[len(SERIES_KEYS) :],
        )
        if year == last_stored_year:
            snapshots.upsert(
                snapshot.subtract(snapshots.read().filter(col("load_year") == year))
            )
        else:
            snapshots.append(snapshot)
    return snapshots.read()
