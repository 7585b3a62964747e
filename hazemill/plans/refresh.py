"""Update the processed table incrementally, one batch at a time, without a full rebuild."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from hazemill.columns import (
    FORECAST_HORIZON,
    HOURLY_KEY,
    PROCESSED_COLUMNS,
    WEATHER_MEASURES,
)
from hazemill.functions.timestamps import to_epoch_hour
from hazemill.operators import features, hourly, series
from hazemill.operators.cleaning import clean_readings
from hazemill.operators.weather import (
    clean_weather,
    fill_weather,
    compute_weighted_medians,
)
from hazemill.session import run_concurrently
from hazemill.sources import files, schemas
from hazemill.sources.scratch import WorkingTables
from hazemill.sources.tables import compute_content_fingerprint
from hazemill.sources.versioned import Delivery, VersionedTable, time_partition

PROCESSED_SCHEMA = (
    f"{schemas.HOURLY_KEY}, {schemas.WEATHER_MEASURES}, day_of_week int, month int, "
    "is_weekend int, is_rush_hour int, season_encoded int, lag_pm25_1h double, "
    "lag_pm25_24h double, lag_pm25_48h double, rolling_mean_24h double, rolling_mean_7d double, "
    "temp_humidity double, pm25 double, aqi int, risk_level int, risk_label string, "
    "next_day_aqi int, weather_missing boolean, added_in int"
)
TOTALS_SCHEMA = f"{schemas.HOURLY_KEY}, {schemas.TOTALS}, first_delivery string"
STATION_COUNTS_SCHEMA = "location_id bigint, period string, n_rows bigint"
HOUR_COUNTS_SCHEMA = "date date, hour int, n_rows bigint"
BY_STATION = ("period", "location_id")
BY_HOUR = ("date", "hour")
WEATHER_COLUMNS = (*WEATHER_MEASURES, "season_encoded", "temp_humidity")
NON_WEATHER_COLUMNS = tuple(
    name for name in PROCESSED_COLUMNS if name not in WEATHER_COLUMNS
)

# A change affects rows up to one window away, and recomputing those needs another window of rows.
CONTEXT_ROWS = series.LOOKBACK_ROWS + FORECAST_HORIZON
IMPUTED_SUFFIX = "-filled"


def _period() -> Column:
    return time_partition(col("date"))


class RefreshableProcessedTable:
    """An incrementally updated processed table, stored with the hourly totals it is derived from.

    Each batch is merged into the totals. Only the range of each station's series around the
    changed hours is then recomputed, and only new or changed rows are written.
    Two small row-count tables avoid scanning the other months: one per station and month to locate
    that range, and one per date and hour to weight the weather medians. Rows with imputed weather
    are partitioned separately, so a change in the medians rewrites only those partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(
            name: str, schema: str, partition: Column, key: Sequence[str]
        ) -> VersionedTable:
            return VersionedTable(
                spark, files.join(folder, name), schema, partition, key, key[0]
            )

        partition_suffix = when(col("weather_missing"), IMPUTED_SUFFIX).otherwise("")
        self._spark = spark
        self._totals = open_table("totals", TOTALS_SCHEMA, _period(), HOURLY_KEY)
        self._station_counts = open_table(
            "station-counts", STATION_COUNTS_SCHEMA, col("period"), BY_STATION
        )
        self._hour_counts = open_table(
            "hour-counts", HOUR_COUNTS_SCHEMA, _period(), BY_HOUR
        )
        self._rows = open_table(
            "processed",
            PROCESSED_SCHEMA,
            concat(_period(), partition_suffix),
            HOURLY_KEY,
        )

    @property
    def version(self) -> int:
        """The number of updates published so far."""
        return self._rows.version

    def read(self) -> DataFrame:
        """Return the processed rows, with `is_new` flagging those added after the first batch."""
        return self._rows.read().select(
            *PROCESSED_COLUMNS, (col("added_in") > 1).alias("is_new")
        )

    def hourly_means(self) -> DataFrame:
        """Return the mean `pm25` of every ingested hour, including hours that `read` excludes."""
        return hourly.with_mean(self._totals.read()).select(*HOURLY_KEY, "pm25")

    def apply(self, readings: DataFrame, weather: DataFrame) -> None:
        """Apply a batch of raw readings, given the full current weather table.

        Batches are identified by a content fingerprint, so reapplying one is idempotent, even
        after a partial failure.
        """
        clean = clean_weather(weather)
        totals = series.sort_partitions_by_station(
            hourly.aggregate_totals(clean_readings(readings), HOURLY_KEY)
        )
        with WorkingTables() as work:
            fingerprint, changes, weather_checksums = run_concurrently(
                self._spark,
                [
                    lambda: compute_content_fingerprint(readings),
                    lambda: work.store(totals),
                    lambda: _compute_period_checksums(clean),
                ],
            )
            delivery = Delivery(fingerprint)
            if (
                self._rows.has_applied(delivery)
                and self._rows.notes["weather"] == weather_checksums
            ):
                return
            self._add_to_totals(changes, delivery)

            recomputed, medians = run_concurrently(
                self._spark,
                [
                    lambda: self._affected_rows(changes, work),
                    lambda: work.store(
                        compute_weighted_medians(self._hour_counts.read(), clean)
                    ),
                ],
            )
            metadata = {
                "medians": medians.first().asDict(),
                "weather": weather_checksums,
            }
            stale_partitions = self._stale_partitions(metadata)
            add_weather = partial(fill_weather, clean=clean, medians=medians)
            rows_to_write = self._rows_to_write(
                recomputed, stale_partitions, add_weather, work
            )
            enriched_rows = features.with_weather_features(add_weather(rows_to_write))
            self._rows.replace(
                stale_partitions, enriched_rows, delivery, metadata, rebalance=False
            )

    def _rows_to_write(
        self,
        recomputed: DataFrame,
        stale_partitions: Sequence[str],
        add_weather: Callable[[DataFrame], DataFrame],
        work: WorkingTables,
    ) -> DataFrame:
        """Return new and changed rows plus the rest of `stale_partitions`, without weather columns.

        Only rows in months that already exist in the table need to be compared against it.
        """
        version = self.version + 1
        if not self._rows.partitions:
            return recomputed.withColumn("added_in", lit(version))
        staged_rows = work.store(recomputed)
        is_existing_period = _period().isin(
            [name.removesuffix(IMPUTED_SUFFIX) for name in self._rows.partitions]
        )
        new_period_rows = staged_rows.filter(~is_existing_period).withColumn(
            "added_in", lit(version)
        )
        existing_period_rows = staged_rows.filter(is_existing_period)
        changed_rows = work.store(
            _find_changed_rows(
                self._rows.near(add_weather(existing_period_rows)),
                existing_period_rows,
                version,
            )
        )
        remaining_rows = self._rows.read(stale_partitions).join(
            changed_rows, list(HOURLY_KEY), "left_anti"
        )
        return new_period_rows.union(changed_rows).union(
            remaining_rows.select(*changed_rows.columns)
        )

    def _add_to_totals(self, changes: DataFrame, delivery: Delivery) -> None:
        """Merge a batch into the totals exactly once and add its new hours to the row counts."""

        def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = existing.unionByName(incoming, allowMissingColumns=True)
            return combined.groupBy("location_id", *series.SERIES_ORDER).agg(
                *(F.sum(name).alias(name) for name in ("pm25_sum", "n_readings")),
                coalesce(F.max("first_delivery"), lit(delivery.sender)).alias(
                    "first_delivery"
                ),
            )

        def update_counts(table: VersionedTable, key: Sequence[str]) -> None:
            def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
                combined = existing.unionByName(incoming)
                return combined.groupBy(*key).agg(F.sum("n_rows").alias("n_rows"))

            table.merge(
                new_hours.groupBy(*key).agg(count("*").alias("n_rows")),
                merge_counts,
                delivery,
            )

        if self._totals.version:
            self._totals.absorb(changes, merge_totals, delivery)
        else:
            initial_totals = changes.withColumn("first_delivery", lit(delivery.sender))
            self._totals.replace((), initial_totals, delivery, rebalance=False)
        new_hours = (
            self._totals.near(changes)
            .filter(col("first_delivery") == delivery.sender)
            .withColumn("period", _period())
        )
        count_tables = [
            (self._station_counts, BY_STATION),
            (self._hour_counts, BY_HOUR),
        ]
        run_concurrently(
            self._spark, [partial(update_counts, *args) for args in count_tables]
        )

    def _affected_rows(self, changes: DataFrame, work: WorkingTables) -> DataFrame:
        """Recompute rows whose windows may include a changed hour, without weather columns."""
        if self._totals.version == 1:
            rows = series.build_series_from_hourly(
                hourly.with_mean(changes), stored=True
            )
        else:
            context_periods = work.store(
                _find_context_periods(self._station_counts.read(), changes)
            )
            context_hours = work.store(
                series.sort_partitions_by_station(self._hours_in(context_periods))
            )
            context_series = series.build_series_from_hourly(context_hours, stored=True)
            rows = context_series.filter(col("target_clock") >= col("first_change"))
        return features.with_calendar_features(
            rows.filter(features.has_history_and_target())
        ).select(*NON_WEATHER_COLUMNS)

    def _hours_in(self, context_periods: DataFrame) -> DataFrame:
        """Read the hourly means in `context_periods`, each with its station's `first_change`."""
        periods = [
            row.period for row in context_periods.select("period").distinct().collect()
        ]
        period_totals = self._totals.read(periods).withColumn("period", _period())
        means = hourly.with_mean(period_totals.join(context_periods, list(BY_STATION)))
        return means.select(*HOURLY_KEY, "pm25", "first_change")

    def _stale_partitions(self, metadata: dict) -> list[str]:
        """List the stored partitions with revised weather or outdated imputed medians."""
        if not self._rows.partitions:
            return []
        previous_metadata = self._rows.notes
        revised_periods = {
            period
            for period, _ in previous_metadata["weather"].items()
            ^ metadata["weather"].items()
        }
        medians_changed = previous_metadata["medians"] != metadata["medians"]
        return [
            name
            for name in self._rows.partitions
            if name.removesuffix(IMPUTED_SUFFIX) in revised_periods
            or (medians_changed and name.endswith(IMPUTED_SUFFIX))
        ]


def _compute_period_checksums(clean: DataFrame) -> dict[str, int]:
    return dict(
        clean.groupBy(_period()).agg(bit_xor(xxhash64(*clean.columns))).collect()
    )


def _find_context_periods(station_counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the months within `CONTEXT_ROWS` of each station's changes, with its `first_change`.

    Windows are row-based, so after a long gap in the data the context can be months earlier.
    """
    key = ["location_id", _period().alias("period")]
    epoch_hour = to_epoch_hour(col("date"), col("hour"))
    changed_periods = changes.groupBy(*key).agg(F.min(epoch_hour).alias("first_change"))
    station_window = Window.partitionBy("location_id")
    is_changed = col("first_change").isNotNull()
    end_row = col("end")
    start_row = col("end") - col("n_rows")
    is_in_context = (
        end_row > F.min(when(is_changed, start_row)).over(station_window) - CONTEXT_ROWS
    ) & (
        start_row < F.max(when(is_changed, end_row)).over(station_window) + CONTEXT_ROWS
    )
    return (
        station_counts.join(changed_periods, ["location_id", "period"], "left")
        .withColumn("end", F.sum("n_rows").over(station_window.orderBy("period")))
        .withColumns(
            {
                "needed": is_in_context,
                "first_change": F.min("first_change").over(station_window),
            }
        )
        .filter("needed")
        .select("location_id", "period", "first_change")
    )


def _find_changed_rows(
    existing: DataFrame, recomputed: DataFrame, version: int
) -> DataFrame:
    """Return the recomputed rows that are new or changed. Existing keys keep their `added_in`."""
    key = list(HOURLY_KEY)
    values = struct(*(name for name in NON_WEATHER_COLUMNS if name not in key))
    joined = recomputed.join(
        existing.select(*key, values.alias("old"), "added_in"), key, "left"
    )
    added_in = coalesce("added_in", lit(version)).alias("added_in")
    return joined.filter(~values.eqNullSafe(col("old"))).select(
        *NON_WEATHER_COLUMNS, added_in
    )
