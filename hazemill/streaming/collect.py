"""Streaming ingestion that flattens measurement pages into readings."""

from functools import cached_property

from pyspark.sql import DataFrame

from hazemill.operators.measurements import collected_readings, relevant_pages
from hazemill.operators.stations import study_sensors
from hazemill.sources import pages, schemas
from hazemill.sources.scratch import cached, materialize
from hazemill.sources.versioned import Delivery, VersionedTable
from hazemill.streaming.job import MergingJob

READINGS_SCHEMA = (
    f"page_id bigint, position int, {schemas.READINGS}, fetched_at timestamp_ntz"
)
REJECTED_SCHEMA = (
    "page_id bigint, status int, fetched_at timestamp_ntz, reason string, body string"
)


class CollectStream(MergingJob):
    """Append the study's PM2.5 readings from each new page and quarantine invalid pages.

    The station list is loaded once at startup. A redelivered page keeps its fetch time, so
    deduplication only scans the page IDs for that time, however late the duplicate arrives.
    """

    name = "collect"

    @cached_property
    def readings(self) -> VersionedTable:
        """Table of readings with their source page and position in that page."""
        return self._timed_table("readings", READINGS_SCHEMA, time="fetched_at")

    @cached_property
    def rejected(self) -> VersionedTable:
        """Table of rejected pages with their rejection reason and raw body."""
        return self._timed_table("rejected-pages", REJECTED_SCHEMA, time="fetched_at")

    @cached_property
    def seen(self) -> VersionedTable:
        """Table of all ingested page IDs, used for deduplication."""
        schema = "page_id bigint, fetched_at timestamp_ntz"
        return self._timed_table("seen-pages", schema, time="fetched_at")

    @cached_property
    def _sensors(self) -> DataFrame:
        location_pages_df = pages.parse_location_pages(
            self.workspace.input("location_pages")
        )
        return materialize(
            study_sensors(location_pages_df, self.workspace.settings.study)
        )

    def source(self) -> DataFrame:
        return self._stream("measurement_pages")

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        if self.seen.has_applied(delivery):
            return
        new_pages_df = batch_df.join(
            self.seen.matching(batch_df, ["page_id"]), "page_id", "left_anti"
        )
        study = self.workspace.settings.study
        with cached(
            relevant_pages(pages.parse_measurement_pages(new_pages_df), self._sensors)
        ) as parsed_df:
            self.readings.upsert(
                collected_readings(parsed_df, self._sensors, study), delivery
            )
            self.rejected.upsert(
                pages.get_unusable_pages(parsed_df, "measurements"), delivery
            )
        self.seen.upsert(
            new_pages_df.select("page_id", "fetched_at").distinct(), delivery
        )

    def result(self) -> DataFrame:
        return self.readings.read().drop("fetched_at")
