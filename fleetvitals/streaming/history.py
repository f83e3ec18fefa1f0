"""Continuously load full report rows from the live feed into a history table."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from fleetvitals.functions.time import TimestampLike, timestamp_literal
from fleetvitals.operators import report, scheduler, waits
from fleetvitals.operators.condensed import CondensedLog, condense
from fleetvitals.operators.feeds import REPORT_FEEDS
from fleetvitals.operators.screening import QUARANTINE_SCHEMA
from fleetvitals.storage.history import (
    DEFAULT_RETENTION_DAYS,
    HistoryTable,
    retention_cutoff,
)
from fleetvitals.storage.tables import BatchTable, side_by_side
from fleetvitals.storage.versioned import VersionedTable
from fleetvitals.streaming.job import TableJob
from fleetvitals.streaming.source import (
    DEFAULT_LATENESS,
    with_event_time_column,
    is_late,
    with_export_watermark,
)


class HistoryStream(TableJob):
    """Keeps ``folder/history`` in sync with the report over all on-time rows, subject to retention.

    Each row is parsed once and buffered in state until its minute is finalized. Each micro-batch of
    finalized minutes then goes through the same operators as the batch report. Two tables carry
    state between micro-batches: the latest sample per wait type, and the scheduler events whose
    interval has not ended yet. Late and malformed rows are written to ``folder/quarantine``.
    """

    feeds = REPORT_FEEDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = DEFAULT_LATENESS,
        retention_days: int | None = DEFAULT_RETENTION_DAYS,
        now: TimestampLike | None = None,
    ) -> None:
        super().__init__(spark, folder, lateness)
        self.retention_days = retention_days
        self.now = now
        self.history = HistoryTable(spark, f"{folder}/history")
        self._quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._last_waits = VersionedTable(
            spark, f"{folder}/last_waits", waits.LAST_SAMPLE_SCHEMA
        )
        self._unassigned = VersionedTable(
            spark, f"{folder}/unassigned", scheduler.COUNTED_EVENT_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = report.select_report_events(
            with_export_watermark(stream, self.feeds, self.lateness)
        )
        reason = when(is_late(self.lateness), "late").otherwise(col("reason"))
        # Use the export time for rejected rows, since their minute is unknown or already finalized.
        event_time = when(isnull("reason"), col("event_time")).otherwise(
            col("exported_at")
        )
        parsed = report.parse_for_report(events).withColumn("reason", reason)
        return condense(
            with_event_time_column(
                parsed.withColumn("event_time", event_time), "event_time"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log = CondensedLog(batch_df)
        last_waits = self._last_waits.read(before=batch_id)
        unassigned = self._unassigned.read(before=batch_id)
        report_df = report.assemble_report(
            log, earlier_waits=last_waits, earlier_readings=unassigned
        )
        last_waits = waits.get_latest_samples(
            waits.wait_details(log.snapshots()), last_waits
        )
        unassigned = scheduler.unassigned_events(
            log.scheduler_events().unionByName(unassigned),
            scheduler.interval_ends(log.snapshots()),
        )
        writes = (
            partial(self._collect, report_df),
            partial(self._last_waits.write, last_waits, batch_id),
            partial(self._unassigned.write, unassigned, batch_id),
            partial(self._quarantine.write, log.rejected(), batch_id),
        )
        side_by_side(self.spark, writes)

    def read(self) -> DataFrame:
        return self.history.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined late and malformed rows, each with its ``reason``."""
        return self._quarantine.read()

    def _collect(self, rows: DataFrame) -> None:
        cutoff = retention_cutoff(self.retention_days, self.now)
        self.history.stage(
            rows.filter(rows.event_time >= timestamp_literal(cutoff))
            if cutoff
            else rows
        )
        self.history.publish()
        self.history.purge(cutoff)
