"""High-CPU alerts with separate open and close thresholds (hysteresis) to prevent flapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetvitals.functions.time import HOUR
from fleetvitals.operators.feeds import SCHEDULER_MONITOR
from fleetvitals.operators.fields import with_fields
from fleetvitals.operators.series import Series
from fleetvitals.schemas import INSTANCE_KEY
from fleetvitals.storage.tables import BatchTable
from fleetvitals.storage.versioned import VersionedTable
from fleetvitals.streaming.job import TableJob
from fleetvitals.streaming.source import with_event_time_column, filter_on_time_events

ALERT_OPEN_THRESHOLD = 80
ALERT_CLOSE_THRESHOLD = 60

ALERT_SCHEMA = {
    "sql_instance": "string",
    "opened_at": "timestamp",
    "closed_at": "timestamp",
    "readings": "bigint",
    "peak_cpu": "bigint",
}


def update_alerts(open_alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Apply newer ``readings`` to the open alerts and return existing and new alerts, open or closed.

    A server is alerting if its latest reading outside the hysteresis band was high. Each open alert
    is added to the series as a single high reading that carries its aggregates so far.
    """
    is_high = f"CASE WHEN cpu >= {ALERT_OPEN_THRESHOLD} THEN true WHEN cpu < {ALERT_CLOSE_THRESHOLD} THEN false END"
    samples = open_alerts.selectExpr(
        "* EXCEPT (closed_at)", "true AS is_high"
    ).unionByName(
        readings.selectExpr(
            "sql_instance",
            "event_ts AS opened_at",
            "1L AS readings",
            "cpu AS peak_cpu",
            f"{is_high} AS is_high",
        )
    )
    series = Series(INSTANCE_KEY, "opened_at", block_seconds=HOUR)
    samples = series.with_running(
        samples, "decided", "max", "nvl2(is_high, struct(opened_at, is_high), NULL)"
    ).withColumns(
        {
            "closed_at": expr("IF(decided.is_high, NULL, opened_at)"),
            "readings": expr("IF(decided.is_high, readings, 0)"),
        }
    )
    runs = series.collapse_runs(
        samples,
        continues="previous.closed_at IS NULL",
        merge={"closed_at": "max", "readings": "sum", "peak_cpu": "max"},
    )
    return runs.filter("readings > 0")


class CpuAlertStream(TableJob):
    """Maintains per-server CPU alerts from scheduler readings processed in event-time order."""

    feeds = (SCHEDULER_MONITOR,)

    def transform(self, stream: DataFrame) -> DataFrame:
        events = with_event_time_column(
            filter_on_time_events(stream, self.feeds, self.lateness), "event_ts"
        )
        return (
            with_fields(events, "process_utilization")
            .filter("process_utilization IS NOT NULL")
            .groupBy("sql_instance", "event_ts")
            .agg(F.max("process_utilization").alias("cpu"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self._latest()
        open_alerts = state_table.read(before=batch_id).filter("closed_at IS NULL")
        state_table.write(update_alerts(open_alerts, batch_df), batch_id)
        self._closed().write(
            state_table.read().filter("closed_at IS NOT NULL"), batch_id
        )

    def read(self) -> DataFrame:
        closed = self._closed().read()
        still_open = (
            self._latest()
            .read()
            .join(closed, ["sql_instance", "opened_at"], "left_anti")
        )
        return closed.unionByName(still_open)

    def _closed(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/closed", ALERT_SCHEMA)

    def _latest(self) -> VersionedTable:
        """Return the table of alerts that are still open or were closed by the last micro-batch."""
        return VersionedTable(self.spark, f"{self.folder}/latest", ALERT_SCHEMA)
