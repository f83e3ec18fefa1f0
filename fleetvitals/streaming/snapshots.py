"""Streaming jobs that compute snapshots and wait deltas from the live feed."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from fleetvitals.operators import waits
from fleetvitals.operators.components import (
    COUNTERS,
    WAITS,
    Component,
    align_components,
    parse_valid_components,
)
from fleetvitals.operators.feeds import COMPONENT_RESULTS
from fleetvitals.operators.figures import SNAPSHOT_METRICS, select_complete_metrics
from fleetvitals.storage.tables import BatchTable, side_by_side
from fleetvitals.storage.versioned import VersionedTable
from fleetvitals.streaming.job import AppendingJob, TableJob
from fleetvitals.streaming.source import with_event_time_column, filter_on_time_events

_WAIT_DELTA_SCHEMA = {
    "sql_instance": "string",
    "event_time": "timestamp",
    "wait_type": "string",
    "rn": "int",
    "average_wait_time_delta": "bigint",
    "average_wait_time": "bigint",
    "max_wait_time_delta": "bigint",
    "max_wait_time": "bigint",
}


def finalize_snapshots(
    stream: DataFrame, lateness: timedelta, components: Sequence[Component]
) -> DataFrame:
    """Emit each minute's snapshot once the watermark has passed that minute.

    The state holds one event per component for each minute that is not yet finalized.
    """
    events = parse_valid_components(
        filter_on_time_events(stream, [COMPONENT_RESULTS], lateness), components
    )
    return align_components(with_event_time_column(events, "event_time"))


class SnapshotStream(AppendingJob):
    """Emits the counters of each complete snapshot exactly once."""

    feeds = (COMPONENT_RESULTS,)

    def transform(self, stream: DataFrame) -> DataFrame:
        snapshots = finalize_snapshots(stream, self.lateness, COUNTERS)
        return select_complete_metrics(snapshots, *SNAPSHOT_METRICS)


class WaitDeltaStream(TableJob):
    """Computes each wait type's delta from its previous sample, regardless of that sample's age.

    Minutes are finalized in event-time order, so each micro-batch continues the series from a table
    of latest samples, using the same operator as the batch report.
    """

    feeds = (COMPONENT_RESULTS,)

    def transform(self, stream: DataFrame) -> DataFrame:
        return waits.wait_details(finalize_snapshots(stream, self.lateness, [WAITS]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = VersionedTable(
            self.spark, f"{self.folder}/last_waits", waits.LAST_SAMPLE_SCHEMA
        )
        previous_samples = state_table.read(before=batch_id)
        writes = (
            partial(
                self._deltas().write,
                waits.wait_deltas(batch_df, previous_samples),
                batch_id,
            ),
            partial(
                state_table.write,
                waits.get_latest_samples(batch_df, previous_samples),
                batch_id,
            ),
        )
        side_by_side(self.spark, writes)

    def read(self) -> DataFrame:
        return self._deltas().read()

    def _deltas(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/deltas", _WAIT_DELTA_SCHEMA)
