"""Parse the report's two feeds once and aggregate them for downstream steps.

A single aggregation reduces parsed events to three row types: one snapshot per server and minute,
distinct scheduler events, and distinct rejected rows. The last two record their duplicate count in
``copies``. Aggregation state therefore does not grow with group size, and each task emits only one
row for an event, even if it was sent a billion times.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, struct, when

from fleetvitals.operators.components import COMPONENTS, align_components
from fleetvitals.operators.feeds import SCHEDULER_MONITOR
from fleetvitals.operators.fragments import FRAGMENTS
from fleetvitals.operators.screening import (
    QUARANTINE_SCHEMA,
    InputPolicy,
    exported_columns,
)
from fleetvitals.schemas import INSTANCE_KEY
from fleetvitals.storage.workspace import materialize


def condense(
    parsed_events: DataFrame,
    group_cols: Sequence[str] = INSTANCE_KEY,
    include_xml: bool = True,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Aggregate parsed events into :class:`CondensedLog` rows. Supports streaming input.

    If ``include_xml`` is set, XML is retained only for components with drill-down fragments.
    ``extra_aggs`` lists additional aggregate expressions to compute for each group.
    """
    is_rejected = col("reason").isNotNull()
    is_scheduler_event = expr(SCHEDULER_MONITOR.condition) & ~is_rejected
    # Count rejected duplicates per partition, because they are exploded back into rows later.
    rejected_struct = struct(
        *exported_columns(QUARANTINE_SCHEMA), spark_partition_id().alias("task")
    )
    events = parsed_events.filter(
        is_rejected | is_scheduler_event | col("component").isNotNull()
    ).withColumns(
        {
            "reading": when(is_scheduler_event, struct("event_ts", "event_data")),
            "rejected": when(is_rejected, rejected_struct),
        }
    )
    aggregated_df = align_components(
        events,
        [*group_cols, "reading", "rejected"],
        ["count(*) AS copies", *extra_aggs],
    )
    xml_components = (
        [fragment.component for fragment in FRAGMENTS] if include_xml else []
    )
    return aggregated_df.drop(
        *(c.source_column for c in COMPONENTS if c not in xml_components)
    )


@dataclass(frozen=True)
class CondensedLog:
    """Materialized output of :func:`condense`. Each ``by`` group is processed independently."""

    rows: DataFrame
    by: Sequence[str] = INSTANCE_KEY
    include_xml: bool = True

    @classmethod
    def store(
        cls,
        parsed_events: DataFrame,
        policy: InputPolicy,
        group_cols: Sequence[str] = INSTANCE_KEY,
        include_xml: bool = True,
        extra_aggs: Sequence[str] = (),
    ) -> "CondensedLog":
        """Aggregate the parsed events, materialize the result, and apply ``policy``."""
        parsed_events = policy.check_duplicates(parsed_events, group_cols)
        log = cls(
            materialize(condense(parsed_events, group_cols, include_xml, extra_aggs)),
            group_cols,
            include_xml,
        )
        policy.handle_malformed(log.rejected())
        return log

    def snapshots(self) -> DataFrame:
        """Return all snapshots, including incomplete ones."""
        df = self.rows.filter("reading.event_ts IS NULL AND rejected.reason IS NULL")
        return df.drop("reading", "rejected", "copies")

    def scheduler_events(self) -> DataFrame:
        """Return distinct valid scheduler events with their minute and ``copies`` count."""
        df = self.rows.filter("reading.event_ts IS NOT NULL")
        return df.select(*self.by, "event_time", "reading.*", "copies")

    def rejected(self) -> DataFrame:
        """Return every rejected row as originally exported, with its ``reason``."""
        df = self.rows.filter("rejected.reason IS NOT NULL").select(
            "rejected.*", "copies"
        )
        return explode_copies(df).select(*QUARANTINE_SCHEMA)


def explode_copies(df: DataFrame, batch: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to limit array size."""
    return (
        df.selectExpr("*", f"explode(sequence(0, copies - 1, {batch})) AS _done")
        .selectExpr(
            "*", f"explode(sequence(1, least(copies - _done, {batch}))) AS _copy"
        )
        .drop("copies", "_done", "_copy")
    )
