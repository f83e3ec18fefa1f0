"""Build the sixteen typed detail tables underlying the report."""

from functools import partial

from pyspark.sql import DataFrame

from fleetvitals.operators import details, figures, fragments, memory, waits

_SNAPSHOT_TABLE_BUILDERS = {
    "query_processing": figures.query_processing_metrics,
    "system": figures.system_metrics,
    "resource": figures.resource_metrics,
    "io_subsystem": figures.io_subsystem_metrics,
    "process_memory": memory.process_memory_entries,
    "memory_manager": memory.memory_manager_entries,
    "pending_io": details.pending_io_details,
    "cpu_requests": details.cpu_request_details,
    "waits": waits.wait_details,
    "wait_deltas": lambda snapshots: waits.wait_deltas(waits.wait_details(snapshots)),
    "pending_io_xml": partial(fragments.fragment_table, fragment=fragments.PENDING_IO),
    "top_waits_xml": partial(fragments.fragment_table, fragment=fragments.TOP_WAITS),
    "cpu_requests_xml": partial(
        fragments.fragment_table, fragment=fragments.CPU_REQUESTS
    ),
    "pending_tasks_xml": partial(
        fragments.fragment_table, fragment=fragments.PENDING_TASKS
    ),
    "blocking_tasks_xml": partial(
        fragments.fragment_table, fragment=fragments.BLOCKING_TASKS
    ),
}

DETAIL_TABLES = (*_SNAPSHOT_TABLE_BUILDERS, "scheduler_events")


def build_detail_tables(
    snapshots: DataFrame, scheduler_events: DataFrame
) -> dict[str, DataFrame]:
    """Return tables by name. Each re-evaluates ``snapshots``; materialize it if using several."""
    tables = {
        name: builder(snapshots) for name, builder in _SNAPSHOT_TABLE_BUILDERS.items()
    }
    return tables | {"scheduler_events": scheduler_events}
