"""Extract the memory counters of the ``resource`` component in long or pivoted form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetvitals.functions.text import let, quote, struct
from fleetvitals.operators.parsing import with_struct_fields
from fleetvitals.schemas import MEMORY_COUNTERS, SNAPSHOT_KEY

# Names of the two memory reports, as logged by the server.
PROCESS_REPORT = "Process/System Counts"
MANAGER_REPORT = "Memory Manager"
MEMORY_REPORTS = (PROCESS_REPORT, MANAGER_REPORT)

# SQL expression for each counter's value, for use inside bind_counters_sql.
MEMORY_METRICS = {
    name: f"try_element_at(counters, {position})"
    for position, name in enumerate(MEMORY_COUNTERS, start=1)
}


def memory_entries(
    snapshots: DataFrame, report_names: Sequence[str] = MEMORY_REPORTS
) -> DataFrame:
    """Return one row per entry in the named reports, including duplicate and unknown counters."""
    return snapshots.selectExpr(
        *SNAPSHOT_KEY, f"inline({_filter_reports_sql(report_names)})"
    ).selectExpr(*SNAPSHOT_KEY, "report_name", "inline(entries)")


def process_memory_entries(snapshots: DataFrame) -> DataFrame:
    """Return the operating system and server process counters."""
    return memory_entries(snapshots, [PROCESS_REPORT]).drop("report_name")


def memory_manager_entries(snapshots: DataFrame) -> DataFrame:
    """The counters of the server's own memory manager."""
    return memory_entries(snapshots, [MANAGER_REPORT]).drop("report_name")


def memory_pivot(snapshots: DataFrame) -> DataFrame:
    """Pivot ``MEMORY_COUNTERS`` into columns for each snapshot that has memory entries."""
    df = snapshots.filter(f"size({_filter_reports_sql(MEMORY_REPORTS)}) > 0")
    df = with_struct_fields(df, bind_counters_sql(struct(MEMORY_METRICS)))
    return df.selectExpr(*SNAPSHOT_KEY, *MEMORY_METRICS)


def bind_counters_sql(expression: str) -> str:
    """Return SQL that binds ``counters`` so that ``expression`` can use ``MEMORY_METRICS``.

    Each entry is keyed by the position of its label in ``MEMORY_COUNTERS``. Entries are sorted in
    descending order, so deduplication keeps each counter's maximum value. All entries of an event
    are in one row, so the pivot needs no shuffle.
    """
    labels = quote(",".join(MEMORY_COUNTERS).replace("_", " "))
    position = f"find_in_set(lower(e.description), {labels})"
    entries = f"flatten({_filter_reports_sql(MEMORY_REPORTS)}.entries)"
    keyed_entries = (
        f"transform({entries}, e -> struct({position} AS number, e.value AS value))"
    )
    is_first = "c.number > 0 AND c.number IS DISTINCT FROM get(ranked, i - 1).number"
    deduplicated = let(
        "ranked",
        f"sort_array({keyed_entries}, false)",
        f"filter(ranked, (c, i) -> {is_first})",
    )
    return let("counters", f"map_from_entries({deduplicated})", expression)


def _filter_reports_sql(report_names: Sequence[str]) -> str:
    predicate = f"r.report_name IN ({', '.join(map(quote, report_names))}) AND r.entries IS NOT NULL"
    return f"filter(resource.memory_reports, r -> {predicate})"
