"""Extract drill-down fragments: verbatim XML subtrees of component events."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetvitals.functions import markup
from fleetvitals.functions.text import alias_expressions
from fleetvitals.operators.components import IO_SUBSYSTEM, QUERY_PROCESSING, Component
from fleetvitals.operators.parsing import stop_pushdown
from fleetvitals.schemas import SNAPSHOT_KEY


class Fragment(NamedTuple):
    """Maps a component's child element to the report column that holds its XML."""

    component: Component
    element: str
    column: str


PENDING_IO = Fragment(IO_SUBSYSTEM, "longestPendingRequests", "long_pending_requests")
TOP_WAITS = Fragment(QUERY_PROCESSING, "topWaits", "top_waits_list")
CPU_REQUESTS = Fragment(
    QUERY_PROCESSING, "cpuIntensiveRequests", "cpu_intensive_requests_list"
)
PENDING_TASKS = Fragment(QUERY_PROCESSING, "pendingTasks", "pending_tasks_list")
BLOCKING_TASKS = Fragment(QUERY_PROCESSING, "blockingTasks", "blocked_process_report")
FRAGMENTS = (PENDING_IO, TOP_WAITS, CPU_REQUESTS, PENDING_TASKS, BLOCKING_TASKS)


def attach_xml_details(
    snapshots: DataFrame, fragments: Sequence[Fragment] = FRAGMENTS
) -> DataFrame:
    """Add one column per fragment, null if its element is missing. Scans each event once."""
    children_exprs = {
        f"{f.component.column}_children": markup.extract_component_children(
            f.component.source_column
        )
        for f in fragments
    }
    fragment_exprs = {
        f.column: markup.find_first_element(f"{f.component.column}_children", f.element)
        for f in fragments
    }
    return snapshots.selectExpr("*", *alias_expressions(children_exprs)).selectExpr(
        f"* EXCEPT ({', '.join(children_exprs)})", *alias_expressions(fragment_exprs)
    )


def fragment_table(snapshots: DataFrame, fragment: Fragment) -> DataFrame:
    """Return the fragment for each snapshot containing its element, including empty elements."""
    df = attach_xml_details(snapshots, [fragment]).select(
        *SNAPSHOT_KEY, fragment.column
    )
    return stop_pushdown(df, fragment.column).filter(f"{fragment.column} IS NOT NULL")


def drilldown_fragments(snapshots: DataFrame) -> DataFrame:
    """Unpivot the five fragments into rows, each with its child element count."""
    stack_args = ", ".join(
        f"'{fragment.element}', {fragment.column}" for fragment in FRAGMENTS
    )
    return (
        attach_xml_details(snapshots)
        .selectExpr(
            *SNAPSHOT_KEY,
            f"stack({len(FRAGMENTS)}, {stack_args}) AS (element, fragment)",
        )
        .filter("fragment IS NOT NULL")
        .selectExpr("*", f"size({markup.children('fragment')}) AS children")
    )
