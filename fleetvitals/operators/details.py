"""Explode snapshot arrays into rows: pending I/O, CPU-intensive requests and blocked sessions."""

from pyspark.sql import DataFrame

from fleetvitals.schemas import SNAPSHOT_KEY


def pending_io_details(snapshots: DataFrame) -> DataFrame:
    """Return one row per long-pending I/O request, coalescing the two path attribute variants."""
    requests = snapshots.selectExpr(
        *SNAPSHOT_KEY, "inline(io_subsystem.pending_requests)"
    )
    return requests.selectExpr(
        *SNAPSHOT_KEY,
        "duration",
        "coalesce(file_path, session_file_path) AS file_path",
        "offset",
        "handle",
    )


def cpu_request_details(snapshots: DataFrame) -> DataFrame:
    """Return one row per CPU-intensive request."""
    return snapshots.selectExpr(*SNAPSHOT_KEY, "inline(query_processing.cpu_requests)")


def blocking_pairs(snapshots: DataFrame) -> DataFrame:
    """One row for each blocked-process report: who waited for whom, on what and for how long."""
    return snapshots.selectExpr(
        *SNAPSHOT_KEY, "posexplode(query_processing.blocked_reports) AS (index, report)"
    ).selectExpr(*SNAPSHOT_KEY, "index + 1 AS list_position", "report.*")
