"""Health reports and diagnostics for a fleet of database servers, built on Apache Spark."""

from fleetvitals.check import HealthCheck, health_check
from fleetvitals.operators.collection import backfill_history, collect_incremental
from fleetvitals.operators.report import health_report
from fleetvitals.operators.screening import (
    DuplicateComponentError,
    InputPolicy,
    MalformedEventError,
)
from fleetvitals.session import build_session
from fleetvitals.sources.catalogue import Catalogue
from fleetvitals.sources.exports import scan_server_exports
from fleetvitals.sources.tables import read_events, read_history
from fleetvitals.storage.history import HistoryTable

__all__ = [
    "Catalogue",
    "DuplicateComponentError",
    "HealthCheck",
    "HistoryTable",
    "InputPolicy",
    "MalformedEventError",
    "backfill_history",
    "build_session",
    "collect_incremental",
    "health_check",
    "health_report",
    "read_events",
    "read_history",
    "scan_server_exports",
]
