"""Health check entry point: select log files, report on a time window, and optionally store it."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from fleetvitals.functions.time import TimestampLike
from fleetvitals.operators import collection
from fleetvitals.operators.components import snapshots
from fleetvitals.operators.detail_tables import DETAIL_TABLES, build_detail_tables
from fleetvitals.operators.excerpt import Excerpt
from fleetvitals.operators.feeds import ALL_FEEDS, AVAILABILITY_SESSION, HEALTH_SESSION
from fleetvitals.operators.report import health_report
from fleetvitals.operators.requests import Selector, filter_events_by_selectors
from fleetvitals.operators.scheduler import scheduler_events
from fleetvitals.operators.screening import LENIENT_POLICY, InputPolicy
from fleetvitals.sources.catalogue import Catalogue
from fleetvitals.storage.history import (
    DEFAULT_RETENTION_DAYS,
    HistoryTable,
    retention_cutoff,
)

REPORT_VIEW = "health_report"
VIEWS = (REPORT_VIEW, *(feed.name for feed in ALL_FEEDS), *DETAIL_TABLES)


@dataclass(frozen=True)
class HealthCheck:
    """Health check result: the report (or the full history, if stored) and drill-down tables.

    Feeds and details cover the same files and time window, and are evaluated lazily.
    """

    report: DataFrame
    log: Excerpt

    @cached_property
    def feeds(self) -> dict[str, DataFrame]:
        """The nine event feeds by name."""
        return {feed.name: self.log.of_feeds(feed) for feed in ALL_FEEDS}

    @cached_property
    def details(self) -> dict[str, DataFrame]:
        """The sixteen detail tables by name."""
        events = self.log.report_feeds()
        return build_detail_tables(snapshots(events), scheduler_events(events))

    def table(self, name: str) -> DataFrame:
        """Return the DataFrame for ``name``, which must be one of ``VIEWS``."""
        if name == REPORT_VIEW:
            return self.report
        return self.details[name] if name in DETAIL_TABLES else self.feeds[name]

    def create_views(self) -> None:
        """Register the report, feeds and detail tables as temporary views for SQL queries."""
        for name in VIEWS:
            self.table(name).createOrReplaceTempView(name)


def health_check(
    raw_events: DataFrame,
    catalogue: Catalogue | None = None,
    *,
    health_files: Selector = None,
    availability_files: Selector = None,
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
    include_xml: bool = True,
    history: HistoryTable | str | None = None,
    retention_days: int | None = DEFAULT_RETENTION_DAYS,
    now: TimestampLike | None = None,
    policy: InputPolicy = LENIENT_POLICY,
) -> HealthCheck:
    """Run a health check on every server, using the log files matched by the two selectors.

    A selector is ``None`` or ``"Current"`` for the active file, ``"*"`` for all rollover files, a
    number for the n-th newest, or a path. A path not found on any server raises
    ``FileNotFoundError``. Without a ``catalogue``, the file list is inferred from the event log
    and the newest file is treated as active.

    If ``history`` is given, as a table or its name in Spark's catalog, the report is written to it
    and rows older than ``retention_days`` relative to ``now`` are purged. In that case, omitting
    ``date_from`` loads incrementally, resuming after each server's last stored snapshot.
    """
    selectors = {HEALTH_SESSION: health_files, AVAILABILITY_SESSION: availability_files}
    events = filter_events_by_selectors(raw_events, catalogue, selectors)
    if isinstance(history, str):
        history = HistoryTable.named(raw_events.sparkSession, history)
    options = {"include_xml": include_xml, "policy": policy}
    if history is None:
        report = health_report(events, date_from, date_to, **options)
    elif date_from is None:
        collection.collect_incremental(
            events,
            history,
            date_to=date_to,
            retention_days=retention_days,
            now=now,
            **options,
        )
        report = history.read()
    else:
        collection.backfill_history(events, history, date_from, date_to, **options)
        history.purge(retention_cutoff(retention_days, now))
        report = history.read()
    return HealthCheck(report, Excerpt(events, date_from, date_to))
