"""Select a subset of the event log by file and time window for drill-down queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.functions.time import TimestampLike
from fleetvitals.operators.feeds import HEALTH_SESSION, REPORT_FEEDS, Feed, select_feeds
from fleetvitals.operators.requests import Selector, filter_events_by_selectors
from fleetvitals.sources.catalogue import Catalogue
from fleetvitals.sources.tables import read_events


@dataclass(frozen=True)
class Excerpt:
    """Log events and the time window used to filter them. Both bounds are optional."""

    events: DataFrame
    date_from: TimestampLike | None = None
    date_to: TimestampLike | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        date_from: TimestampLike | None = None,
        date_to: TimestampLike | None = None,
        files: Selector = None,
        session: str = HEALTH_SESSION,
    ) -> "Excerpt":
        """Read the full log in ``data_dir``, or only the ``session`` files matching ``files``."""
        events = read_events(spark, data_dir)
        if files is not None:
            events = filter_events_by_selectors(
                events, Catalogue.find(spark, data_dir), {session: files}
            )
        return cls(events, date_from, date_to)

    def of_feeds(self, *feeds: Feed) -> DataFrame:
        """Return events from ``feeds`` in the window, extended back by each feed's ``lead``."""
        return select_feeds(self.events, feeds, self.date_from, self.date_to).drop(
            "feed"
        )

    def report_feeds(self) -> DataFrame:
        """Return the window's component and scheduler events, or all events if it has no bounds."""
        return (
            self.of_feeds(*REPORT_FEEDS)
            if self.date_from or self.date_to
            else self.events
        )


def excerpt_job(
    session: str,
) -> Callable[[Callable[[Excerpt], DataFrame]], Callable[..., DataFrame]]:
    """Wrap an ``Excerpt`` transform as a job that takes the arguments of ``Excerpt.read``."""

    def decorator(
        transform: Callable[[Excerpt], DataFrame],
    ) -> Callable[..., DataFrame]:
        def job(
            spark: SparkSession,
            data_dir: str,
            date_from: TimestampLike | None = None,
            date_to: TimestampLike | None = None,
            files: Selector = None,
        ) -> DataFrame:
            return transform(
                Excerpt.read(spark, data_dir, date_from, date_to, files, session)
            )

        # Copy metadata manually, because functools.wraps would mask the job's signature.
        for attribute in ("__module__", "__name__", "__qualname__", "__doc__"):
            setattr(job, attribute, getattr(transform, attribute))
        return job

    return decorator
