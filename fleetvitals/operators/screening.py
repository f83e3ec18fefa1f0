"""Data quality policies for malformed and duplicate input events."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetvitals.storage.tables import append_to_quarantine
from fleetvitals.storage.workspace import materialize

OnMalformed = Literal["skip", "fail"]
OnDuplicate = Literal["latest", "fail"]

# The columns of a quarantine table.
QUARANTINE_SCHEMA = {
    "sql_instance": "string",
    "session_name": "string",
    "file_name": "string",
    "object_name": "string",
    "event_ts": "timestamp",
    "event_data": "string",
    "reason": "string",
}


class MalformedEventError(ValueError):
    """Raised when an event cannot be parsed and ``on_malformed="fail"``."""


class DuplicateComponentError(ValueError):
    """Raised when a server logs a component twice in one minute and ``on_duplicate="fail"``."""


@dataclass(frozen=True)
class InputPolicy:
    """Policy for handling malformed events and duplicate components within a minute.

    If ``quarantine`` is set, skipped events are written to that table with their rejection reason.
    """

    quarantine: str | None = None
    on_malformed: OnMalformed = "skip"
    on_duplicate: OnDuplicate = "latest"

    def __post_init__(self) -> None:
        if self.on_malformed not in ("skip", "fail"):
            raise ValueError(
                f"on_malformed must be 'skip' or 'fail', not {self.on_malformed!r}"
            )
        if self.on_duplicate not in ("latest", "fail"):
            raise ValueError(
                f"on_duplicate must be 'latest' or 'fail', not {self.on_duplicate!r}"
            )

    @classmethod
    def quarantining_in(
        cls,
        base_path: str,
        on_malformed: OnMalformed = "skip",
        on_duplicate: OnDuplicate = "latest",
    ) -> "InputPolicy":
        """Create a policy that writes skipped events to ``base_path/quarantine``."""
        return cls(f"{base_path}/quarantine", on_malformed, on_duplicate)

    def handle_malformed(self, malformed: DataFrame) -> None:
        """Raise on ``malformed`` rows or quarantine them, depending on the policy."""
        if self.on_malformed == "fail":
            if event := malformed.drop("event_ts", "event_data").first():
                raise MalformedEventError(
                    f"{event.reason}: {event.object_name} event of {event.sql_instance}"
                    f" in {event.file_name}"
                )
        elif self.quarantine:
            append_to_quarantine(malformed, self.quarantine)

    def check_duplicates(self, parsed: DataFrame, by: Sequence[str]) -> DataFrame:
        """Raise if distinct events share a component and minute and ``on_duplicate="fail"``.

        Returns ``parsed``, materialized if the check ran, to avoid parsing it a second time.
        """
        if self.on_duplicate != "fail":
            return parsed
        parsed = materialize(parsed)
        group_keys = (*by, "event_time", "component")
        events = parsed.filter("reason IS NULL AND component IS NOT NULL")
        counts = (
            events.select(*group_keys, "event_ts", "event_data")
            .distinct()
            .groupBy(*group_keys)
            .count()
        )
        if duplicate := counts.filter("count > 1").first():
            raise DuplicateComponentError(
                f"{duplicate.sql_instance} logged {duplicate.component} {duplicate['count']} times"
                f" at {duplicate.event_time.astimezone().isoformat()}"
            )
        return parsed


LENIENT_POLICY = InputPolicy()


def exported_columns(names: Iterable[str]) -> list[Column]:
    """Return the named log columns, restoring the original ``event_ts`` from ``given_ts``."""
    return [
        col("given_ts" if name == "event_ts" else name).alias(name) for name in names
    ]
