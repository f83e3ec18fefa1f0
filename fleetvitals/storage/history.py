"""The history table: report rows partitioned by date, with one row per server and minute."""

from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from fleetvitals import schemas
from fleetvitals.functions.text import alias_expressions, quote
from fleetvitals.functions.time import TimestampLike, as_utc, timestamp_literal
from fleetvitals.storage import files
from fleetvitals.storage.tables import (
    DatedTable,
    claim_table,
    empty_dataframe,
    replace_part,
    side_by_side,
)
from fleetvitals.storage.workspace import materialize

# Collection start time for a server with no stored snapshots.
FIRST_COLLECTION = datetime(2000, 1, 1, tzinfo=UTC)
DEFAULT_RETENTION_DAYS = 30

_PENDING_PATH = "_pending/rows"


def retention_cutoff(
    days: int | None, now: TimestampLike | None = None
) -> datetime | None:
    """Return the time before which rows expire, or None (retain all) unless ``days`` > 0."""
    if days is None or days <= 0:
        return None
    return as_utc(now or datetime.now(UTC)) - timedelta(days=days)


def resume_points(history: DataFrame) -> DataFrame:
    """Return ``date_from`` for each server in ``history``: one second after its latest snapshot."""
    return history.groupBy("sql_instance").agg(
        expr("max(event_time) + INTERVAL 1 SECOND AS date_from")
    )


class HistoryTable:
    """A Parquet table at ``path`` with the 58 report columns, created on first use.

    Writes that span multiple partitions are not atomic. To prevent data loss, rows are first
    staged in the table's ``_pending`` folder, which readers ignore, and every write begins by
    publishing any rows left there by a previous one. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._table = DatedTable(
            spark, path, schemas.REPORT_SCHEMA, schemas.SNAPSHOT_KEY, "event_time"
        )
        self._pending = f"{path}/{_PENDING_PATH}"
        self._names: set[str] = set()

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "HistoryTable":
        """Return the Spark catalog table ``name``, creating it in its database if needed."""
        if spark.catalog.tableExists(name):
            table_metadata = spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}
            )
            path = table_metadata.filter("col_name = 'Location'").first().data_type
        else:
            database_name, _, table_name = name.rpartition(".")
            database = spark.catalog.getDatabase(
                database_name or spark.catalog.currentDatabase()
            )
            path = f"{database.locationUri}/{table_name.lower()}"
        history = cls(spark, path)
        history.register(name)
        return history

    def read(self) -> DataFrame:
        """Read the stored report rows."""
        return self._table.read().drop("event_date")

    def register(self, name: str) -> None:
        """Register the table in the Spark catalog as ``name`` and keep it in sync after writes."""
        claim_table(self.spark, self.path)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schemas.to_ddl(schemas.REPORT_SCHEMA)})
                USING parquet PARTITIONED BY (event_date date) LOCATION {quote(self.path)}""",
            {"name": name},
        )
        self._names.add(name)
        self._show_changes()

    def initialize(self, rows: DataFrame) -> "HistoryTable":
        """Seed the table with ``rows``, unless it has already been written to."""
        self._table.initialize(rows)
        self._show_changes()
        return self

    def insert(self, report: DataFrame) -> DataFrame:
        """Insert the report rows with new keys and return them as read back from the table.

        Idempotent: retrying the same report after a partial write inserts the remaining rows.
        """
        self.publish()
        new_rows = materialize(
            self._table.missing(materialize(_conform_to_schema(report)))
        )
        self._table.append(new_rows)
        self._show_changes()
        return self._table.matching(new_rows)

    def append(self, report: DataFrame) -> None:
        """Append report rows, all or nothing. The caller must ensure their keys are new."""
        self._table.append(self.stage(report))
        self._mark_published()

    def stage(self, report: DataFrame) -> DataFrame:
        """Stage report rows for :meth:`publish`. Once staged, they survive a crash."""
        self.publish()
        replace_part(_conform_to_schema(report), self.path, _PENDING_PATH)
        return self._staged()

    def publish(self) -> None:
        """Append the staged rows whose keys are not in the table. No-op if nothing is pending."""
        claim_table(self.spark, self.path)
        is_staged = files.exists(self.spark, f"{self._pending}/_SUCCESS")
        if is_staged and not files.exists(self.spark, f"{self._pending}/_PUBLISHED"):
            self._table.append(self._table.missing(self._staged()))
            self._mark_published()

    def purge(self, cutoff: datetime | None) -> None:
        """Delete rows strictly older than ``cutoff`` for all servers.

        Each date partition with expired rows is overwritten with its retained rows. Later
        partitions are neither read nor written.
        """
        if cutoff is None:
            return
        self.publish()
        candidates = self._table.read_days(
            [day for day in self._days() if day <= cutoff.date()]
        )
        is_expired = col("event_time") < timestamp_literal(cutoff)
        affected_days = (
            candidates.filter(is_expired).agg(collect_set("event_date")).first()[0]
        )
        if not affected_days:
            return
        retained_by_day = dict.fromkeys(
            affected_days, empty_dataframe(self.spark, schemas.REPORT_SCHEMA)
        )
        if cutoff.date() in retained_by_day:
            retained_by_day[cutoff.date()] = self.stage(candidates.filter(~is_expired))
        self._rewrite(retained_by_day)

    def _days(self) -> list[date]:
        partition_names = files.list_names(
            self.spark, self.path, "event_date=????-??-??"
        )
        return [
            date.fromisoformat(name.removeprefix("event_date="))
            for name in partition_names
        ]

    def _rewrite(self, days: Mapping[date, DataFrame]) -> None:
        """Overwrite entire date partitions. Any retained rows must already be staged."""
        writes = (
            partial(replace_part, rows, self.path, f"event_date={day}")
            for day, rows in days.items()
        )
        side_by_side(self.spark, writes)
        self._mark_published()

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.REPORT_SCHEMA)).parquet(
            self._pending
        )

    def _mark_published(self) -> None:
        """Clear the staged rows so no copy outlives retention, then write the published marker."""
        replace_part(
            empty_dataframe(self.spark, schemas.REPORT_SCHEMA), self.path, _PENDING_PATH
        )
        files.touch(self.spark, f"{self._pending}/_PUBLISHED")
        self._show_changes()

    def _show_changes(self) -> None:
        for name in self._names:
            self.spark.catalog.recoverPartitions(name)


def _conform_to_schema(report: DataFrame) -> DataFrame:
    """Select all 58 report columns, filling missing XML columns with nulls.

    A null in a required column fails the write.
    """
    column_exprs = {name: name for name in schemas.REPORT_SCHEMA}
    for name in set(schemas.XML_COLUMNS) - set(report.columns):
        column_exprs[name] = "string(NULL)"
    for name in schemas.REQUIRED_COLUMNS:
        column_exprs[name] = (
            f"coalesce({name}, raise_error('a history row needs {name}'))"
        )
    return report.selectExpr(*alias_expressions(column_exprs))
