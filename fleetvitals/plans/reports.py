"""Jobs that build the health report for the full log, active log files or report requests.

Malformed events are written to ``output_dir/quarantine``. Set ``on_malformed`` to ``"fail"`` to
raise instead, and ``on_duplicate`` to ``"fail"`` to raise on a component logged twice in a minute.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.functions.time import TimestampLike
from fleetvitals.operators import drilldown, report, requests
from fleetvitals.operators.feeds import AVAILABILITY_SESSION, HEALTH_SESSION
from fleetvitals.operators.screening import InputPolicy, OnDuplicate, OnMalformed
from fleetvitals.sources.catalogue import Catalogue
from fleetvitals.sources.tables import read_events, read_history, read_table
from fleetvitals.storage.history import HistoryTable
from fleetvitals.storage.tables import replace_table
from fleetvitals.storage.workspace import output_folder


def health_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
    on_malformed: OnMalformed = "skip",
    on_duplicate: OnDuplicate = "latest",
) -> DataFrame:
    """Build the sorted 58-column report, with XML drill-downs, for each server and snapshot."""
    folder = output_folder(spark, output_dir, "health_report")
    policy = InputPolicy.quarantining_in(folder, on_malformed, on_duplicate)
    return report.health_report(
        read_events(spark, data_dir), date_from, date_to, policy=policy
    )


def health_report_compact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
    on_malformed: OnMalformed = "skip",
    on_duplicate: OnDuplicate = "latest",
) -> DataFrame:
    """Return the report's 52 metrics without the XML, for charts and fleet-wide scans."""
    folder = output_folder(spark, output_dir, "health_report_compact")
    policy = InputPolicy.quarantining_in(folder, on_malformed, on_duplicate)
    return report.health_report(
        read_events(spark, data_dir),
        date_from,
        date_to,
        include_xml=False,
        policy=policy,
    )


def enrich_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compact report for downstream processing, without sorting or quarantining."""
    return report.health_report(
        read_events(spark, data_dir), include_xml=False, ordered=False
    )


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history, laid out as a report by server and time."""
    return report.order_report(read_history(spark, data_dir))


def current_file_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_malformed: OnMalformed = "skip",
) -> DataFrame:
    """Build the report from each server's active log file only."""
    folder = output_folder(spark, output_dir, "current_file_report")
    catalogue = Catalogue.read(spark, data_dir)
    policy = InputPolicy.quarantining_in(folder, on_malformed)
    return requests.current_file_report(
        read_events(spark, data_dir), catalogue.sessions, catalogue.targets, policy
    )


def retrospective_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_malformed: OnMalformed = "skip",
) -> DataFrame:
    """Build a report per request. Requests for missing files go to ``rejected_requests``."""
    folder = output_folder(spark, output_dir, "retrospective_report")
    resolved = _resolve_requests(spark, data_dir, folder, HEALTH_SESSION)
    policy = InputPolicy.quarantining_in(folder, on_malformed)
    return requests.retrospective_report(read_events(spark, data_dir), resolved, policy)


def availability_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return availability events per request. Missing-file requests go to ``rejected_requests``."""
    folder = output_folder(spark, output_dir, "availability_feeds")
    resolved = _resolve_requests(spark, data_dir, folder, AVAILABILITY_SESSION)
    return requests.availability_feeds(
        read_table(spark, data_dir, "raw_events"), resolved
    )


def health_check_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_table: str | None = None,
    on_malformed: OnMalformed = "skip",
) -> DataFrame:
    """Write each request's report, nine feeds and sixteen detail tables, and return row counts.

    All 26 tables are registered as temporary views of the same name. If ``history_table`` names a
    table in the Spark catalog, any snapshots missing from it are inserted.
    """
    folder = output_folder(spark, output_dir, "health_check_drilldown")
    resolved = _resolve_requests(
        spark, data_dir, folder, HEALTH_SESSION, AVAILABILITY_SESSION
    )
    policy = InputPolicy.quarantining_in(folder, on_malformed)
    tables = drilldown.store_drilldowns(
        read_events(spark, data_dir), resolved, folder, policy
    )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if history_table:
        snapshots = drilldown.deduplicate_snapshots(tables["report"])
        HistoryTable.named(spark, history_table).insert(snapshots)
    return drilldown.describe_drilldowns(resolved, tables)


def _resolve_requests(
    spark: SparkSession, data_dir: str, folder: str, *sessions: str
) -> DataFrame:
    resolved = requests.resolve_requests(
        read_table(spark, data_dir, "report_requests"),
        Catalogue.read(spark, data_dir),
        sessions,
    )
    replace_table(requests.rejected_requests(resolved), f"{folder}/rejected_requests")
    return resolved
