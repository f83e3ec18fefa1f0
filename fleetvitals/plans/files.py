"""Jobs that query the log file catalogue."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.analytics import quality
from fleetvitals.sources import catalogue
from fleetvitals.sources.catalogue import Catalogue
from fleetvitals.sources.tables import read_table


def resolve_current_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's active log file, its directory and the glob for its rollover files."""
    tables = Catalogue.read(spark, data_dir)
    return catalogue.resolve_all_files(
        catalogue.resolve_current_file(tables.sessions, tables.targets)
    )


def resolve_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the glob matching all rollover files for each session with a known directory."""
    return resolve_current_file(spark, data_dir).filter("glob IS NOT NULL").drop("path")


def list_rollover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's rollover entries, ranked newest first."""
    return catalogue.list_rollover_files(read_table(spark, data_dir, "log_files"))


def select_nth_file(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return each session's ``n``-th newest file; defaults to the second newest."""
    return catalogue.select_nth_file(read_table(spark, data_dir, "log_files"), n)


def resolve_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's two selectors to files."""
    resolved = catalogue.resolve_request_files(
        read_table(spark, data_dir, "report_requests"), Catalogue.read(spark, data_dir)
    )
    return resolved.select(
        "request_id", "session_name", "selector_kind", "path", "status"
    )


def select_explicit_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the file named by each path selector exists on its server."""
    return resolve_request_files(spark, data_dir).filter("selector_kind = 'path'")


def log_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rollover file's time range, including unexported and unlisted files."""
    return quality.audit_log_file_coverage(
        read_table(spark, data_dir, "log_files"),
        read_table(spark, data_dir, "raw_events"),
    )
