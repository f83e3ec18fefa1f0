"""Readers for the input tables, each stored as ``<name>.parquet`` in the data folder."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from fleetvitals import schemas
from fleetvitals.session import rebind_to_session, get_size_setting, with_settings
from fleetvitals.storage import files

# Session config key, disabled unless set to "true"; see read_table_parallel.
SPREAD_SMALL_TABLES = "spark.fleetvitals.spreadSmallTables"

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Maximum event log split size, in Parquet bytes. The XML is over ten times larger uncompressed,
# and a task that aggregates or sorts events buffers its entire split.
LOG_SPLIT_BYTES = 16 * 1024 * 1024

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Event log splits are capped at ``LOG_SPLIT_BYTES``, so a larger log produces more tasks rather
    than larger ones. All other reads use the session's configured split size.
    """
    if (
        table_name != "raw_events"
        or get_size_setting(spark, SPLIT_SETTING) <= LOG_SPLIT_BYTES
    ):
        return _scan(spark, data_dir, table_name)
    scan_session = with_settings(spark, {SPLIT_SETTING: str(LOG_SPLIT_BYTES)})
    return rebind_to_session(spark, _scan(scan_session, data_dir, table_name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report rows written by previous collection runs."""
    return read_table(spark, data_dir, "snapshot_history")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log for a job that parses its XML."""
    return read_table_parallel(spark, data_dir, "raw_events")


def read_table_parallel(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for XML parsing, which by default runs in the scan stage without a shuffle.

    XML compresses so well that a few megabytes on disk take seconds to parse. Enable
    ``SPREAD_SMALL_TABLES`` to repartition tables that are too small to give each core a split.
    """
    if spark.conf.get(SPREAD_SMALL_TABLES, "false") != "true":
        return read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = list(
        islice(files.sizes(spark, table_path(data_dir, table_name)), num_cores)
    )
    if len(file_sizes) == num_cores or sum(file_sizes) >= num_cores * _MIN_SPLIT_BYTES:
        return read_table(spark, data_dir, table_name)
    return _scan(spark, data_dir, table_name).repartition(
        num_cores, "_metadata.row_index"
    )


def _scan(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    schema = schemas.to_ddl(schemas.TABLE_SCHEMAS[table_name])
    return spark.read.schema(schema).parquet(table_path(data_dir, table_name))
