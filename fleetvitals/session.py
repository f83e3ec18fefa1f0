"""SparkSession creation and configuration helpers."""

import math
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

# These settings do not affect results, so the jobs also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so time filters can prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single report generates more classes than the default codegen cache holds, so a streaming
    # query would recompile them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes, and avoid preallocating disk space for small stores.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Target uncompressed size of a shuffle partition; see with_sized_shuffles.
TASK_BYTES = 128 * 1024 * 1024

# Per-field overhead in a row, including padding but excluding string data.
_VALUE_BYTES = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetvitals")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def with_disk_state(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a copy of ``spark`` that uses the RocksDB state store. ``spark`` is not modified."""
    return with_settings(spark, {**DISK_STATE_SETTINGS, **(settings or {})})


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of ``spark`` with ``settings`` applied. ``spark`` is not modified."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    overrides = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited_settings.get(key) != value
    }
    for key, value in overrides.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``session``, whose settings then apply to everything except file scans."""
    view_name = f"fleetvitals_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_sized_shuffles(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session copy that targets about ``TASK_BYTES`` per shuffle partition.

    Scans ``df`` once to estimate its size. AQE partition coalescing is disabled because it uses
    compressed sizes, which are a poor estimate of the memory needed for XML.
    """
    string_columns = (col(name) for name, dtype in df.dtypes if dtype == "string")
    row_bytes = octet_length(concat_ws("", *string_columns)) + _VALUE_BYTES * len(
        df.columns
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return rebind_to_session(with_settings(spark, settings), df)


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``128m``, in bytes."""
    digits, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(digits) * 1024 ** "bkmgtp".index(unit or "b")
