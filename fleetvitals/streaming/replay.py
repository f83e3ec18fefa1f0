"""Replay a stored log through a streaming job to rebuild its results or test it."""

import math
import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fleetvitals.functions.time import MAX_TIMESTAMP
from fleetvitals.operators.feeds import feed_predicate
from fleetvitals.storage import files
from fleetvitals.storage.workspace import scratch_space
from fleetvitals.streaming.job import StreamJob
from fleetvitals.streaming.source import send_heartbeat

ROWS_PER_FILE = 100_000

# A Parquet file can be split across tasks only at row group boundaries.
ROW_GROUP_BYTES = 1024 * 1024


def replay_events(
    raw_events: DataFrame, job: StreamJob, deliveries: int = 2
) -> DataFrame:
    """Replay the log through a new ``job`` in export order and return its final results.

    The job processes each delivery of files in micro-batches of its usual size, stops, and restarts
    from its checkpoint for the next. The last delivery ends with a heartbeat beyond the maximum
    timestamp, which finalizes all results and permanently closes the stream.
    """
    spark = raw_events.sparkSession
    if files.exists(spark, job.checkpoint):
        raise FileExistsError(
            f"a stream has already run in {job.folder}; replay into a new folder"
        )
    with scratch_space(spark) as scratch:
        staging_dir = f"{scratch.folder}/waiting"
        inbox = f"{scratch.folder}/inbox"
        partitioned = _partition_by_export_time(
            raw_events.filter(feed_predicate(job.feeds)), deliveries
        )
        partitioned.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            staging_dir
        )
        send_heartbeat(
            spark,
            f"{staging_dir}/end",
            MAX_TIMESTAMP + job.lateness + timedelta(days=1),
        )
        paths = sorted(
            files.glob_paths(spark, f"{staging_dir}/part-*"), key=_parse_part_number
        )
        paths += files.glob_paths(spark, f"{staging_dir}/end/part-*")

        files.make_folder(spark, inbox)
        files_per_delivery = math.ceil(len(paths) / deliveries)
        for file_number, path in enumerate(paths, 1):
            # The file source processes files in order of modification time.
            files.set_modification_time(spark, path, seconds=file_number)
            files.move(spark, path, f"{inbox}/{file_number:012}.parquet")
            if file_number % files_per_delivery == 0 or file_number == len(paths):
                job.catch_up(inbox)
    return job.read()


def _partition_by_export_time(events: DataFrame, deliveries: int) -> DataFrame:
    """Range-partition events by export time, targeting at least one partition per core and delivery.

    The source partition ID breaks ties between rows with the same export time.
    """
    num_cores = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        deliveries * num_cores - 1, math.ceil(events.count() / ROWS_PER_FILE), 1
    )
    with_partition_id = events.withColumn("_task", spark_partition_id())
    return with_partition_id.repartitionByRange(
        num_partitions, "exported_at", "_task"
    ).drop("_task")


def _parse_part_number(path: str) -> int:
    return int(posixpath.basename(path).split("-")[1])
