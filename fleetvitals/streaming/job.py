"""Base classes for streaming jobs, covering output and checkpoint locations and trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fleetvitals.operators.feeds import Feed
from fleetvitals.session import with_disk_state
from fleetvitals.storage.tables import replace_part
from fleetvitals.streaming.source import DEFAULT_LATENESS, read_event_stream

# Session config key for the number of state partitions in a new stream. Defaults to one per core.
STATE_PARTITIONS = "spark.fleetvitals.statePartitions"

# Keep parsing tasks short. At one task per core, a single extra task would double the batch time.
_TASKS_PER_CORE = 8

_POLL_SECONDS = 2


class OutOfOrderError(ValueError):
    """Raised when files arrive out of export order, after the results for their rows are final."""


class StreamJob(ABC):
    """A job over the live feed that resumes from its checkpoint when given the same ``folder``.

    State is stored in RocksDB, using a separate session so the caller's config is unchanged.
    """

    feeds: Sequence[Feed]

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = DEFAULT_LATENESS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.lateness = lateness
        self.checkpoint = f"{folder}/_checkpoint"

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the stream of log rows into output rows that are final when emitted."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results written so far."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a ready-to-start writer for log rows from any streaming source."""
        writer = self.transform(stream).writeStream
        return self._with_sink(writer.option("checkpointLocation", self.checkpoint))

    def follow(
        self, input_dir: str, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Process new files in ``input_dir`` until interrupted. Raises like :meth:`catch_up`."""
        return _await_query(
            self._writer_on(input_dir).trigger(processingTime=trigger_interval).start()
        )

    def catch_up(self, input_dir: str) -> StreamingQuery:
        """Process the files currently in ``input_dir``, then stop and return the finished query.

        Raises ``OutOfOrderError`` if rows exported on time were dropped by the watermark.
        """
        return _await_query(
            self._writer_on(input_dir).trigger(availableNow=True).start()
        )

    def _writer_on(self, input_dir: str) -> DataStreamWriter:
        # A stream opens one state store per shuffle partition and cannot coalesce small partitions.
        num_cores = self.spark.sparkContext.defaultParallelism
        conf = {
            "spark.sql.shuffle.partitions": self.spark.conf.get(
                STATE_PARTITIONS, str(num_cores)
            ),
            "spark.sql.files.minPartitionNum": str(_TASKS_PER_CORE * num_cores),
        }
        return self.writer(
            read_event_stream(with_disk_state(self.spark, conf), input_dir)
        )

    @abstractmethod
    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on ``writer``."""


class AppendingJob(StreamJob):
    """A job that appends its streaming output to ``folder/results`` exactly once."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/results")

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/results")


class TableJob(StreamJob):
    """A job that merges each micro-batch into tables using batch operators."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a non-empty micro-batch. Must be idempotent, since failed batches are retried."""

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch; otherwise every action would rerun the stateful operators.
        replace_part(batch_df, f"{self.folder}/_working", "batch")
        staged_df = self.spark.read.schema(batch_df.schema.toDDL()).parquet(
            f"{self.folder}/_working/batch"
        )
        if not staged_df.isEmpty():
            self.store(staged_df, batch_id)


def _await_query(query: StreamingQuery) -> StreamingQuery:
    """Wait for ``query`` to terminate. Stop it and raise if the watermark drops any rows."""
    last_checked_ts, terminated = None, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            if (
                last_progress := query.lastProgress
            ) and last_progress.timestamp != last_checked_ts:
                last_checked_ts = last_progress.timestamp
                for progress in query.recentProgress:
                    _check_watermark_drops(progress)
    finally:
        query.stop()
    return query


def _check_watermark_drops(progress: StreamingQueryProgress) -> None:
    if any(operator.numRowsDroppedByWatermark for operator in progress.stateOperators):
        raise OutOfOrderError(
            f"batch {progress.batchId} had on-time events from before {progress.eventTime['watermark']},"
            " up to which results were final, so its files landed out of export order. Those events"
            " are still in the inbox but not in the results: backfill them, then run the job again."
        )
