"""Working data, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor, so a job that loses one reads it again and does not
have to repeat the work behind it.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from fleetvitals.storage import files

# Maximum size of a broadcast lookup table, measured as uncompressed JSON.
BROADCAST_BYTES = 64 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_folder().name


def output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return a job's output directory: ``chosen`` if set, or a unique path kept after the job."""
    return chosen or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary directory that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, shared_folder(spark), f"scratch-{uuid.uuid4().hex}"
    )


@dataclass(frozen=True)
class Scratch:
    """A directory for a job's intermediate tables."""

    folder: str

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet in this directory and return a DataFrame that reads it.

        Use this for results that several steps read. Unlike a cache or a row-based checkpoint,
        Parquet allows column pruning and gives the planner a real size for choosing join strategies.
        """
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Materialize a lookup table that grows with the input and add a size-based join hint.

        Tables up to ``BROADCAST_BYTES`` get a broadcast hint to avoid shuffling the wide rows they
        are joined to. Larger tables get a sort-merge join hint.
        """
        table = self.table(rows)
        size_bytes = (
            table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
        return table.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a new ``Scratch`` whose tables are deleted when the ``with`` block exits."""
    with files.temporary_folder(
        spark, shared_folder(spark), f"steps-{uuid.uuid4().hex}"
    ) as folder:
        yield Scratch(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with ``Scratch.table``, keeping the data until the application exits."""
    return Scratch(scratch_folder(rows.sparkSession)).table(rows)


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Materialize ``table`` with ``Scratch.lookup``, keeping it until the application exits."""
    return Scratch(scratch_folder(table.sparkSession)).lookup(table)


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="fleetvitals-", ignore_cleanup_errors=True
    )
