"""Idempotent write helpers for Parquet tables.

Only :func:`replace_table` and :func:`replace_part` overwrite stored rows. Both reject a non-empty
directory unless a marker file shows that this library created it, so a mistyped path cannot
delete unrelated data.
"""

import posixpath
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, min_by, struct, xxhash64

from fleetvitals import schemas
from fleetvitals.functions.text import digest
from fleetvitals.functions.time import utc_date
from fleetvitals.storage import files
from fleetvitals.storage.workspace import materialize_lookup, scratch_space

Result = TypeVar("Result")

_CONCURRENT_WRITES = 8
_MARKER = "_fleetvitals"


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it."""
    spark = rows.sparkSession
    parent, name = posixpath.split(path.rstrip("/"))
    _claim_folder(spark, path, marker=posixpath.join(parent, f"{_MARKER}_{name}"))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).selectExpr(*rows.columns)


def replace_part(rows: DataFrame, table: str, part: str) -> None:
    """Overwrite the ``part`` subdirectory of the table at ``table`` with ``rows``."""
    claim_table(rows.sparkSession, table)
    rows.write.mode("overwrite").parquet(f"{table}/{part}")


def claim_table(spark: SparkSession, table: str) -> None:
    """Mark a directory as a table owned by this library. Raises if it is unmarked and not empty."""
    _claim_folder(spark, table, marker=f"{table}/{_MARKER}")


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``rows`` to the table at ``path``.

    Each append uses a new attempt ID. A killed write leaves the output of its completed tasks
    behind, and a later write with the same attempt ID would commit those files along with its own.
    """
    options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    rows.write.mode("append").options(**options).partitionBy(*partition_by).parquet(
        path
    )


def append_to_quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected rows to the table at ``path``, skipping those written by an earlier run.

    The table is read only if there are rows to append, and only existing rows with a matching hash
    are compared in full.
    """
    spark = rows.sparkSession
    if not files.exists(spark, path):
        append_rows(rows, path)
        return
    with scratch_space(spark) as scratch:
        rows = scratch.table(rows)
        if rows.isEmpty():
            return
        row_hash = xxhash64(*rows.columns).alias("_hash")
        existing = spark.read.schema(rows.schema).parquet(path).select("*", row_hash)
        hash_matches = existing.join(
            scratch.lookup(rows.select(row_hash).distinct()), "_hash", "left_semi"
        )
        append_rows(rows.exceptAll(hash_matches.select(rows.columns)), path)


def empty_dataframe(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def side_by_side(
    spark: SparkSession, writes: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent writes as concurrent Spark jobs so small writes do not leave cores idle."""
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class BatchTable:
    """A streaming output table with one directory per micro-batch, so retries are idempotent."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        files.make_folder(self.spark, self.path)
        return (
            self.spark.read.schema(schemas.to_ddl(self.columns))
            .parquet(self.path)
            .drop("batch")
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``rows``."""
        replace_part(rows.selectExpr(*self.columns), self.path, f"batch={batch_id}")


@dataclass(frozen=True)
class DatedTable:
    """An incrementally loaded table partitioned by ``event_date``, the UTC date of ``time``.

    ``above_date`` lists the partition columns that precede ``event_date``. If rows are stored with
    missing key values, ``complete`` fills them in for partitioning and key comparison.
    Parquet has no transactions, so concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]
    time: str
    above_date: Sequence[str] = ()
    complete: Callable[[DataFrame], DataFrame] | None = None

    def initialize(self, rows: DataFrame) -> None:
        """Seed the table with ``rows`` unless a previous write has completed."""
        claim_table(self.spark, self.path)
        if files.exists(self.spark, f"{self.path}/_SUCCESS"):
            return
        if self._folders_of("*"):
            rows = rows.select(*self.columns).exceptAll(
                self.read().select(*self.columns)
            )
        self.append(rows)

    def read(self) -> DataFrame:
        """Read all rows, including ``event_date``. Creates an empty table if none exists."""
        files.make_folder(self.spark, self.path)
        return self.spark.read.schema(schemas.to_ddl(self._stored_columns)).parquet(
            self.path
        )

    def read_days(self, dates: Sequence[date]) -> DataFrame:
        """Read the partitions for ``dates`` without listing the files of other partitions."""
        paths = self._folders_of("{" + ",".join(map(str, dates)) + "}") if dates else []
        if not paths:
            return empty_dataframe(self.spark, self._stored_columns)
        reader = self.spark.read.schema(schemas.to_ddl(self._stored_columns))
        return reader.option("basePath", self.path).parquet(*paths)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` unchanged, in evenly sized files sorted by server and time."""
        claim_table(self.spark, self.path)
        partition_cols = (*self.above_date, "event_date")
        rows = self._with_date(rows).hint("rebalance", *partition_cols)
        rows = rows.sortWithinPartitions(*partition_cols, "sql_instance", self.time)
        append_rows(rows, self.path, partition_cols)

    def missing(self, rows: DataFrame, first_by: Sequence[str] = ()) -> DataFrame:
        """Return the input rows whose key is not in the table. ``rows`` is read twice.

        If ``rows`` can contain duplicate keys, pass ``first_by`` to keep only the row that sorts
        first by those columns for each key.
        """
        join_keys = self._short_key
        existing = self._days_of(rows)
        existing = self._with_short_key(
            self.complete(existing) if self.complete else existing
        )
        incoming = self._with_short_key(rows)
        if first_by:
            first_row = min_by(
                struct(*incoming.drop(*join_keys).columns), struct(*first_by)
            )
            incoming = (
                incoming.groupBy(*join_keys)
                .agg(first_row.alias("first"))
                .select(*join_keys, "first.*")
            )
        # Deduplicate the keys: Spark cannot split a skewed partition on an anti-join's right side.
        existing_keys = existing.select(*join_keys).distinct()
        return incoming.join(
            existing_keys.hint("merge"), join_keys, "left_anti"
        ).selectExpr(*rows.columns)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``rows``. ``rows`` is read twice."""
        lookup_keys = materialize_lookup(
            self._with_short_key(rows).select(*self._short_key)
        )
        existing = self._with_short_key(self._days_of(rows))
        return existing.join(lookup_keys, self._short_key, "left_semi").selectExpr(
            *self.columns
        )

    @property
    def _short_key(self) -> list[str]:
        """The key columns, with a digest replacing the event XML to avoid shuffling it."""
        return ["_digest" if name == "event_data" else name for name in self.key]

    def _with_short_key(self, rows: DataFrame) -> DataFrame:
        has_xml = "event_data" in self.key
        return (
            rows.withColumn("_digest", expr(digest("event_data"))) if has_xml else rows
        )

    @property
    def _stored_columns(self) -> Mapping[str, str]:
        return {**self.columns, "event_date": "date"}

    def _folders_of(self, date_glob: str) -> list[str]:
        """Return the partition directories whose date matches ``date_glob``."""
        parent_glob = "".join(f"{name}=*/" for name in self.above_date)
        return files.glob_paths(
            self.spark, f"{self.path}/{parent_glob}event_date={date_glob}"
        )

    def _days_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions for the dates in ``rows``. Only the distinct dates are collected."""
        return self.read_days(rows.agg(collect_set(utc_date(self.time))).first()[0])

    def _with_date(self, rows: DataFrame) -> DataFrame:
        if not self.complete:
            return rows.selectExpr(*self.columns).withColumn(
                "event_date", utc_date(self.time)
            )
        rows = self.complete(rows.withColumn("_given", struct(*self.columns)))
        return rows.select("_given.*", utc_date(self.time).alias("event_date"))


def _claim_folder(spark: SparkSession, path: str, marker: str) -> None:
    if files.exists(spark, marker):
        return
    if files.exists(spark, path) and next(files.sizes(spark, path), None) is not None:
        raise FileExistsError(
            f"{path} exists and is not a table that this library wrote"
        )
    files.touch(spark, marker)
