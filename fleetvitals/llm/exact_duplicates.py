"""Incremental exact deduplication of a corpus, as a stateful stream running entirely in the JVM."""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from fleetvitals.llm.columns import text_or_empty
from fleetvitals.operators.joins import join_skewed
from fleetvitals.session import with_disk_state
from fleetvitals.storage import files
from fleetvitals.storage.workspace import Scratch, materialize_lookup, scratch_space

_LOCATOR_TYPE = "struct<file: string, row: long>"
_SOURCE_SCHEMA = "doc_id long, text string"
_TABLE_SCHEMAS = {
    "arrivals": f"doc_id long, sha256 binary, locator {_LOCATOR_TYPE}, arrived_at timestamp",
    "state_changes": (
        f"digest binary, copies long, keeper struct<doc_id: long, locator: {_LOCATOR_TYPE}>, "
        f"first_id long, first {_LOCATOR_TYPE}"
    ),
    "comparisons": f"locator {_LOCATOR_TYPE}, first {_LOCATOR_TYPE}, other_text string",
}


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates documents streamed from Parquet files at ``source``, with state in ``folder``.

    State is keyed by digest, stored in RocksDB and never expires. For each digest it tracks the
    first document's id and location (file and row), the highest id so far and the number of copies.
    Texts stay in the source files, which must be immutable. Duplicates are partially aggregated
    before the shuffle, so a heavily duplicated text does not become a hot key.

    Each later document with a known digest is compared byte for byte with the first, so hash
    collisions never merge different texts. ``digest_bytes`` can be lowered to reduce state size.

    The tables in ``folder`` are append-only and tolerate duplicate rows written by retries.
    """

    spark: SparkSession
    source: str
    folder: str
    bytes_per_batch: int = 256 * 1024**3
    digest_bytes: int = 32

    def catch_up(self) -> "DedupStream":
        """Ingest files added since the last call, resuming that call if it was interrupted."""
        for name in _TABLE_SCHEMAS:
            files.make_folder(self.spark, self._path(name))
        session = with_disk_state(
            self.spark, {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
        )
        self._drain("fingerprints", self._fingerprints(session))
        self._drain("state", self._state_updates(session))
        with scratch_space(self.spark) as scratch:
            self._compare_hits(scratch)
        return self

    def decisions(self) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

        Among identical texts of any length, the row with the highest id is kept. Null texts are
        treated as empty strings, and null ids rank lowest. Ties go to the last row by file and
        position. Other columns are ignored, and empty input produces empty output.
        """
        arrivals_df = self._arrivals_with_state(self._state())
        collisions_df = self._table("comparisons").filter("other_text IS NOT NULL")
        if not collisions_df.isEmpty():
            arrivals_df = _resolve_hash_collisions(
                arrivals_df, collisions_df.distinct()
            )
        return arrivals_df.selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "copies AS group_size",
            "locator = keeper.locator AS kept",
            "lower(hex(sha256)) AS text_sha256",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows from the files ingested so far, preserving all columns."""
        docs_df = self.spark.read.parquet(
            *_collect_file_paths(self._table("arrivals")) or [self.source]
        )
        duplicates_df = materialize_lookup(
            self.decisions().filter("NOT kept").select("locator")
        )
        keyed_df = docs_df.select(_build_row_locator(), struct("*").alias("document"))
        return keyed_df.join(duplicates_df, "locator", "left_anti").select("document.*")

    def _fingerprints(self, session: SparkSession) -> DataStreamWriter:
        arrivals_df = self._follow(
            session, _to_glob_pattern(self.source), _SOURCE_SCHEMA
        ).select(
            "doc_id",
            unhex(sha2(text_or_empty(), 256)).alias("sha256"),
            _build_row_locator(),
            current_timestamp().alias("arrived_at"),
        )
        return arrivals_df.writeStream.format("parquet").option(
            "path", self._path("arrivals")
        )

    def _state_updates(self, session: SparkSession) -> DataStreamWriter:
        first_arrival = F.min(struct("arrived_at", "locator", "doc_id"))
        state_df = (
            self._follow(session, self._path("arrivals"), _TABLE_SCHEMAS["arrivals"])
            .groupBy(self._digest().alias("digest"))
            .agg(
                count("*").alias("copies"),
                _select_canonical_row(),
                first_arrival["doc_id"].alias("first_id"),
                first_arrival["locator"].alias("first"),
            )
        )
        return state_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: batch_df.write.mode("append").parquet(
                self._path("state_changes")
            )
        )

    def _compare_hits(self, scratch: Scratch) -> None:
        """Verify new digest matches from all micro-batches in one scan of their source files."""
        candidate_pairs_df = scratch.table(
            self._arrivals_with_state(self._state().filter("copies > 1"))
            .filter("locator <> first")
            .select("locator", "first")
            .join(self._table("comparisons"), ["locator", "first"], "left_anti")
        )
        locators_df = scratch.lookup(
            candidate_pairs_df.selectExpr(
                "explode(array(locator, first)) AS locator"
            ).distinct()
        )
        paths = _collect_file_paths(locators_df)
        if not paths:
            return
        source_df = self.spark.read.schema(_SOURCE_SCHEMA).parquet(*paths)
        texts_df = source_df.select(_build_row_locator(), text_or_empty().alias("text"))
        texts_df = scratch.table(texts_df.join(locators_df, "locator", "left_semi"))
        text_pairs_df = join_skewed(
            candidate_pairs_df.join(texts_df, "locator"),
            texts_df.toDF("first", "first_text"),
            ["first"],
        )
        comparisons_df = text_pairs_df.selectExpr(
            "locator", "first", "nullif(text, first_text) AS other_text"
        )
        comparisons_df.write.mode("append").parquet(self._path("comparisons"))

    def _state(self) -> DataFrame:
        latest = F.max(struct("copies", "keeper", "first")).alias("latest")
        return (
            self._table("state_changes")
            .groupBy("digest")
            .agg(latest)
            .select("digest", "latest.*")
        )

    def _arrivals_with_state(self, state_df: DataFrame) -> DataFrame:
        arrivals_df = self._table("arrivals").withColumn("digest", self._digest())
        return join_skewed(arrivals_df, state_df, ["digest"])

    def _digest(self) -> Column:
        return substring("sha256", 1, self.digest_bytes)

    def _follow(self, session: SparkSession, path: str, schema: str) -> DataFrame:
        # The default maxFileAge would skip files copied in with an old modification time.
        options = {"maxBytesPerTrigger": self.bytes_per_batch, "maxFileAge": "36500d"}
        return session.readStream.schema(schema).options(**options).parquet(path)

    def _drain(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self._path(f"checkpoints/{name}"))
        writer.trigger(availableNow=True).start().awaitTermination()

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _build_row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _select_canonical_row() -> Column:
    return F.max(struct("doc_id", "locator")).alias("keeper")


def _resolve_hash_collisions(
    arrivals_df: DataFrame, collisions_df: DataFrame
) -> DataFrame:
    """Regroup rows with colliding digests by their full text."""
    collision_keys_df = collisions_df.select("first").distinct()
    colliding_df = join_skewed(arrivals_df, collision_keys_df, ["first"]).drop(
        "copies", "keeper"
    )
    colliding_df = colliding_df.join(collisions_df, ["locator", "first"], "left")
    groups_df = colliding_df.groupBy("first", "other_text").agg(
        count("*").alias("copies"), _select_canonical_row()
    )
    unaffected_df = join_skewed(arrivals_df, collision_keys_df, ["first"], "left_anti")
    return unaffected_df.union(
        join_skewed(colliding_df, groups_df, ["first", "other_text"]).select(
            unaffected_df.columns
        )
    )


def _collect_file_paths(locators_df: DataFrame) -> list[str]:
    """Collect the distinct file paths in ``locator``, escaping glob characters.

    The result is no larger than the file listing Spark builds to plan a scan of the source.
    """
    file_uris = locators_df.select("locator.file").distinct().collect()
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri)) for (uri,) in file_uris]


def _to_glob_pattern(path: str) -> str:
    """Convert a file or directory path to a glob, as streams accept only directories and globs."""
    return re.sub(r"(\w)/*$", r"[\1]", path)
