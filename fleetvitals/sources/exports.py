"""Readers for exported event files: JSON Lines, CSV, XML and Parquet."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    regexp_replace,
    xxhash64,
)

from fleetvitals.functions import markup, xml
from fleetvitals.functions.time import parse_timestamp
from fleetvitals.operators.feeds import HEALTH_SESSION, with_event_ts
from fleetvitals.operators.fields import ENVELOPE
from fleetvitals.operators.parsing import stop_pushdown
from fleetvitals.sources.catalogue import LOG_EXTENSION
from fleetvitals.storage import files
from fleetvitals.storage.workspace import materialize_lookup, materialize

Paths = str | Sequence[str]

_MIN_SUBFOLDERS = 41
_TEXT_RECORD_SCHEMA = "object_name string, event_ts string, event_data string"
_SOURCE_FILE = """named_struct('path', _metadata.file_path, 'name', _metadata.file_name,
                               'written_at', _metadata.file_modification_time) AS source_file"""
_STRICT_JSON = "'allowSingleQuotes', 'false'"
_EVENT_END = "</event>"
_BYTE_ORDER_MARK_BYTES = 3


def scan_event_log(spark: SparkSession, paths: Paths, file_format: str) -> DataFrame:
    """Read exported records from files, folders or globs. A missing path raises an error.

    Each row has ``object_name``, ``event_data``, ``event_ts`` (taken from the XML if the record
    has none) and a ``source_file`` struct of ``path``, ``name`` and ``written_at``. Malformed
    records do not fail the load: they get a ``reason``, which is null for valid records, and
    their ``event_data`` holds whatever could be read.
    """
    if file_format not in _READERS:
        raise ValueError(
            f"file_format must be one of {sorted(_READERS)}, not {file_format!r}"
        )
    records = _READERS[file_format](
        spark, [paths] if isinstance(paths, str) else list(paths)
    )
    return with_event_ts(records).selectExpr(
        "*",
        """CASE WHEN NOT coalesce(startswith(event_data, '<event '), false) THEN 'not_an_event'
                WHEN NOT endswith(event_data, '</event>') THEN 'cut_short'
                WHEN object_name IS NULL OR object_name = '' THEN 'no_name'
           END AS reason""",
    )


def scan_server_exports(
    spark: SparkSession,
    paths: Paths,
    file_format: str,
    sql_instance: str,
    session_name: str = HEALTH_SESSION,
) -> DataFrame:
    """Read one server's export files as event log rows, with a ``reason`` for malformed records.

    Assumes each export is named after its log file, e.g. ``<name>.xml`` for ``<name>.xel``.
    ``exported_at`` is set to the export file's modification time.
    """
    stem = regexp_replace(
        "source_file.name", rf"({re.escape(LOG_EXTENSION)})?\.\w+\z", ""
    )
    return scan_event_log(spark, paths, file_format).select(
        lit(sql_instance).alias("sql_instance"),
        lit(session_name).alias("session_name"),
        concat(stem, lit(LOG_EXTENSION)).alias("file_name"),
        "object_name",
        "event_ts",
        "event_data",
        col("source_file.written_at").alias("exported_at"),
        xxhash64("source_file.path").alias("export_id"),
        "reason",
    )


def scan_export_table(export_files: DataFrame, staging_dir: str) -> DataFrame:
    """Write each export's content to a file under a new ``staging_dir`` and parse those files.

    The result has the columns of :func:`scan_event_log` plus the export's metadata columns.
    Exports with no content or an unsupported format are skipped.
    """
    spark = export_files.sparkSession
    # Shard into subfolders: Spark lists each in one task, and filesystems cap entries per folder.
    num_shards = max(_MIN_SUBFOLDERS, spark.sparkContext.defaultParallelism)
    shard = pmod("export_id", lit(num_shards)).alias("shelf")
    (
        export_files.filter(
            col("file_format").isin(*_TEXT_READERS) & (col("content") != "")
        )
        .select("file_format", shard, "export_id", "content")
        .write.partitionBy("file_format", "shelf", "export_id")
        .text(staging_dir)
    )
    scans = []
    for file_format in _TEXT_READERS:
        path = f"{staging_dir}/file_format={file_format}"
        files.make_folder(spark, path)
        scans.append(scan_event_log(spark, path, file_format))
    records = reduce(DataFrame.unionByName, scans).selectExpr(
        "* EXCEPT (source_file)",
        "bigint(regexp_extract(source_file.path, 'export_id=([^/]+)/[^/]+$', 1)) AS export_id",
    )
    return records.join(export_files.drop("content"), "export_id")


def _read_json_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    # Read as text because the JSON source would explode a top-level array into multiple records.
    record = f"from_json(value, '{_TEXT_RECORD_SCHEMA}, _corrupt_record string', map({_STRICT_JSON}))"
    is_object = r"record._corrupt_record IS NULL AND endswith(rtrim(' \t', value), '}')"
    return (
        spark.read.text(paths)
        .selectExpr(_SOURCE_FILE, "value", f"{record} AS record")
        .selectExpr("source_file", "value", f"IF({is_object}, record, NULL) AS record")
        .transform(_unpack_text_records)
    )


def _read_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    # An explicit lineSep stops the parser from normalizing CRLF inside quoted fields. Spark applies
    # an explicit schema by position, so read each file's header as a row and map columns by name.
    reader = spark.read.schema("a string, b string, c string")
    rows = reader.options(multiLine=True, escape='"', lineSep="\n").csv(paths)
    is_header = "sort_array(cells) <=> array('event_data', 'event_ts', 'object_name')"
    rows = rows.selectExpr(_SOURCE_FILE, r"array(a, b, rtrim('\r', c)) AS cells")
    headers = (
        rows.filter(is_header)
        .groupBy("source_file")
        .agg(F.min("cells").alias("header"))
    )
    return (
        rows.filter(f"NOT {is_header}")
        .join(materialize_lookup(headers), "source_file", "left")
        .selectExpr(
            "*",
            "concat_ws(',', cells) AS value",
            "map_from_arrays(header, cells) AS record",
        )
        .transform(_unpack_text_records)
    )


def _unpack_text_records(rows: DataFrame) -> DataFrame:
    """Flatten ``record``, falling back to the raw ``value`` if unparsed. Drop blank lines."""
    return rows.filter(r"value RLIKE '\\S'").select(
        "source_file",
        "record.object_name",
        parse_timestamp("record.event_ts").alias("event_ts"),
        coalesce("record.event_data", "value").alias("event_data"),
    )


def _read_xml(spark: SparkSession, paths: list[str]) -> DataFrame:
    # Read as text: the XML source returns parsed values, but the log stores each event's raw XML.
    fragments = materialize(
        spark.read.text(paths, lineSep=_EVENT_END).selectExpr(
            _SOURCE_FILE,
            "value",
            "octet_length(value) AS size",
            "_metadata.file_size",
            "struct(_metadata.file_block_start, monotonically_increasing_id() AS number) AS place",
        )
    )
    event_text = "substring(value, instr(value, '<event '))"
    with_end_tag = f"concat({event_text}, '{_EVENT_END}')"
    is_complete = f"coalesce(ends_with_tag, {xml.parse(with_end_tag, 'event', ENVELOPE)} IS NOT NULL)"
    event_data = (
        f"IF(place <> last_place OR {is_complete}, {with_end_tag}, {event_text})"
    )
    return (
        fragments.filter("contains(value, '<event ')")
        .join(materialize_lookup(_file_endings(fragments)), "source_file")
        .selectExpr("source_file", f"{event_data} AS event_data")
        .transform(stop_pushdown, "event_data")
        .selectExpr(
            "source_file",
            f"{markup.extract_event_name('event_data')} AS object_name",
            "timestamp(NULL) AS event_ts",
            "event_data",
        )
    )


def _file_endings(fragments: DataFrame) -> DataFrame:
    """Return the position of each file's last fragment and whether an end tag followed it.

    The reader strips end tags, so the final tag is inferred by checking whether the fragments and
    their tags add up to the file size. This does not work for compressed files, where the last
    event is treated as complete if appending the tag makes it well-formed.
    """
    size_diff = f"max(file_size) - sum(size + {len(_EVENT_END)})"
    bom_sizes = f"(0, {_BYTE_ORDER_MARK_BYTES})"
    ends_with_tag = f"""CASE WHEN {size_diff} IN {bom_sizes} THEN true
                             WHEN {size_diff} + {len(_EVENT_END)} IN {bom_sizes} THEN false
                        END"""
    return fragments.groupBy("source_file").agg(
        F.max("place").alias("last_place"), expr(ends_with_tag).alias("ends_with_tag")
    )


def _read_parquet(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(
        "object_name string, event_ts timestamp, event_data string"
    )
    return reader.parquet(*paths).selectExpr(
        _SOURCE_FILE, "object_name", "event_ts", "event_data"
    )


_TEXT_READERS = {"jsonl": _read_json_lines, "csv": _read_csv, "xml": _read_xml}
_READERS = {**_TEXT_READERS, "parquet": _read_parquet}
