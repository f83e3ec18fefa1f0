"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 bytes so Python can decode the result."""
    return make_valid_utf8(text_or_empty(column))


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def row_key() -> Column:
    """Build a key that identifies a document across scans, even with null or duplicate ids.

    The key is never null and sorts by ``doc_id`` with nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)
