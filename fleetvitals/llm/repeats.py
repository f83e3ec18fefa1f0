"""Salt the hashes of heavily duplicated rows to avoid hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from fleetvitals.llm.prefix_sums import compute_bucket_offsets, with_prefix_sum
from fleetvitals.storage.workspace import Scratch, materialize_lookup, materialize

# Small duplicate groups, such as the epochs of a mix, stay unsalted to avoid storing their texts.
MAX_ROWS_PER_HASH = 8


def salt_skewed_hashes(df: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Give each row its own hash where more than ``MAX_ROWS_PER_HASH`` rows share a ``row_hash``.

    Returns the full rows and a copy without the wide ``document`` column, read from ``scratch``.
    Salted hashes depend only on the original hash and the row count, not on partitioning.
    """
    narrow_df = scratch.table(df.drop("document"))
    hot_keys = (
        narrow_df.groupBy("row_hash")
        .count()
        .filter(col("count") > MAX_ROWS_PER_HASH)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return df, narrow_df
    hot_keys = materialize_lookup(hot_keys)
    salted_df = _rehash_with_row_number(df.join(hot_keys, "row_hash", "left_semi"))

    def replace_skewed_rows(table: DataFrame) -> DataFrame:
        return table.join(hot_keys, "row_hash", "left_anti").unionByName(
            salted_df.select(table.columns)
        )

    return replace_skewed_rows(df), replace_skewed_rows(narrow_df)


def _rehash_with_row_number(skewed_df: DataFrame) -> DataFrame:
    """Number each hot key's rows partition by partition, and salt each hash with its row number."""
    bucketed_df = materialize(skewed_df.withColumn("bucket", spark_partition_id()))
    offsets = compute_bucket_offsets(bucketed_df, "row_hash", lit(1))
    numbered_df = with_prefix_sum(bucketed_df, offsets, "row_hash", "bucket", lit(1))
    # Materialize, since a retry could renumber rows that differ only in other columns.
    return materialize(
        numbered_df.withColumn("row_hash", xxhash64("row_hash", "before"))
    )
