"""Assign documents to size-balanced shards, clustered by metadata."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fleetvitals.llm.columns import row_key, text_or_empty, unit_hash
from fleetvitals.llm.kd_tree import KdTree
from fleetvitals.llm.prefix_sums import (
    quantile_to_bucket,
    compute_bucket_offsets,
    with_prefix_sum,
)
from fleetvitals.llm.repeats import salt_skewed_hashes
from fleetvitals.storage.workspace import materialize_lookup, scratch_space

TARGET_BYTES = 1024**3
DIMENSIONS = ("source", "lang", "n_chars")


def assign_shards(
    docs: DataFrame,
    num_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing ones.

    ``size`` is the text's UTF-8 byte length plus 1, so null or empty text has size 1. A k-d tree
    over ``dimensions`` is split until its leaves reach ``target_bytes``, or an equal share of the
    total if ``num_shards`` is given. ``slot`` is the zero-based row index within a shard, in a
    deterministic random order. Texts are never split, so a text larger than a shard leaves other
    shards undersized.

    Duplicate texts share a shard unless their combined size exceeds it. Metadata ties, such as a
    heavily skewed source, are broken by hash. Null is a distinct value in a string dimension and
    0 in a numeric one. Rows with null or duplicate ids get distinct slots, and up to eight rows
    with the same id and text always share a shard. With fewer rows than shards, some shards stay
    empty. Empty input produces empty output.
    """
    rows_df = docs.select(
        struct("*").alias("document"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("weight"),
        array(*(_to_coordinate(docs, name) for name in dimensions)).alias("point"),
        xxhash64(text_or_empty()).alias("text_hash"),
        xxhash64(row_key()).alias("row_hash"),
    )
    with scratch_space(docs.sparkSession) as scratch:
        rows_df, metadata_df = salt_skewed_hashes(rows_df, scratch)
        total_bytes = metadata_df.agg(F.sum("weight")).first()[0] or 0
        num_shards = num_shards or max(1, math.ceil(total_bytes / target_bytes))
        duplicates_df = materialize_lookup(
            _find_duplicate_groups(metadata_df, total_bytes / num_shards)
        )
        points_df = scratch.table(_to_weighted_points(metadata_df, duplicates_df))
        tree = KdTree(points_df, len(dimensions), num_shards)
        bucket_offsets = compute_bucket_offsets(tree.locate(points_df), "leaf", lit(1))

    assigned_df = tree.locate(_to_weighted_points(rows_df, duplicates_df))
    passthrough_cols = [
        col("document")[name].alias(name)
        for name in docs.drop("size", "shard", "slot").columns
    ]
    return with_prefix_sum(
        assigned_df, bucket_offsets, "leaf", "row_hash", lit(1)
    ).select(
        *passthrough_cols,
        col("weight").alias("size"),
        col("leaf").alias("shard"),
        col("before").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new table, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _to_coordinate(docs: DataFrame, col_name: str) -> Column:
    """Map a column to a finite coordinate: asinh-scaled if numeric, hashed otherwise."""
    if not isinstance(docs.schema[col_name].dataType, NumericType):
        return unit_hash(col_name)
    scaled = asinh(col(col_name).cast("double"))
    return when(F.abs(scaled) < math.inf, scaled).otherwise(0.0)


def _find_duplicate_groups(df: DataFrame, shard_bytes: float) -> DataFrame:
    groups_df = df.groupBy("text_hash").agg(
        F.min("point").alias("group_point"),
        (F.sum("weight") <= shard_bytes).alias("fits"),
        count("*").alias("copies"),
    )
    return groups_df.filter("copies > 1").drop("copies")


def _to_weighted_points(df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Co-locate duplicate texts if they fit in one shard; otherwise place each row separately."""
    placement_cols = {
        "point": expr("IF(fits, group_point, point)"),
        "tie": expr("IF(NOT fits, row_hash, text_hash)"),
        "bucket": quantile_to_bucket(unit_hash("row_hash")),
    }
    joined_df = df.join(duplicates_df, "text_hash", "left")
    return joined_df.withColumns(placement_cols).drop(
        "text_hash", "group_point", "fits"
    )
