"""Distributed prefix sums for groups that are too large for one task.

Rows must have a ``bucket`` column that increases with their sort order. Each bucket is sorted and
summed independently, then offset by the total of the group's preceding buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from fleetvitals.storage.workspace import materialize_lookup

# A group of ten billion rows is sorted in buckets of about two million.
NUM_BUCKETS = 4096


def quantile_to_bucket(quantile: Column) -> Column:
    """Map a row's approximate quantile within its group, from 0 to 1, to a bucket."""
    return floor(quantile * NUM_BUCKETS)


def compute_bucket_offsets(df: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Compute ``bucket_start``, the sum of ``value`` in preceding buckets, per group and bucket."""
    totals = df.groupBy(group_col, "bucket").agg(F.sum(value).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(group_col).orderBy("bucket"))
    return materialize_lookup(
        totals.select(
            group_col, "bucket", (running_total - col("total")).alias("bucket_start")
        )
    )


def with_prefix_sum(
    df: DataFrame, offsets: DataFrame, group_col: str, order_col: str, value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group."""
    running_window = (
        Window.partitionBy(group_col, "bucket")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("bucket_start") + F.sum(value).over(running_window) - value
    return (
        df.join(offsets, [group_col, "bucket"])
        .withColumn("before", prefix_sum)
        .drop("bucket_start")
    )
