"""Equi-joins that handle skewed keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``join_keys`` and an optional ``where``, letting Spark split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if the join's shuffles are not
    shared with another operator. It skips this if ``right_df`` was just aggregated by the join
    keys, or if the result is grouped by them next. Packing the keys into a struct avoids both
    cases. Null keys match each other.
    """
    key_struct = struct(*join_keys)
    keys_match = key_struct == col("_key")
    right_df = right_df.withColumn("_key", key_struct).drop(*join_keys)
    return left_df.join(
        right_df, keys_match if where is None else keys_match & where, how
    ).drop("_key")
