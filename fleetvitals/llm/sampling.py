"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from fleetvitals.llm.columns import unit_hash

# Oversample by this many rows so that very small samples don't fall short by chance.
_OVERSAMPLE_ROWS = 100


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash. ``df`` is scanned twice.

    Rows are filtered by a hash threshold before sorting, so the total number shuffled does not grow
    with the input. The threshold is based on the distinct row count, so duplicates do not shrink
    the sample.
    """
    row_hash = unit_hash(*df.columns)
    distinct_count = df.agg(approx_count_distinct(row_hash)).first()[0]
    fraction = (2 * limit + _OVERSAMPLE_ROWS) / max(distinct_count, 1)
    return df.filter(row_hash < fraction).distinct().orderBy(row_hash).limit(limit)
