"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))
