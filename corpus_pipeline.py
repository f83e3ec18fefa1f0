"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with ``documents``,
``labels`` and ``benchmark``. All but the last return rows of ``docs`` with the schema unchanged.
See each stage's underlying operator for how it handles nulls, duplicates and other edge cases.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.llm.decontamination import drop_contaminated
from fleetvitals.llm.jobs import SHARDS, TIERED_MIX, trained_lexicon
from fleetvitals.llm.mixing import mix_documents
from fleetvitals.llm.near_duplicates import drop_near_duplicates
from fleetvitals.llm.sharding import assign_shards
from fleetvitals.llm.tables import read_corpus_table
from fleetvitals.llm.toxicity import drop_toxic
from fleetvitals.storage.workspace import materialize, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(docs, trained_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each group that shares 80% of its five-word shingles.

    Exact duplicate rows are kept once. Texts with no words are not duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its id. Null counts as its own source."""
    return mix_documents(docs, TIERED_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``. Every row, including duplicates, gets its own slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing results between them as Parquet.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as previous_stack:
        for stage in intermediate_stages:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(scratch_space(spark)).table(
                    stage(spark, docs, sf_dir)
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return materialize(final_stage(spark, docs, sf_dir))
