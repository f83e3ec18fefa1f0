"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetvitals.llm.columns import to_valid_utf8, row_key
from fleetvitals.llm.positional_index import PositionalIndex, extract_terms
from fleetvitals.storage.workspace import materialize_lookup, materialize, scratch_space

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Split each benchmark item into sliding windows (n-grams) of ``window_words`` words.

    Returns each window as ``terms``, with the item id as ``phrase_id``. A shorter item produces one
    window, and an item with no words produces none. Null ids become empty strings.
    """
    items_df = benchmark_df.select(
        to_valid_utf8("item_id").alias("phrase_id"),
        extract_terms(to_valid_utf8()).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return items_df.select("phrase_id", explode(windows).alias("terms")).filter(
        "size(terms) > 0"
    )


def compute_index_overlap(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Compute each indexed document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    Returns ``doc_id``, ``row_key``, ``n_words``, ``n_hit`` (number of words covered by exact window
    matches), ``item_ids`` (items with an exact match, sorted as strings) and ``near_item_ids``
    (the same, but allowing up to ``slop`` extra words within a window).
    """
    doc_keys = ["segment", "document"]
    matches_df = index.search(build_benchmark_windows(benchmark_df, window_words), slop)
    is_exact = col("gaps") == 0
    preceding_rows = (
        Window.partitionBy(doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest(
        "start", F.max(when(is_exact, col("end"))).over(preceding_rows)
    )
    new_word_count = when(is_exact, greatest(col("end") - uncovered_start, lit(0)))
    hits_df = (
        matches_df.withColumn("new_words", new_word_count)
        .groupBy(doc_keys)
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set(when(is_exact, col("phrase_id")))).alias("item_ids"),
            sort_array(collect_set("phrase_id")).alias("near_item_ids"),
        )
    )
    overlap_df = index.documents().join(hits_df, doc_keys, "left")
    return overlap_df.selectExpr(
        "row_key.doc_id",
        "row_key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(near_item_ids, array()) AS near_item_ids",
    )


def compute_benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Build a temporary index of ``docs_df`` and run ``compute_index_overlap`` on it.

    Returns one row per input row, even for null or duplicate ids. Texts are never truncated, and
    null or empty texts have no words. Duplicate items count once. Other columns are ignored.
    An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    with scratch_space(docs_df.sparkSession) as scratch:
        index = PositionalIndex.build(docs_df, f"{scratch.folder}/index")
        return materialize(
            compute_index_overlap(index, benchmark_df, window_words, slop)
        )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows in which ``compute_benchmark_overlap`` finds a match, preserving all columns."""
    overlap_df = compute_benchmark_overlap(docs_df, benchmark_df, window_words, slop)
    contaminated_df = materialize_lookup(
        overlap_df.filter("size(near_item_ids) > 0").select("row_key").distinct()
    )
    keyed_df = docs_df.select(row_key().alias("row_key"), struct("*").alias("document"))
    return keyed_df.join(contaminated_df, "row_key", "left_anti").select("document.*")
