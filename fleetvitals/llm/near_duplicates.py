"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

No step enumerates all pairs within a bucket, so a text with millions of variants, or a passage
quoted by millions of documents, costs about as much as the same number of unrelated documents:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each bucket's most central member is its *centre*. A node is verified against the few centres
   that it shares the most buckets with.
3. A bucket is resolved if its members are then all in one connected component. Members of the
   other buckets go through a prefix filter, which finds all remaining edges between components.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from fleetvitals.llm.batches import map_slices, compute_offsets
from fleetvitals.llm.columns import ROW_KEY_TYPE, row_key, text_or_empty
from fleetvitals.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from fleetvitals.llm.union_find import find_connected_components
from fleetvitals.operators.joins import join_skewed
from fleetvitals.storage.workspace import (
    Scratch,
    materialize_lookup,
    materialize,
    scratch_space,
)

# Number of centres a node is verified against in the first pass. The prefix filter covers the rest.
_FIRST_TRIES = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. Signatures have ``slots`` values. The band size is the largest that
    keeps the false negative rate for a pair exactly at the threshold within ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slots: int = 256
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.slots < 2**15
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def band_size(self) -> int:
        """The number of slots in a band."""
        miss_rates = {
            size: (1 - self.threshold**size) ** (self.slots // size)
            for size in range(1, self.slots + 1)
        }
        return max(
            (size for size, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    def reached(self, intersection: Column, union: Column) -> Column:
        """Check whether ``intersection / union`` meets the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection.cast("long") * ratio.denominator >= union * ratio.numerator

    def links(self, overlap: Column) -> Column:
        """Check whether sets of ``size`` and ``other_size`` sharing ``overlap`` shingles match."""
        return self.reached(overlap, col("size") + col("other_size") - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` flags
    the document with that id. Words are split on ASCII whitespace, with A to Z lowercased. Texts
    are never truncated, and shingles are compared by their 64-bit hashes.

    Null, empty and blank texts never match. Null ids sort last, ties between equal ids are broken
    by text hash, and duplicate rows all get the same result. Other columns are ignored. Empty input
    gives empty output.
    """
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    with scratch_space(docs.sparkSession) as scratch:
        sketches = _compute_sketches(texts, similarity, scratch)
        nodes = sketches.filter("node = row_id AND size > 0")
        members = _get_bucket_members(nodes, scratch)
        sets = _compute_node_shingles(
            texts, nodes.join(members, "node", "left_semi"), similarity, scratch
        )

        components = find_connected_components(
            _verified(_pair_with_bucket_centres(members, similarity), sets, similarity)
        )
        unresolved = scratch.lookup(_find_unresolved_nodes(members, components))
        if not unresolved.isEmpty():
            pairs = _find_cross_component_pairs(
                sets.join(unresolved, "node"), similarity, scratch
            )
            edges = scratch.table(_verified(pairs, sets, similarity))
            if not edges.isEmpty():
                components = find_connected_components(components.union(edges))
        return materialize(_assign_component_ids(_with_component(sketches, components)))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    Rows with the same id and text are also deduplicated. Documents with no words are all kept.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_keys = materialize_lookup(
        groups.groupBy("row_key", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    keyed_df = docs.select(row_key().alias("row_key"), struct("*").alias("document"))
    unique_df = keyed_df.join(duplicate_keys, "row_key", "left_anti")
    if duplicate_keys.filter("kept").isEmpty():
        return unique_df.select("document.*")
    exact_duplicates = keyed_df.join(
        duplicate_keys.filter("kept"), "row_key", "left_semi"
    )
    return unique_df.union(exact_duplicates.dropDuplicates(["row_key"])).select(
        "document.*"
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Compute each row's set size, LSH buckets and ``node`` (lowest ``row_id`` with that set)."""
    schema = f"row_key {ROW_KEY_TYPE}, size long, digest binary, buckets array<long>"
    sketches = map_slices(
        texts, partial(_sketch_batch, similarity, similarity.band_size), schema
    )
    rows = scratch.table(sketches.withColumn("row_id", monotonically_increasing_id()))
    duplicate_digests = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("row_id").alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    rows = rows.join(scratch.lookup(duplicate_digests), "digest", "left")
    return rows.withColumn("node", coalesce("node", "row_id"))


def _sketch_batch(
    similarity: SimilarityConfig, band_size: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, sizes = compute_shingle_sets(batch["text"], similarity.shingle_words)
    keys = compute_band_keys(
        compute_signatures(shingles, sizes, similarity.slots), band_size
    )
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, compute_offsets(sizes)[1:-1])
    ]
    buckets = pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
    )
    return pa.record_batch(
        {
            "row_key": batch["row_key"],
            "size": sizes,
            "digest": digests,
            "buckets": buckets,
        }
    )


def _get_bucket_members(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of each multi-node bucket, with the bucket's centre as ``other``.

    The centre is the member whose buckets have the largest total size. Among variants of one text,
    this is the least modified one, which matches the most other variants. ``tried`` flags whether
    the node is verified against the centre.
    """
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = scratch.table(
        join_skewed(node_buckets, shared_buckets, ["bucket"]).withColumn(
            "company", centrality
        )
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("company", "node", "size")).alias("top")
    )
    centres = centres.selectExpr(
        "bucket", "top.node AS other", "top.size AS other_size"
    )
    rank_window = Window.partitionBy("node").orderBy(desc("meetings"), "other")
    collision_count = count_if(expr("node <> other")).over(
        Window.partitionBy("node", "other")
    )
    return scratch.table(
        join_skewed(members.select("bucket", "node", "size"), centres, ["bucket"])
        .repartition("node")
        .withColumn("meetings", collision_count)
        .withColumn("tried", dense_rank().over(rank_window) <= _FIRST_TRIES)
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Recompute ``shingles`` for ``nodes``. Rereading texts is cheaper than storing every set."""
    node_texts = texts.join(scratch.lookup(nodes.select("row_key", "node")), "row_key")
    distinct_texts = node_texts.select("node", "text").distinct()
    schema = "node long, size long, shingles array<long>"
    return scratch.table(
        map_slices(
            distinct_texts, partial(_shingle_batch, similarity.shingle_words), schema
        )
    )


def _shingle_batch(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles, sizes = compute_shingle_sets(batch["text"], width)
    sets = pa.ListArray.from_arrays(compute_offsets(sizes), shingles.view(np.int64))
    return pa.record_batch({"node": batch["node"], "size": sizes, "shingles": sets})


def _pair_with_bucket_centres(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    centre_pairs = members.filter("tried AND node <> other")
    candidates = centre_pairs.filter(similarity.links(least("size", "other_size")))
    return candidates.select("node", "other").distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    other_sets = sets.toDF("other", "other_size", "other_shingles")
    joined_df = join_skewed(join_skewed(pairs, other_sets, ["other"]), sets, ["node"])
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    return joined_df.filter(similarity.links(overlap)).select("node", "other")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = join_skewed(rows, components, ["node"], "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find nodes that share a bucket with a not-yet-compared node from another component."""
    uncompared_node = expr(
        "explode(IF(tried, array(node), array(node, other))) AS node"
    )
    candidates = _with_component(
        members.filter("node <> other").select("bucket", uncompared_node), components
    )
    unresolved_buckets = _find_cross_component_keys(candidates, "bucket")
    return (
        join_skewed(candidates, unresolved_buckets, ["bucket"])
        .select("node", "component")
        .distinct()
    )


def _find_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that occur in multiple components, with their ``frequency``."""
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    return (
        rows.groupBy(key)
        .agg(count("*").alias("frequency"), spans_components)
        .filter("spans")
        .drop("spans")
    )


def _find_cross_component_pairs(
    sets: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return all cross-component candidate pairs that pass the prefix and positional filters.

    With shingles sorted rarest first, the first one shared by two matching nodes is followed, in
    both, by the rest of their overlap. A node is therefore indexed only under shingles with a long
    enough suffix (``left``), and one that only quotes a common passage is not indexed at all. Each
    shingle's largest component is excluded from the probe side of the join, so pairs within that
    component are never generated.
    """
    node_shingles = sets.select(
        "node", "size", "component", explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    prefixes = scratch.table(
        node_shingles.join(
            scratch.lookup(_find_cross_component_keys(node_shingles, "shingle")),
            "shingle",
        )
        .withColumn("left", row_number().over(frequency_window))
        .filter(similarity.reached(col("left"), col("size")))
        .select("shingle", "node", "size", "component", "left")
    )
    largest_components = (
        prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    probe_df = join_skewed(prefixes, largest_components, ["shingle"]).filter(
        "component <> largest"
    )
    index_df = prefixes.toDF(
        "shingle", "other", "other_size", "other_component", "other_left"
    )
    return (
        index_df.join(scratch.lookup(probe_df), "shingle")
        .filter("other_component = largest OR other_component < component")
        .filter(similarity.links(least("left", "other_left")))
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )


def _assign_component_ids(rows: DataFrame) -> DataFrame:
    rows = rows.select("row_key", "size", "component")
    representatives = rows.groupBy("component").agg(F.min("row_key").alias("first"))
    return join_skewed(rows, representatives, ["component"]).selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "row_key = first AS kept",
        "row_key",
    )
