import zlib
from collections import Counter, defaultdict
from random import Random
from fleetvitals.llm.kd_tree import KdTree
from fleetvitals.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_edge_case_documents,
    prose,
    read,
)


def get_shard_sizes(rows):
    """Return each shard's total size, asserting that its slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def brute_force_leaves(points, n_leaves, global_ranges, first_leaf=0):
    if n_leaves == 1:
        return {tiebreaker: first_leaf for _, _, tiebreaker in points}
    columns = list(zip(*(point for point, _, _ in points)))
    split_dim = max(
        (0, 1), key=lambda d: (max(columns[d]) - min(columns[d])) / global_ranges[d]
    )
    points = sorted(points, key=lambda row: (row[0][split_dim], row[2]))
    n_left = n_leaves // 2
    target_weight = sum(row[1] for row in points) * n_left / n_leaves
    split_index = min(
        range(len(points), -1, -1),
        key=lambda n: abs(sum(row[1] for row in points[:n]) - target_weight),
    )
    return brute_force_leaves(
        points[:split_index], n_left, global_ranges, first_leaf
    ) | brute_force_leaves(
        points[split_index:], n_leaves - n_left, global_ranges, first_leaf + n_left
    )


def test_kd_tree_matches_brute_force(spark):
    rng = Random(0)
    points = [
        ([float(n % 4), float(n * 37 % 101)], rng.randint(1, 50), rng.getrandbits(63))
        for n in range(500)
    ]
    points_df = spark.createDataFrame(
        points, "point array<double>, weight long, tie long"
    ).cache()
    leaves = KdTree(points_df, 2, 7).locate(points_df).select("tie", "leaf")
    assert dict(leaves.collect()) == brute_force_leaves(points, 7, (3, 100))


def test_skewed_source_and_text_are_split_to_target_shard_size(spark, tmp_path):
    rows = [
        document(n, "copy " * 10 if n % 3 == 0 else prose(n, 20)[:50])
        for n in range(3000)
    ]
    write_shards(
        assign_shards(make_dataframe(spark, rows), target_bytes=51 * 600),
        str(tmp_path / "shards"),
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert get_shard_sizes(written_rows) == dict.fromkeys(range(5), 51 * 600)
    assert to_multiset(row[:5] for row in written_rows) == to_multiset(rows)


def test_sharding_of_heavily_duplicated_row_is_independent_of_partitioning(spark):
    duplicates = [document(None, "copy " * 10)] * 1000
    rows = duplicates + [document(n, prose(n, 20)[:50]) for n in range(2000)]
    single_partition_rows, multi_partition_rows = (
        assign_shards(make_dataframe(spark, rows).repartition(n), 5).collect()
        for n in (1, 7)
    )
    assert get_shard_sizes(single_partition_rows) == dict.fromkeys(range(5), 51 * 600)
    assert to_multiset(row[:5] for row in single_partition_rows) == to_multiset(
        rows
    ) and to_multiset(single_partition_rows) == to_multiset(multi_partition_rows)


def test_handles_edge_case_rows(spark):
    docs = make_dataframe(spark, make_edge_case_documents(), clashing=True)
    sharded = assign_shards(docs, 8)
    rows = sharded.collect()
    assert sorted(sharded.columns) == sorted(docs.columns) and {
        row.leaf for row in rows
    } == {"leaf"}
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        make_edge_case_documents()
    )
    assert set(get_shard_sizes(rows)) <= set(range(8))
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)


def test_handles_empty_input(spark):
    assert assign_shards(make_dataframe(spark, []), 8).collect() == []
