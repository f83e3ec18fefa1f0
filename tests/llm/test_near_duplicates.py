from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm import near_duplicates
from fleetvitals.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fleetvitals.llm.superminhash import compute_shingle_sets, compute_signatures
from fleetvitals.llm.union_find import find_connected_components
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_edge_case_documents,
    prose,
    read,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, threshold_pct):
    shingle_sets = {row[0]: shingles(row[1], width) for row in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            intersection_size = len(a & b)
            if components[id_a] != components[id_b]:
                if 100 * intersection_size >= threshold_pct * (
                    len(a) + len(b) - intersection_size
                ):
                    min_id, max_id = sorted((components[id_a], components[id_b]))
                    components = {
                        n: min_id if c == max_id else c for n, c in components.items()
                    }
    return [
        (n, len(shingle_sets[n]), components[n], n == components[n])
        for n in shingle_sets
    ]


def variants(seed, n_variants, n_words, max_edits):
    rng = Random(seed)
    base_words = prose(seed, n_words).split()
    for _ in range(n_variants):
        edited = list(base_words)
        for position in rng.sample(range(n_words), rng.randint(1, max_edits)):
            edited[position] = f"w{rng.randrange(10**9)}"
        yield " ".join(edited)


def make_near_duplicate_corpus():
    """Build a shuffled corpus of near-duplicate test cases.

    Includes variants near the similarity threshold, a chain of overlapping texts,
    texts that share a passage, exact duplicates and very short texts.
    """
    chain_words = prose("chain", 400).split()
    passage = prose("passage", 70)
    texts = [
        *variants(1, 120, 100, 5),
        *variants(2, 40, 40, 2),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)),
        *(f"{passage} {prose(n // 2, 3 + n % 40)}" for n in range(120)),
        *[
            "Same  TEXT",
            "same\ttext",
            "same",
            "É",
            "é",
            "a b a b a b a b",
            "b a b a b a b a",
        ]
        * 2,
    ]
    Random(0).shuffle(texts)
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_all_pairs_comparison(spark, width, percent):
    rows = make_near_duplicate_corpus()
    groups = find_near_duplicate_groups(
        make_dataframe(spark, rows), SimilarityConfig(width, percent / 100)
    )
    assert to_multiset(groups.drop("row_key").collect()) == to_multiset(
        brute_force(rows, width, percent)
    )


def test_candidate_pairs_are_bounded_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    passage = prose("passage", 100)
    texts = [
        *variants(3, 1500, 150, 2),
        *(f"{passage} {prose(n, 30)}" for n in range(10, 1510)),
    ]
    deduplicated = drop_near_duplicates(
        make_dataframe(spark, [document(*pair) for pair in enumerate(texts)])
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        *range(1500, 3000),
    ]
    assert sum(pair_counts) < 4 * len(texts)


def test_handles_edge_case_rows(spark):
    docs = make_dataframe(spark, make_edge_case_documents(), clashing=True)
    groups = defaultdict(list)
    for row in find_near_duplicate_groups(docs).collect():
        groups[row.doc_id].append((row.n_shingles, row.component_id, row.kept))
    assert [groups[n] for n in (9001, 9002, 9003)] == [
        [(0, n, True)] for n in (9001, 9002, 9003)
    ]
    assert groups[9004] == [(199_996, 9004, True)]
    assert groups[9007] == [(26, 9007, True)] * 3
    assert groups[9008] == [(26, 9008, True)] * 2
    assert to_multiset(groups[None]) == to_multiset(
        [(26, None, True), (26, 9007, False)]
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(row[:5] for row in deduplicated.collect()) == to_multiset(
        set(make_edge_case_documents()[:-1])
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_dataframe(spark, [])).collect() == []


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    word_lists = [prose(seed, 60).split() for seed in range(400)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:45], words[15:])
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(texts), 1), slots=128
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_early_termination_does_not_change_signatures():
    elements, sizes = compute_shingle_sets(pa.array([prose(0, 300)]), 1)
    singleton_signatures = compute_signatures(
        elements, np.ones(len(elements), np.int64), slots=64
    )
    assert all(
        sorted(row >> np.uint64(32)) == list(range(64)) for row in singleton_signatures
    )
    assert (
        compute_signatures(elements, sizes, slots=64)[0]
        == singleton_signatures.min(axis=0)
    ).all()


def test_connected_components_are_merged_across_partitions(spark):
    edges = spark.range(200).selectExpr("id", "id + 2").repartition(4)
    assert dict(find_connected_components(edges).collect()) == {
        node: node % 2 for node in range(2, 202)
    }
