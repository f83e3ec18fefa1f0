import re
from random import Random

import pyarrow as pa

from fleetvitals.llm import positional_index
from fleetvitals.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    compute_index_overlap,
)
from fleetvitals.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    to_multiset,
    document,
    make_dataframe,
    make_edge_case_documents,
    prose,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def matches_anchored_subsequence(ngram, words):
    remaining_words = iter(words)
    return words[0] == ngram[0] and all(word in remaining_words for word in ngram)


def brute_force(doc_id, text, items, ngram_size, slop):
    words = tokenize_words(text)
    matched_positions = set()
    exact_ids = set()
    proximity_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        for ngram in (
            item[i : i + ngram_size]
            for i in range(max(len(item) - ngram_size + 1, bool(item)))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    exact_ids.add(str(item_id))
                if matches_anchored_subsequence(
                    ngram, words[start : start + len(ngram) + slop]
                ):
                    proximity_ids.add(str(item_id))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(exact_ids),
        sorted(proximity_ids),
    )


def test_phrase_and_proximity_search_matches_brute_force(spark, tmp_path, monkeypatch):
    rng = Random(0)

    def make_random_text(max_words):
        words = rng.choices(
            ["a", "A", "b", "c", "é", "É", "d1"], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    rows = [document(doc_id, make_random_text(40)) for doc_id in range(150)]
    items = [(item_id, make_random_text(9)) for item_id in range(25)]
    monkeypatch.setattr(positional_index, "PHRASES_PER_BLOCK", 20)
    PositionalIndex.build(
        make_dataframe(spark, rows), str(tmp_path / "index"), segment_bytes=3000
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    for slop in (0, 2):
        overlap = compute_index_overlap(
            index, make_dataframe(spark, items, BENCHMARK_SCHEMA), 5, slop
        ).drop("row_key")
        expected = [brute_force(*row[:2], items, 5, slop) for row in rows]
        assert sorted(map(tuple, overlap.collect())) == expected


def test_handles_edge_case_rows(spark):
    suffix = " ".join(prose("long", 200_000).split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, prose("unnamed", 4)),
        (2, None),
        (3, "?!"),
    ]
    items = make_dataframe(
        spark, [*items, (4, prose("one", 10))], BENCHMARK_SCHEMA, clashing=True
    )
    docs = make_dataframe(spark, make_edge_case_documents(), clashing=True)

    overlap = compute_benchmark_overlap(docs, items).collect()
    assert len(overlap) == len(make_edge_case_documents())
    assert {row.doc_id: row[2:5] for row in overlap if row.n_hit} == {
        9004: (200_000, 12, ["1"]),
        9008: (30, 10, ["4"]),
        None: (30, 4, [""]),
    }
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    expected = [
        row for i, row in enumerate(make_edge_case_documents()) if i not in (3, 9, 11)
    ]
    assert to_multiset(row[:5] for row in decontaminated.collect()) == to_multiset(
        expected
    )


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            make_dataframe(spark, []),
            make_dataframe(spark, [(1, "a")], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_dataframe(spark, [document(1, "")]),
            make_dataframe(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
