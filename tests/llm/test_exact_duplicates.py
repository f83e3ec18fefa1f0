import hashlib
from collections import defaultdict

import pytest
from fleetvitals.llm.exact_duplicates import DedupStream
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    document,
    make_edge_case_documents,
    write,
)


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def decisions(stream):
    return to_multiset(stream.decisions().drop("locator").collect())


def test_state_persists_across_runs_and_hash_collisions_do_not_merge_texts(
    spark, tmp_path, monkeypatch
):
    rows = [document(n * 7 % 1201, f"text {n % 500}") for n in range(1200)]
    source = tmp_path / "the source"
    stream = DedupStream(spark, str(source), str(tmp_path / "state"), 1, digest_bytes=1)
    write(source / "a.parquet", rows[:300])
    write(source / "b [1].parquet", rows[300:700])
    assert decisions(stream.catch_up()) == to_multiset(brute_force(rows[:700]))

    write(source / "c.parquet", rows[700:])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DedupStream, "_compare_hits", lambda *_: 1 / 0)
        stream.catch_up()
    assert decisions(stream.catch_up()) == to_multiset(brute_force(rows))
    assert any((tmp_path / "state").rglob("*.changelog"))


def test_handles_edge_case_rows(spark, tmp_path):
    write(tmp_path / "documents.parquet", make_edge_case_documents(), clashing=True)
    stream = DedupStream(
        spark, str(tmp_path / "documents.parquet"), str(tmp_path / "state")
    )
    expected = list(brute_force(make_edge_case_documents()))
    assert decisions(stream.catch_up()) == to_multiset(expected)
    deduplicated = stream.kept_documents()
    assert deduplicated.columns[5:] == CONFLICTING_COLUMNS
    assert to_multiset(deduplicated.select("doc_id").collect()) == to_multiset(
        row[:1] for row in expected if row[3]
    )
