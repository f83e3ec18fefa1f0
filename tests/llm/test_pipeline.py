from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from fleetvitals.storage import workspace
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    document,
    make_dataframe,
    make_edge_case_documents,
    prose,
    write,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA
from tests.llm.test_sharding import get_shard_sizes
from tests.llm.test_toxicity import LABEL_SCHEMA

CLEAN_DOCUMENTS = [document(n, prose(n, 80), f"source {n % 3}") for n in range(60)]

# Synthetic documents, one for each filtering stage to drop, in stage order.
INJECTED_DOCUMENTS = [
    document(100, f"{prose(100, 40)} you stupid idiot and moron"),
    document(101, f"{prose(5, 80)} and more"),
    document(102, f"{prose(102, 30)} {prose('quiz', 15).upper()} {prose(103, 30)}"),
]


@pytest.fixture
def folder(tmp_path):
    write(tmp_path / "documents.parquet", CLEAN_DOCUMENTS + INJECTED_DOCUMENTS)
    write(tmp_path / "labels.parquet", [(n, 0) for n in range(20)], LABEL_SCHEMA)
    write(tmp_path / "benchmark.parquet", [(0, prose("quiz", 30))], BENCHMARK_SCHEMA)
    return str(tmp_path)


def test_each_stage_produces_expected_output_with_edge_case_rows(
    spark, folder, tmp_path
):
    docs = input_docs = make_dataframe(
        spark,
        CLEAN_DOCUMENTS + INJECTED_DOCUMENTS + make_edge_case_documents(),
        clashing=True,
    )
    ids_by_stage = [{row.doc_id for row in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [{100}, {101}, {102}]
    assert ids_by_stage[5] == ids_by_stage[4] <= ids_by_stage[3]
    assert docs.filter("doc_id < 60").count() == 3 * len(CLEAN_DOCUMENTS)


def test_end_to_end_run_produces_shards_with_target_source_mix(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert result.columns == [*DOCUMENT_SCHEMA.names, "size", "shard", "slot"]
    assert {row[:5] for row in rows} <= set(CLEAN_DOCUMENTS) and len(
        get_shard_sizes(rows)
    ) == 8
    source_counts = [sum(row.source == f"source {n}" for row in rows) for n in range(3)]
    assert source_counts == pytest.approx([37.5, 15, 7.5], abs=0.5)


def test_result_is_unchanged_with_broadcast_disabled(spark, folder, monkeypatch):
    expected = to_multiset(corpus_pipeline.run(spark, folder).collect())
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", -1)
    assert to_multiset(corpus_pipeline.run(spark, folder).collect()) == expected


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, folder, monkeypatch
):
    input_files, existing_inputs_by_stage = [], []

    def passthrough_stage(spark, docs, folder):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        existing_inputs_by_stage.append(
            [n for n, file in enumerate(input_files) if file.exists()]
        )
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass on", passthrough_stage)] * 4)
    assert to_multiset(corpus_pipeline.run(spark, folder).collect()) == to_multiset(
        CLEAN_DOCUMENTS + INJECTED_DOCUMENTS
    )
    assert existing_inputs_by_stage == [[0], [0, 1], [0, 2], [0, 3]]
    assert [file.exists() for file in input_files] == [True, False, False, False]


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_dataframe(spark, []), folder).collect() == []
