from collections import Counter
from types import SimpleNamespace

import pytest

from fleetvitals.storage.tables import BatchTable, replace_table, append_to_quarantine
from fleetvitals.storage.versioned import VersionedTable
from fleetvitals.storage.workspace import materialize, shared_folder
from tests.compare import column

ID_SCHEMA = {"id": "bigint"}


def test_materialize_writes_to_session_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_replace_table_only_overwrites_tables_written_by_library(spark, tmp_path):
    replace_table(spark.range(3), f"{tmp_path}/numbers")
    assert column(replace_table(spark.range(1), f"{tmp_path}/numbers"), "id") == [0]
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), f"{tmp_path}/notes")
    assert (tmp_path / "notes" / "keep.txt").read_text() == "mine"


def test_quarantine_append_is_idempotent_and_preserves_duplicates_and_nulls(
    spark, tmp_path
):
    path = f"{tmp_path}/rejected"
    # The first two rows have the same hash because Spark skips nulls when hashing.
    row = ("a", None)
    swapped_row = (None, "a")
    null_row = (None, None)
    for rows in ([row, null_row], [], [row, row, swapped_row, null_row], [swapped_row]):
        append_to_quarantine(
            spark.createDataFrame(rows, "name string, reason string"), path
        )
    row_counts = Counter(map(tuple, spark.read.parquet(path).collect()))
    assert row_counts == {row: 2, swapped_row: 1, null_row: 1}


def test_version_can_be_recomputed_from_previous_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    for version in (0, 3, 3, 4, 9, 9):
        versioned_table.write(
            versioned_table.read(before=version).union(
                spark.range(version, version + 1)
            ),
            version,
        )
    assert versioned_table.version() == 9
    assert sorted(column(versioned_table.read(), "id")) == [0, 3, 4, 9]


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    versioned_table.write(spark.range(2), 0)
    with pytest.raises(Exception, match="lost power"):
        versioned_table.write(
            spark.range(1).selectExpr("bigint(raise_error('lost power')) AS id"), 1
        )
    assert (versioned_table.version(), versioned_table.read().count()) == (0, 2)


def test_batch_write_is_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), ID_SCHEMA)
    for batch_id in (0, 1, 1):
        batch_table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(column(batch_table.read(), "id")) == [0, 1]
