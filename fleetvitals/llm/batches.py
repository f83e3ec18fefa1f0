"""Run this package's Python code on executors over size-bounded Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetvitals.storage import files
from fleetvitals.storage.workspace import scratch_folder

Batches = Iterable[pa.RecordBatch]

# Bytes of text processed at a time. Intermediate NumPy arrays are tens of times larger.
SLICE_BYTES = 1024 * 1024

# Caps the rows per slice for very short texts, since intermediate arrays also grow with row count.
_ROW_OVERHEAD_BYTES = 128

# Both the executor and its Python worker hold each batch off-heap, and Spark's default allows up
# to 64 MB per batch when texts are long.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = "7m"

_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_to = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library importable on executors."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` that each contain about ``SLICE_BYTES`` of ``column``."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, column)), schema
    )


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``column``. Oversized rows are yielded alone."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, stop in split_ranges_by_size(row_sizes, max_bytes):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges that sum to at most ``limit`` or contain a single item."""
    offsets = compute_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def compute_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened element's parent index and position in its parent."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - compute_offsets(sizes)[parent_indices],
    )


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _DEFAULT_BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _shipped_to:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _sources(resources.files(_PACKAGE_NAME), _PACKAGE_NAME):
            archive.writestr(name, source)
    path = f"{scratch_folder(spark)}/{_PACKAGE_NAME}-sources.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_to.add(sc)


def _sources(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
