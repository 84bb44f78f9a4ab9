"""Helpers for running Python functions over Arrow batches on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deskmeter.workspace import resolve_hadoop_path, new_checkpoint_path

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONVERSION_CHUNK_ROWS = 256

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making sure the executors can import this library."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply `func` to each Arrow batch of a column. Only that column is sent to the Python worker."""
    _configure_session(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(apply, result_type)(column)


def map_column_partitions(
    spark: SparkSession,
    column: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Like `map_column`, but `func` receives all batches of a partition in order and may keep state across them."""
    _configure_session(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    return arrow_udf(apply, result_type).asNondeterministic()(column)


def map_text_slices(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply `func` to a text column in slices from `iter_text_slices`. Only that column is sent to the Python worker."""
    _configure_session(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in iter_text_slices(batch)]
        )

    return arrow_udf(apply, result_type)(column)


def map_values(
    spark: SparkSession, column: Column, func: Callable[[Any], Any], result_type: str
) -> Column:
    """Apply `func` to each value of a text column."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_text_slices(
        spark,
        column,
        lambda chunk: pa.array(map(func, iter_python_values(chunk)), arrow_type),
        result_type,
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each to bound memory usage. Individual texts are never split."""
    lengths = pc.binary_length(texts).to_numpy()
    return starmap(
        slice,
        pairwise(
            find_run_bounds((np.cumsum(lengths) - lengths) // target_bytes).tolist()
        ),
    )


def slice_batches(batches: Batches, max_rows: int) -> Batches:
    """Split the input into batches of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def iter_python_values(column: pa.Array) -> Iterator[Any]:
    """Yield a column's values as Python objects, converting in chunks to avoid holding two copies of a large batch."""
    for start in range(0, len(column), _CONVERSION_CHUNK_ROWS):
        yield from column.slice(start, _CONVERSION_CHUNK_ROWS).to_pylist()


def binary_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Convert a binary column of equal-length values to a matrix with one row per value."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def unpack_binary_array(
    column: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy view of a binary or string column's data, and the element offsets of its values."""
    _, offsets, data_buffer = column.buffers()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int32)
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
    items = np.frombuffer(memoryview(data_buffer)[offsets[0] : offsets[-1]], dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def pack_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data and element offsets. This is the inverse of `unpack_binary_array`."""
    byte_offsets = offsets.astype(np.int32) * items.itemsize
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(items)],
    )


def find_run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by `len(keys)`."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Call `func` with batches of complete groups and their `find_run_bounds` offsets. The caller must bound group size.

    Unlike `applyInArrow`, this makes one call per batch rather than per group, which suits millions of small groups.
    """

    def apply(batches: Batches) -> Batches:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch, find_run_bounds(batch[key].to_numpy()))

    return map_batches(df.repartition(key).sortWithinPartitions(key), apply, schema)


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch sorted input so that no group spans two batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_bounds(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending


def _configure_session(spark: SparkSession) -> None:
    """Default the Arrow batch size to `_SLICE_BYTES` and ship this library to the executors.

    Spark's default 64 MB batches would be held twice in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        fs, path = resolve_hadoop_path(
            spark, f"{new_checkpoint_path(spark, 'library')}.zip"
        )
        stream = fs.create(path, False)
        try:
            stream.write(_build_library_archive())
        finally:
            stream.close()
        fs.deleteOnExit(path)
        spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
        _shipped_contexts.add(spark.sparkContext)


def _build_library_archive() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
