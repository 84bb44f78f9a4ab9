"""Distributed mean and covariance of a vector column.

The mean is computed first and the vectors are centred before multiplication, so a large offset causes no precision
loss. Each task aggregates its rows into one partial matrix. The partial matrices are summed chunk by chunk in a
shuffle, so only the total is collected to the driver, regardless of the number of tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskmeter.llm.batches import Batches, map_batches

_CHUNK_ENTRIES = 1 << 10
_CHUNK_SCHEMA = "start long, sums binary"


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(vectors_df: DataFrame, width: int) -> Moments:
    """Compute the moments of a single-column DataFrame of finite vectors of length `width`. Empty input gives zeros."""
    totals = _sum_terms(
        vectors_df,
        width,
        lambda block: np.append(block.sum(axis=0), len(block)),
        width + 1,
    )
    count = int(totals[-1])
    mean = totals[:-1] / max(count, 1)

    def compute_scatter_matrix(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return (centred.T @ centred).ravel()

    return Moments(
        count,
        mean,
        _sum_terms(vectors_df, width, compute_scatter_matrix, width**2).reshape(
            width, width
        )
        / max(count, 1),
    )


def vectors_to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix, mapping null entries to NaN."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), width)
    )


def _sum_terms(
    vectors_df: DataFrame,
    width: int,
    compute_terms: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    def compute_partial_sums(batches: Batches) -> Batches:
        total = np.zeros(size)
        for batch in batches:
            total += compute_terms(vectors_to_matrix(batch[0], width))
        starts = range(0, size, _CHUNK_ENTRIES)
        chunks = [total[start : start + _CHUNK_ENTRIES].tobytes() for start in starts]
        yield pa.record_batch({"start": list(starts), "sums": chunks})

    chunks_df = (
        map_batches(vectors_df, compute_partial_sums, _CHUNK_SCHEMA)
        .groupBy("start")
        .applyInArrow(_sum_chunks, _CHUNK_SCHEMA)
    )
    total = np.zeros(size)
    for start, sums in chunks_df.collect():
        total[start : start + _CHUNK_ENTRIES] = np.frombuffer(sums)
    return total


def _sum_chunks(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(chunk) for batch in batches for chunk in batch["sums"].to_pylist()
    )
    yield pa.record_batch({"start": [key[0].as_py()], "sums": [total.tobytes()]})
