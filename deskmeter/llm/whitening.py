"""PCA whitening of embeddings: centre them, project them onto the principal axes and scale to unit variance.

Spark aggregates the covariance matrix. Its eigenvectors are computed in single precision and refined to double
precision, because whitening amplifies errors most in the low-variance directions. Projection is map-only.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size, struct

from deskmeter.llm.batches import map_column
from deskmeter.llm.covariance import vectors_to_matrix, compute_moments
from deskmeter.llm.eigen_refinement import compute_refined_eigenpairs

# Maximum supported vector dimension. At this size, the covariance matrix and the broadcast model each take 128 MiB.
MAX_DIMENSIONS = 4096

# Variances below this fraction of the total variance are treated as rounding noise.
_MIN_VARIANCE_RATIO = 1e-13


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to `count` vectors: their `mean` and principal `axes` (as columns), by descending `variances`."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def whitened(self, spark: SparkSession, vectors: Column) -> Column:
        """Project each vector onto the principal axes and scale to unit variance.

        The result is null if the vector is null, does not match the fitted dimension, or has a null or non-finite
        element. Rows are transformed independently, so duplicates are preserved and empty input gives empty output.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.mean, self.axes / np.sqrt(self.variances))
        )
        return map_column(
            spark,
            vectors,
            lambda batch: _project(batch, *broadcast_model.value),
            "array<double>",
        )

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Replace the vectors in `column` with their `whitened` values. Other columns are unchanged."""
        return df.withColumn(column, self.whitened(df.sparkSession, col(column)))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute elementwise difference between the whitened covariance and the identity matrix.

        This measures numerical precision on the training data and drift on other data. Rows that cannot be whitened
        are excluded. Returns 0 if the model has no axes.
        """
        rank = len(self.variances)
        if not rank:
            return 0.0
        whitened = self.transform(
            df.where(_is_valid_vector(column, len(self.mean))).select(column), column
        )
        return float(
            np.abs(compute_moments(whitened, rank).covariance - np.eye(rank)).max()
        )


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model to the valid vectors in `column`, keeping the top `components` axes (all by default).

    Vectors are excluded if they are null or empty, have a null or non-finite element, or do not have the most common
    dimension (ties go to the larger). Vectors are not deduplicated. Axes with equal variance have arbitrary
    orientation. Zero-variance axes cannot be scaled and are dropped, so fewer than two distinct vectors give no axes.
    """
    vectors = df.select(col(column).alias("vector"))
    width_counts = (
        vectors.where(_is_valid_vector("vector"))
        .groupBy(size("vector").alias("width"))
        .count()
    )
    width = width_counts.agg(F.max(struct("count", "width"))["width"]).first()[0]
    if width is None:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    if width > MAX_DIMENSIONS:
        raise ValueError(f"vectors of {width} entries are wider than {MAX_DIMENSIONS}")
    moments = compute_moments(vectors.where(_is_valid_vector("vector", width)), width)
    variances, axes = compute_refined_eigenpairs(moments.covariance)
    total_variance = float(moments.covariance.trace())
    # Allow for rounding error in the mean, which gives even identical vectors a nonzero variance.
    noise_floor = _MIN_VARIANCE_RATIO * total_variance + float(
        np.sum((_MIN_VARIANCE_RATIO * moments.mean) ** 2)
    )
    axis_indices = np.flatnonzero(variances > noise_floor)[:components]
    return WhiteningModel(
        moments.count,
        moments.mean,
        axes[:, axis_indices],
        variances[axis_indices],
        total_variance,
    )


def _is_valid_vector(column: str, width: int | None = None) -> Column:
    """Check vector size and finiteness. Spark sorts NaN above infinity, so one comparison excludes both."""
    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return (size(column) > 0 if width is None else size(column) == width) & is_finite


def _project(
    vectors: pa.ListArray, mean: np.ndarray, projection: np.ndarray
) -> pa.ListArray:
    width, rank = projection.shape
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == width
    matrix = vectors_to_matrix(vectors.filter(is_valid), width)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    offsets = np.cumulative_sum(is_valid * rank, include_initial=True)
    return pa.ListArray.from_arrays(
        offsets,
        ((matrix[is_finite] - mean) @ projection).ravel(),
        mask=pa.array(~is_valid),
    )
