"""PCA whitening for embeddings: project onto the top principal components and scale each to unit variance.

The first pass over the vectors computes the mean, and the second computes the cross products of the centred vectors,
so a large mean causes no loss of precision. Only the aggregated sums are collected, so the driver's work depends only
on the number of dimensions. The projection matrix is broadcast, and applying it requires no shuffle.

A vector is valid if it has the model's number of dimensions and all its values are finite. Invalid vectors, such as
null or empty ones, are excluded from the statistics and transformed to null. Rows are not deduplicated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import lengths_to_offsets
from coldtrail.llm.batches import sum_arrays
from coldtrail.llm.eigenpairs import leading_eigenpairs

#: Limits the covariance matrix (per task and on the driver) and the broadcast projection matrix to 128 MB each.
MAX_DIMENSIONS = 4096
# Larger values are treated as infinite, because their sum of squares could overflow.
_MAX_ABS_VALUE = 1e140
# Variances below this fraction of the largest variance are rounding noise, which whitening would only amplify.
_NOISE_FLOOR = 1e-13


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        vector_col: str = "embedding",
        dimensions: int | None = None,
    ) -> "Moments":
        """Compute the moments of the valid vectors.

        ``dimensions`` defaults to the most common length among the finite vectors, with ties going to the larger one.
        """
        vectors = rows.select(_as_doubles(vector_col).alias("vector"))
        n_dims = _most_common_dimension(vectors) if dimensions is None else dimensions
        if n_dims > MAX_DIMENSIONS:
            raise ValueError(
                f"vectors have {n_dims} dimensions, and at most {MAX_DIMENSIONS} are supported"
            )

        def compute_gram_rows(centre: np.ndarray, n_rows: int) -> np.ndarray:
            """Return the first ``n_rows`` of the Gram matrix ``A'A``, where a row of ``A`` is ``[1, vector - centre]``."""

            def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
                augmented = np.insert(
                    _filter_valid_vectors(batch["vector"], n_dims)[1] - centre,
                    0,
                    1.0,
                    axis=1,
                )
                acc += augmented[:, :n_rows].T @ augmented

            return sum_arrays(vectors, (n_rows, n_dims + 1), accumulate)

        sums = compute_gram_rows(np.zeros(n_dims), 1)[0] if n_dims else np.zeros(1)
        if not (count := int(sums[0])):
            return cls(0, np.zeros(n_dims), np.zeros((n_dims, n_dims)))
        centre = sums[1:] / count
        gram = compute_gram_rows(centre, n_dims + 1) / count
        # Correct for the rounding error between the first-pass mean and the true mean.
        residual = gram[0, 1:]
        return cls(
            count,
            centre + residual,
            (gram + gram.T)[1:, 1:] / 2 - np.outer(residual, residual),
        )


@dataclass(frozen=True)
class Whitening:
    moments: Moments
    #: The largest eigenvalues of the covariance matrix in descending order, and their unit eigenvectors as columns.
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        n_components: int,
        *,
        vector_col: str = "embedding",
        dimensions: int | None = None,
    ) -> "Whitening":
        """Fit the top principal components of the vectors.

        The model has fewer than ``n_components`` if the covariance has a lower rank, and none if the input is empty or
        all vectors are identical. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
        """
        moments = Moments.of(rows, vector_col, dimensions)
        variances, components = leading_eigenpairs(moments.covariance, n_components)
        noise_threshold = max(
            _NOISE_FLOOR * variances.max(initial=0),
            np.square(np.spacing(moments.mean)).sum(),
        )
        return cls(
            moments,
            variances[variances > noise_threshold],
            components[:, variances > noise_threshold],
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(
        self,
        rows: DataFrame,
        *,
        vector_col: str = "embedding",
        output_col: str = "whitened",
    ) -> DataFrame:
        """Add an array column with each centred vector projected onto the components and scaled to unit variance."""
        scaled_components = self.components / np.sqrt(self.variances)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(
            (self.moments.mean, scaled_components)
        )

        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            mean, projection = broadcast_model.value
            for vectors in batches:
                is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
                offsets = pa.array(
                    lengths_to_offsets(is_valid * projection.shape[1]), pa.int32()
                )
                yield pa.ListArray.from_arrays(
                    offsets,
                    ((matrix - mean) @ projection).ravel(),
                    mask=pa.array(~is_valid),
                )

        return rows.withColumn(
            output_col, F.arrow_udf(project, "ARRAY<DOUBLE>")(_as_doubles(vector_col))
        )

    def identity_error(
        self, whitened_df: DataFrame, whitened_col: str = "whitened"
    ) -> float:
        """Return the maximum absolute difference between the covariance of whitened rows and the identity matrix.

        On the training data this is only rounding error; on other data it measures drift.
        """
        n_dims = len(self.variances)
        return float(
            np.abs(
                Moments.of(whitened_df, whitened_col, n_dims).covariance
                - np.eye(n_dims)
            ).max(initial=0)
        )


def _as_doubles(vector_col: str) -> Column:
    return F.col(vector_col).cast("ARRAY<DOUBLE>")


def _most_common_dimension(vectors: DataFrame) -> int:
    finite_df = vectors.where(
        F.forall("vector", lambda x: F.abs(x) <= _MAX_ABS_VALUE)
        & (F.size("vector") > 0)
    )
    top_row = (
        finite_df.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), F.desc("size"))
        .first()
    )
    return top_row["size"] if top_row else 0


def _filter_valid_vectors(
    vectors: pa.Array, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask of the valid vectors and a matrix with those vectors as rows."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == (n_dims or -1)
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), n_dims)
    )
    is_finite = (np.abs(matrix) <= _MAX_ABS_VALUE).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]
