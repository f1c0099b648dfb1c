"""Feature preprocessing: standardization for mixed units and PCA for dimensionality reduction."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.functions.vectors import aggregate_per_dimension, sql_array, sql_double
from evenmeans.operators.assign import with_vector_columns
from evenmeans.operators.blocks import Block, PointBlocks
from evenmeans.operators.lloyd import ScopedCenters, compute_moments
from evenmeans.sources.centers import MAX_CENTER_VALUES


@dataclass(frozen=True)
class Standardizer:
    """Per-feature mean and population standard deviation. Both are NaN for empty input."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, dims: int) -> "Standardizer":
        agg_names = ("avg", "stddev_pop", "min", "max")
        row = points.agg(
            *(aggregate_per_dimension(name, "features", dims) for name in agg_names)
        ).first()
        mean, stddev, minimum, maximum = np.array(row, dtype=np.float64)
        # Rounding error can give a constant feature a tiny nonzero stddev, inflating its z-scores.
        is_constant = minimum == maximum
        return cls(
            np.where(is_constant, minimum, mean), np.where(is_constant, 0.0, stddev)
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Replace the features with their z-scores. Constant features map to 0."""
        z_scores = (
            (
                f"(features[{dim}] - {sql_double(mean)}) / {sql_double(scale)}"
                if scale > 0
                else "0D"
            )
            for dim, (mean, scale) in enumerate(zip(self.mean, self.deviation))
        )
        return points.withColumn("features", sql_array(z_scores))

    def restore(self, centers: np.ndarray) -> np.ndarray:
        """Convert standardized centers back to the original units."""
        return self.mean + centers * self.deviation


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model: the feature mean and the top principal components, stored as columns."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, dims: int, keep: int) -> "PrincipalAxes":
        """Fit `keep` components in two passes: one for the mean, one for the D x D scatter matrix."""
        if dims * dims > MAX_CENTER_VALUES:
            raise ValueError(
                f"the scatter matrix of {dims} dimensions is too large to decompose"
            )
        blocks = PointBlocks.of(points)
        (moments,) = compute_moments(
            blocks, [ScopedCenters(np.zeros((1, dims)))], groups=()
        )
        mean = moments.mean[0, 0]

        def compute_partial_scatter(
            partition: Iterator[Block],
        ) -> Iterator[pa.RecordBatch]:
            products = np.zeros((dims, dims))
            for block in partition:
                centered = block.points - mean
                products += centered.T @ centered
            yield pa.record_batch(
                {"entry": np.arange(dims * dims), "product": products.ravel()}
            )

        partial_sums = blocks.summarize(
            compute_partial_scatter, "entry bigint, product double"
        )
        totals = (
            partial_sums.groupBy("entry")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
        scatter = np.zeros(dims * dims)
        scatter[totals["entry"].to_numpy()] = totals["product"].to_numpy()
        eigenvectors = np.linalg.eigh(scatter.reshape(dims, dims)).eigenvectors
        return cls(mean, np.ascontiguousarray(eigenvectors[:, ::-1][:, :keep]))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Center the vectors and project them onto the principal components."""
        return (vectors - self.mean) @ self.directions

    def apply(self, points: DataFrame) -> DataFrame:
        """Replace features with their projections and add `lost`, the squared reconstruction error."""

        def project_batch(batch: np.ndarray) -> list[np.ndarray]:
            projected = self.project(batch)
            residual = batch - self.mean - projected @ self.directions.T
            return [projected, np.square(residual).sum(axis=1)]

        schema = "features array<double>, lost double"
        return with_vector_columns(points, len(self.mean), project_batch, schema)
