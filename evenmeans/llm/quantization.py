"""An inverted file index with product-quantized residuals (IVF-PQ) for unit vectors.

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual is split
into subvectors, each stored as the one-byte index of its nearest codeword (Jegou, Douze and
Schmid, "Product Quantization for Nearest Neighbor Search", 2011).
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from evenmeans.llm.texts import lengths_to_offsets, concat_ranges

SUBSPACE_DIMS = 4
CODEWORDS = 256
# Number of pairs used to calibrate the probe count, built from up to as many held-out vectors.
CALIBRATION_PAIRS = 4096

_LLOYD_ITERATIONS = 8
_VECTORS_PER_CODEWORD = 24
_BATCH_ROWS = 1024


def normalize_vectors(vectors: pa.Array, dims: int) -> np.ndarray:
    """L2-normalize finite, nonzero vectors, then truncate or zero-pad them to `dims` dimensions.

    Truncation can only reduce distances, so it causes no false negatives in an index on the result.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    truncated_lengths = np.minimum(lengths, dims)
    matrix = np.zeros((len(lengths), dims))
    matrix[np.arange(dims) < truncated_lengths[:, None]] = values[
        concat_ranges(starts, truncated_lengths)
    ]
    return matrix


def _partial_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute squared distances from points to centers, omitting each point's squared norm."""
    distances = points @ (-2 * centers.T)
    distances += (centers * centers).sum(axis=1)
    return distances


def _nearest_center_indices(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [_partial_squared_distances(batch, centers).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centers = points[rng.permutation(len(points))[:k]]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_center_indices(points, centers)
        totals = np.zeros_like(centers)
        counts = np.bincount(labels, minlength=len(centers))
        np.add.at(totals, labels, points)
        centers[counts > 0] = totals[counts > 0] / counts[counts > 0, None]
    return centers


def _split_subspaces(residuals: np.ndarray) -> np.ndarray:
    """Split residuals into subvectors, returning an array with axes (subspace, row, dimension)."""
    return (
        residuals.reshape(len(residuals), -1, SUBSPACE_DIMS).transpose(1, 0, 2).copy()
    )


@dataclass(frozen=True)
class ProductIndex:
    """An IVF-PQ index: coarse centroids, per-subspace codebooks and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @property
    def dims(self) -> int:
        return self.centroids.shape[1]

    @classmethod
    def fit(
        cls,
        sample: pa.Array,
        num_lists: int,
        min_cosine: float,
        recall: float,
        seed: int,
        max_fit_rows: int | None = None,
    ) -> "ProductIndex":
        """Train on `sample` and calibrate the probe count to reach `recall` at `min_cosine`.

        Training vectors are closer to their centroids than unseen vectors and need fewer probes, so
        the end of the sample is held out for calibration. The sample must be in random order.
        """
        rng = np.random.default_rng(seed)
        median_dims = np.median(sample.value_lengths().to_numpy())
        points = normalize_vectors(
            sample, math.ceil(median_dims / SUBSPACE_DIMS) * SUBSPACE_DIMS
        )
        fit_rows = len(points) - min(CALIBRATION_PAIRS, len(points) // 4)
        train_points, held_out = np.split(
            points, [min(fit_rows, max_fit_rows or fit_rows)]
        )
        centroids = _fit_kmeans(train_points, num_lists, rng)
        codebook_sample = train_points[: CODEWORDS * _VECTORS_PER_CODEWORD]
        residuals = (
            codebook_sample
            - centroids[_nearest_center_indices(codebook_sample, centroids)]
        ).astype(np.float32)
        codebooks = np.stack(
            [
                _fit_kmeans(subvectors, CODEWORDS, rng)
                for subvectors in _split_subspaces(residuals)
            ]
        )
        index = cls(centroids, codebooks, len(centroids))
        if not len(held_out):
            return index
        return replace(
            index, probes=index._sufficient_probes(held_out, min_cosine, recall, rng)
        )

    def _sufficient_probes(
        self, points: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate the probe count needed to reach `recall` on synthetic pairs.

        Each pair is built by rotating a point toward another by the largest angle `cosine` allows.
        """
        anchors, directions = points[
            rng.integers(len(points), size=(2, CALIBRATION_PAIRS))
        ]
        orthogonal = directions + rng.normal(scale=1e-6, size=anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        rotated = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal

        def count_required_probes(
            queries: np.ndarray, targets: np.ndarray
        ) -> np.ndarray:
            distances = _partial_squared_distances(queries, self.centroids)
            target_distances = distances[
                np.arange(len(queries)),
                _nearest_center_indices(targets, self.centroids),
            ]
            return (distances <= target_distances[:, None]).sum(axis=1)

        required_probes = np.minimum(
            count_required_probes(anchors, rotated),
            count_required_probes(rotated, anchors),
        )
        return int(np.quantile(required_probes, recall, method="higher"))

    def probe(self, points: np.ndarray) -> np.ndarray:
        """Return the ids of the inverted lists to probe for each point, with its own list first."""
        distances = _partial_squared_distances(points, self.centroids)
        list_ids = np.argpartition(distances, self.probes - 1, axis=1)[:, : self.probes]
        order = np.take_along_axis(distances, list_ids, axis=1).argsort(axis=1)
        return np.take_along_axis(list_ids, order, axis=1)

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ codes within its inverted list and its L2 reconstruction error."""
        codes, squared_errors = [], np.zeros(len(points))
        for subvectors, codebook in zip(
            _split_subspaces(points - self.centroids[list_ids]), self.codebooks
        ):
            codes.append(_nearest_center_indices(subvectors, codebook))
            squared_errors += ((subvectors - codebook[codes[-1]]) ** 2).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_errors)

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors to each unquantized query.

        Uses asymmetric distance computation (ADC), with one table lookup per code.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T, strict=True
        ):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += (codebook * codebook).sum(axis=1, keepdims=True)
            distances += lookup_table[subspace_codes]
        return distances + (residuals * residuals).sum(axis=1)
