"""Executor-side helpers for Arrow/NumPy conversion and reducing batches by key."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

MALFORMED_VECTORS_MESSAGE = (
    "features must be finite vectors of one width; filter them with keep_valid()"
)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dims: int | None = None
) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per vector.

    Null, ragged or non-finite vectors raise `ValueError` rather than corrupting results.
    `dims` defaults to the length of the first vector.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if len(vectors) == 0:
        return np.empty((0, dims or 0))
    widths = np.diff(vectors.offsets.to_numpy())
    width = int(widths[0]) if dims is None else dims
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    if vectors.null_count or (widths != width).any() or not np.isfinite(values).all():
        raise ValueError(MALFORMED_VECTORS_MESSAGE)
    return values.reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an `array<double>` column."""
    n_rows, dims = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * dims
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.float64()))


def factorize_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct key and the integer key code of each row."""
    codes = np.zeros(batch.num_rows, np.int64)
    for key in keys:
        encoded = batch[key].dictionary_encode(null_encoding="encode")
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    return np.unique(codes, return_index=True, return_inverse=True)[1:]


def reduce_batches(
    batches: Iterable[pa.RecordBatch],
    reducer: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally reduce a task's batches. `reducer` must accept its own output as input.

    It runs whenever pending rows outnumber the rows in its last result, so total work stays linear
    regardless of the result size.
    """
    buffer, n_reduced, n_pending = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_pending += batch.num_rows
        if n_pending > n_reduced:
            buffer = [reducer(pa.concat_batches(buffer))]
            n_reduced, n_pending = buffer[0].num_rows, 0
    if n_reduced:
        yield reducer(pa.concat_batches(buffer)) if n_pending else buffer[0]
