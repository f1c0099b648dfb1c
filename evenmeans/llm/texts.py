"""Executor-side byte and word access for Arrow text columns, without per-word Python objects."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Tasks process about this much text at a time, so memory use scales with the longest single text.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with these lengths, plus the end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at `offsets`, given in elements."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or binary column whose rows start in the same `size`-byte chunk."""
    if len(column):
        _, offsets = flatten_bytes(column)
        starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
        yield from map(slice, starts, [*starts[1:], len(column)])


def byte_set(chars: str) -> bytes:
    """Build a 256-entry lookup table for `in_byte_set`."""
    return bytes(byte in chars.encode() for byte in range(256))


def in_byte_set(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a `byte_set`."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word i is `data[starts[i]:ends[i]]`.

    Text t starts at byte `byte_offsets[t]` and at word `offsets[t]`.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, boundary_fn=None) -> "Words":
        """Split on ASCII whitespace, and between any adjacent bytes flagged by `boundary_fn`."""
        data, byte_offsets = flatten_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, np.bool_)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        if boundary_fn is not None:
            continues_word[1:-1] &= ~boundary_fn(data)
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            byte_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        words = binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
