"""Encode text as token ids, using a tokenizer file from the `tokenizers` library.

Tokenization dominates the cost of packing, and most words in a corpus are repeats. If the tokenizer
handles words independently, each task therefore encodes a word once and caches its token ids.
"""

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenmeans.llm.texts import (
    Words,
    in_byte_set,
    binary_array,
    byte_set,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)

# A task clears its word cache once it exceeds this many entries.
MAX_REMEMBERED_WORDS = 600_000

# Pipeline steps of tokenizers that drop whitespace and split words from trailing punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_ALPHANUMERIC = byte_set(string.ascii_letters + string.digits)
_MARKS = ".,;:!?*#$%&"
_WORD_END_MARKS = byte_set(_MARKS)
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Encoding:
    """A serialized tokenizer and the end-of-text id appended to every text."""

    definition: str
    end_id: int
    dtype: np.dtype
    wordwise: bool
    ends_word: np.ndarray

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoding":
        """Load a tokenizer file on the driver. Its definition is serialized with the tasks."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        vocabulary = tokenizer.get_vocab()
        config = json.loads(definition)
        suffix = config["model"].get("end_of_word_suffix")
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        wordwise = (
            bool(suffix)
            and (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_SPLITTERS
            and set(added_token_chars).isdisjoint(_MARKS + string.whitespace)
        )
        ends_word = np.zeros(max(end_id, *vocabulary.values()) + 1, np.bool_)
        if wordwise:
            ends_word[
                [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
            ] = True
        dtype = np.dtype("<u2" if len(ends_word) <= 1 << 16 else "<u4")
        return cls(definition, end_id, dtype, wordwise, ends_word)

    def token_ids(self, text: Column | str) -> Column:
        """Return token ids plus `end_id` as the bytes of a `dtype` array. Treat null as empty."""

        @F.arrow_udf("binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = None
            for texts in batches:
                encoder = encoder or _Encoder(self)
                for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                    yield encoder.encode(texts[row_slice])

        return token_ids(text)


def _word_end_boundaries(data: np.ndarray) -> np.ndarray:
    return (
        in_byte_set(data, _ALPHANUMERIC)[:-1] & in_byte_set(data, _WORD_END_MARKS)[1:]
    )


class _Encoder:
    """Task-local tokenizer that caches token ids per word."""

    def __init__(self, encoding: Encoding):
        self._encoding = encoding
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._offsets = np.empty(0, self._encoding.dtype), np.zeros(
            1, np.int64
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self._encoding.wordwise:
            words = Words.of(texts, _word_end_boundaries)
            distinct, inverse = words.distinct()
            slots = self._recall(
                distinct.cast(pa.string()).to_numpy(zero_copy_only=False)
            )
            starts = self._offsets[slots]
            lengths = (self._offsets[slots + 1] - starts)[inverse]
            ids = self._ids[concat_ranges(starts[inverse], lengths)]
            offsets = lengths_to_offsets(lengths)[words.offsets]
        else:
            ids, lengths = self._encode_each(texts.fill_null("").to_pylist())
            offsets = lengths_to_offsets(lengths)
        terminated_ids = np.insert(ids, offsets[1:], self._encoding.end_id)
        return binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _recall(self, words: np.ndarray) -> np.ndarray:
        """Return the cache slots of distinct `words`, encoding and caching any misses."""
        if len(self._numbers) > MAX_REMEMBERED_WORDS:
            self._forget()
        slots = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            misses = misses[
                np.argsort(list(map(str.isalpha, words[misses])), kind="stable")
            ]
            slots[misses] = len(self._numbers) + np.arange(len(misses))
            self._numbers.update(
                zip(words[misses], slots[misses].tolist(), strict=True)
            )
            batches = np.split(
                words[misses], range(_WORDS_PER_CALL, len(misses), _WORDS_PER_CALL)
            )
            ids, lengths = zip(
                *(self._encode_words(batch.tolist()) for batch in batches), strict=True
            )
            end_offsets = len(self._ids) + np.cumsum(np.concatenate(lengths))
            self._ids = np.concatenate([self._ids, *ids])
            self._offsets = np.concatenate([self._offsets, end_offsets])
        return slots

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words. If all are alphabetic, join them for speed and split on word-end tokens."""
        if all(map(str.isalpha, words)):
            ids, _ = self._encode_each([" ".join(words)])
            word_ends = np.flatnonzero(self._encoding.ends_word[ids])
            if len(word_ends) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [item.ids for item in encoded]
        flat_ids = np.fromiter(chain.from_iterable(ids), self._encoding.dtype)
        return flat_ids, np.fromiter(map(len, ids), np.int64, len(ids))
