"""Substring deduplication: use recompression to remove passages found in an earlier document.

Two rounds of hash matching across the corpus find every duplicate window:

1. Texts are recompressed. A high-level symbol that also occurs in an earlier document confirms all
   windows inside it as duplicates. Each window also has an anchor, a low-level symbol with its
   context, which a duplicate must share with another document. About five windows share an anchor.
2. Unconfirmed windows with a shared anchor are hashed in full and matched. These cover short
   duplicates, as well as the symbol boundaries and ends of long ones.

Hashes that confirm a duplicate have 128 bits. Each task matches its hashes locally before the
shuffle to limit skew: even if a third of all documents share a passage, only the entries of the
earliest one in each buffer go to its bucket. Texts are shuffled once, to join with the matches from
both rounds.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.llm.recompression import (
    anchor_length,
    hash_passages,
    recompress,
    hash_words,
)
from evenmeans.llm.texts import (
    Words,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    sums,
)
from evenmeans.sources.folders import checkpoint

# Approximate amount of input text per hash bucket.
BYTES_PER_BUCKET = 4 << 20
# A task buffers about this many entries, matches them locally, and shuffles the rest.
ENTRIES_PER_LOT = 500_000

# A span is `count` consecutive windows starting at word `first`, in the row with this id and text.
_SPAN_TYPES = {
    "doc": np.int64,
    "text_hash": np.int64,
    "first": np.int32,
    "count": np.int32,
}
_BLOCKS = "proves boolean, matched boolean, bucket bigint, " + ", ".join(
    f"{column} binary" for column in ("names", *_SPAN_TYPES)
)
_FINDINGS = "proves boolean, doc bigint, text_hash bigint, first int, count int"
_RESULT = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, length: bigint>>"
)
_LAST_ID = 2**63 - 1

Spans = dict[str, np.ndarray]
# Hashed spans: whether a hash match confirms a duplicate, the hashes, and the spans.
Entries = tuple[bool, np.ndarray, Spans]


def _filter_spans(spans: Spans, mask: np.ndarray) -> Spans:
    return {column: values[mask] for column, values in spans.items()}


def _flag_duplicates(
    names: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of entries whose hash occurs in an earlier document, and in any other one."""
    order = np.argsort(names[:, 0])
    sorted_hashes = names.take(order, axis=0)
    starts = np.flatnonzero(
        np.append(True, (sorted_hashes[1:] != sorted_hashes[:-1]).any(axis=1))
    )
    group_ids = np.empty(len(order), np.intp)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    min_ids, max_ids = (
        op.reduceat(doc_ids[order], starts) for op in (np.minimum, np.maximum)
    )
    return min_ids[group_ids] < doc_ids, (min_ids < max_ids)[group_ids]


def _build_shuffle_blocks(
    entries: Iterator[Entries], buckets: int
) -> Iterator[pa.RecordBatch]:
    buffers: dict[bool, list[Spans]] = {True: [], False: []}
    for proves, hashes, spans in entries:
        if len(hashes):
            buffers[proves].append({"names": hashes, **spans})
        if sum(len(part["names"]) for part in buffers[proves]) >= ENTRIES_PER_LOT:
            yield from _flush_buffer(buffers[proves], proves, buckets)
    for proves, buffer in buffers.items():
        if buffer:
            yield from _flush_buffer(buffer, proves, buckets)


def _flush_buffer(
    buffer: list[Spans], proves: bool, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Drain the buffer, match its entries locally, and pack the rest into one row per bucket."""
    spans = {
        column: np.concatenate([part[column] for part in buffer])
        for column in buffer[0]
    }
    hashes = spans.pop("names")
    buffer.clear()
    is_duplicate, is_shared = _flag_duplicates(hashes, spans["doc"])
    matched = _filter_spans(spans, is_duplicate if proves else is_shared)
    match_bucket = (matched["doc"] ^ matched["text_hash"]) % buckets
    yield _pack_entries(
        proves,
        True,
        match_bucket,
        {"names": np.zeros(len(match_bucket), np.uint8), **matched},
    )

    # Anchors only generate candidates, so a 32-bit hash plus the bucket is a sufficient key.
    keys = hashes.view("V16")[:, 0] if proves else hashes[:, 0].astype(np.uint32)
    bucket = (hashes[~is_duplicate, 1] % np.uint64(buckets)).astype(np.int64)
    yield _pack_entries(
        proves, False, bucket, _filter_spans({"names": keys, **spans}, ~is_duplicate)
    )


def _pack_entries(
    proves: bool, matched: bool, bucket: np.ndarray, entries: Spans
) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    bucket_ids, sizes = np.unique(bucket, return_counts=True)
    flags = {
        "proves": np.full(len(bucket_ids), proves),
        "matched": np.full(len(bucket_ids), matched),
    }
    columns = {
        name: binary_array(values[order], lengths_to_offsets(sizes))
        for name, values in entries.items()
    }
    return pa.record_batch({**flags, "bucket": bucket_ids, **columns})


def _match_bucket(blocks: pa.Table) -> pa.Table:
    kinds = product((True, False), repeat=2)
    return pa.concat_tables(
        _match_kind(blocks, proves, matched) for proves, matched in kinds
    )


def _match_kind(blocks: pa.Table, proves: bool, matched: bool) -> pa.Table:
    mask = (blocks["proves"].to_numpy() == proves) & (
        blocks["matched"].to_numpy() == matched
    )

    def unpack_column(column: str, dtype: type) -> np.ndarray:
        return flatten_bytes(blocks[column].filter(mask).combine_chunks())[0].view(
            dtype
        )

    spans = {
        column: unpack_column(column, dtype) for column, dtype in _SPAN_TYPES.items()
    }
    if mask.any() and not matched:
        hashes = unpack_column("names", np.uint64 if proves else np.uint32)
        is_duplicate, is_shared = _flag_duplicates(
            hashes.reshape(len(spans["doc"]), -1), spans["doc"]
        )
        spans = _filter_spans(spans, is_duplicate if proves else is_shared)
    return pa.table({"proves": np.full(len(spans["doc"]), proves), **spans})


def _find_matches(
    rows: DataFrame,
    name: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
    buckets: int,
) -> DataFrame:
    """Run one matching round and return the `proven` spans and `candidates` per matched `row`."""
    blocks = rows.mapInArrow(
        lambda batches: _build_shuffle_blocks(name(batches), buckets), _BLOCKS
    )
    spans = blocks.groupBy("bucket").applyInArrow(_match_bucket, _FINDINGS)
    # Pack each span into one integer to keep the collected arrays small.
    packed_span = F.shiftleft(F.col("first").cast("bigint"), 32) + F.col("count")
    return spans.groupBy(F.struct("doc", "text_hash").alias("row")).agg(
        F.collect_set(F.when(F.col("proves"), packed_span)).alias("proven"),
        F.collect_set(F.when(~F.col("proves"), packed_span)).alias("candidates"),
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.subtract.at(depth, ends, np.int32(1))
    return np.cumsum(depth, out=depth)[:-1] > 0


@dataclass(frozen=True)
class _Texts:
    """An executor-side batch of rows and their words, indexed consecutively across rows."""

    rows: pa.RecordBatch
    words: Words

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Texts"]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield cls(batch[row_slice], Words.of(batch["text"][row_slice]))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, positions, side="right") - 1

    def spans(self, first_words: np.ndarray, counts: np.ndarray) -> Spans:
        row_indices = self.owners(first_words)
        doc_ids, hashes = (
            field.to_numpy()[row_indices] for field in self.rows["row"].flatten()
        )
        arrays = (
            doc_ids,
            hashes,
            first_words - self.words.offsets[row_indices],
            counts,
        )
        columns = zip(_SPAN_TYPES.items(), arrays, strict=True)
        return {column: values.astype(dtype) for (column, dtype), values in columns}

    def marked(self, column: str, reach: int = 0) -> np.ndarray:
        """Return a mask of the window starts in a span column and the `reach` words after each."""
        spans = self.rows[column].flatten().to_numpy()
        counts = self.rows[column].value_lengths().fill_null(0).to_numpy()
        starts = np.repeat(self.words.offsets[:-1], counts) + (spans >> 32)
        return _coverage_mask(
            len(self.words), starts, starts + (spans & 0xFFFFFFFF) + reach
        )


def _hash_symbols(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    for texts in _Texts.each(batches):
        offsets = texts.words.offsets
        windows = concat_ranges(
            offsets[:-1], np.maximum(texts.words.counts - window + 1, 0)
        )
        if not len(windows):
            continue
        word_hashes = hash_words(texts.words)
        symbols, anchors = recompress(word_hashes, offsets, window)

        num_windows = np.diff(symbols.bounds) - window + 1
        spans = texts.spans(
            symbols.bounds[:-1][num_windows > 0], num_windows[num_windows > 0]
        )
        yield True, symbols.names[num_windows > 0], spans

        anchors = anchors[windows]
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        spans = texts.spans(
            windows[run_starts], np.diff(run_starts, append=len(windows))
        )
        yield False, hash_passages(
            word_hashes, anchors[run_starts], anchor_length(window)
        ), spans


def _hash_candidates(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Entries]:
    # Skip confirmed duplicates: they are never a first occurrence, so no match depends on them.
    for texts in _Texts.each(batches):
        windows = np.flatnonzero(texts.marked("candidates") & ~texts.marked("proven"))
        hashes = hash_passages(hash_words(texts.words), windows, window)
        yield True, hashes, texts.spans(windows, np.ones_like(windows))


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in _Texts.each(batches):
        words, removed = texts.words, texts.marked("proven", reach=window - 1)
        in_run = np.concatenate([[False], removed[:-1] & removed[1:], [False]])[
            : len(words) + 1
        ]
        in_run[words.offsets] = False
        first_words, last_words = (
            np.flatnonzero(removed & ~mask) for mask in (in_run[:-1], in_run[1:])
        )
        row_indices = texts.owners(first_words)

        next_word_starts = np.append(words.starts, len(words.data))[last_words + 1]
        byte_starts = words.starts[first_words]
        byte_ends = np.minimum(next_word_starts, words.byte_offsets[row_indices + 1])
        passage_offsets = np.searchsorted(first_words, words.offsets)
        deduped = binary_array(
            words.data[~_coverage_mask(len(words.data), byte_starts, byte_ends)],
            words.byte_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[passage_offsets],
        )
        passages = [
            first_words - words.offsets[row_indices],
            last_words - first_words + 1,
        ]
        passages = pa.StructArray.from_arrays(passages, ["start", "length"])
        yield pa.record_batch(
            {
                "doc_id": texts.rows["doc_id"],
                "text": pc.if_else(
                    texts.rows["text"].is_valid(), deduped.view(pa.string()), None
                ),
                "n_words": words.counts,
                "n_removed": sums(removed, words.offsets),
                "removed": pa.ListArray.from_arrays(
                    passage_offsets.astype(np.int32), passages
                ),
            }
        )


def remove_repeats(
    docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched on the original
    input, before any removal. Returns one row per input row: `doc_id`, `text` (without the removed
    words and their trailing whitespace), `n_words`, `n_removed`, and the `removed` passages as
    `start` and `length` in words.

    Null and empty texts, and those shorter than a window, are unchanged. Duplicates within one
    document or between rows with the same id are kept. Null ids sort last. An empty input returns
    no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    numeric_id = F.col(doc_id).cast("bigint")
    sort_key = F.coalesce(numeric_id, F.lit(_LAST_ID)).alias("doc")
    size = F.sum(F.octet_length(text)).alias("size")
    id_stats = docs.groupBy(sort_key).agg(F.count("*").alias("n"), size)
    max_rows_per_id, total_bytes = id_stats.agg(F.max("n"), F.sum("size")).first()
    # When ids are unique, a constant hash saves eight incompressible bytes per entry.
    text_hash = F.lit(0).cast("bigint") if max_rows_per_id == 1 else F.xxhash64(text)
    row_key = F.struct(sort_key, text_hash.alias("text_hash"))
    rows = docs.select(
        row_key.alias("row"), numeric_id.alias("doc_id"), F.col(text).alias("text")
    )
    buckets = (total_bytes or 0) // BYTES_PER_BUCKET + 1

    symbol_matches = checkpoint(
        _find_matches(rows, partial(_hash_symbols, window), buckets)
    )
    # There are five times as many windows as anchors, and all of them may be candidates.
    verified = _find_matches(
        rows.join(symbol_matches, "row"), partial(_hash_candidates, window), 5 * buckets
    )

    proven = F.flatten(F.collect_list("proven")).alias("proven")
    duplicates = symbol_matches.unionByName(verified).groupBy("row").agg(proven)
    return rows.join(duplicates, "row", "left").mapInArrow(
        partial(_remove_spans, window), _RESULT
    )
