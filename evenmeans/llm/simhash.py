"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to find similar fingerprints.

A 64-bit fingerprint is split into three segments. If two fingerprints differ in at most four bits,
then by the pigeonhole principle either

- one segment is equal and one of the other two differs in at most two bits, or
- no segment is equal, and so each of the three differs in at most two bits.

Segments within two bits of each other share a Golay key. Fingerprints are therefore joined on one
segment and a Golay key of another, and on Golay keys of all three. This finds every matching pair
using join keys of 33 to 36 bits. Candidate pairs are then verified by Hamming distance.
"""

import math
from collections.abc import Iterator
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmeans.llm.columns import unwrap_rows, wrap_rows
from evenmeans.llm.components import merge_components, with_components
from evenmeans.llm.golay import INDEX_BITS, fuzzy_keys
from evenmeans.llm.joins import lookup_join
from evenmeans.llm.texts import Words, lengths_to_offsets, concat_ranges, slice_by_bytes
from evenmeans.sources.folders import checkpoint

MAX_DISTANCE = 4
HASH_SEED = 42
# Target number of join entries per shard. A shard skewed to over twice this size by similar
# fingerprints is split into blocks, and each pair of blocks is processed separately.
ENTRIES_PER_SHARD = 50_000

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Each join specifies the exact-match segment (or None for Golay keys of the first two), and the
# segment whose Golay keys form the join key suffix. Suffixes are generated after the shuffle.
_JOINS = (*permutations(range(3), 2), (None, 2))
_LEAD_BITS = 2 * INDEX_BITS
_ENTRIES_PER_FINGERPRINT = 34

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_SHINGLES_AT_ONCE = 1 << 16
_LINKS_AT_ONCE = 1 << 18


def _shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the number of shingles in each text."""
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(offsets[-1], np.bool_)
    is_word_byte[offsets[1:] - 1] = False
    normalized = np.full(offsets[-1], ord(" "), np.uint8)
    normalized[is_word_byte] = words.data[words.in_word]
    get_slice = normalized.tobytes().__getitem__

    widths = np.minimum(words.counts, size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, counts)] - 1
    hashes = np.empty(len(first_words), "<u8")
    for chunk_start in range(0, len(first_words), _SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
        shingles = map(
            get_slice, map(slice, starts[chunk].tolist(), ends[chunk].tolist())
        )
        digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        hashes[chunk] = np.fromiter(digests, np.uint64)
    return hashes, counts


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, counts = _shingle_hashes(Words.of(pc.ascii_lower(texts)), shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            bin_offsets + byte, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits.append(2 * (histograms @ _BYTE_BITS) > counts[:, None])
    return np.packbits(np.hstack(majority_bits), bitorder="little").view("<i8")


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint by a per-bit majority vote over its shingle hashes.

    A-Z are lowercased, and a shingle is `shingle_words` consecutive words joined by spaces.
    Repeated shingles count each time, and a tie gives a 0 bit. A text with fewer words is a single
    shingle. A text that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.array(_compute_fingerprints(texts[row_slice], shingle_words))

    return fingerprints(text)


def _split_segments(fingerprints: np.ndarray) -> np.ndarray:
    return np.stack(
        [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]
    )


def _build_join_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once per join key prefix, with the join index in the high bits."""
    for batch in batches:
        fingerprints = batch["node"].to_numpy()
        segments = _split_segments(fingerprints)
        for join_idx, (exact_segment, _) in enumerate(_JOINS):
            if exact_segment is None:
                row_idx, first = fuzzy_keys(segments[0])
                key_idx, second = fuzzy_keys(segments[1][row_idx])
                nodes = fingerprints[row_idx[key_idx]]
                prefixes = first[key_idx] << INDEX_BITS | second
            else:
                nodes = fingerprints
                prefixes = segments[exact_segment]
            prefixes = (prefixes | join_idx << _LEAD_BITS).astype(np.int32)
            yield pa.record_batch({"lead": prefixes, "node": nodes})


def _find_spanning_edges(max_distance: int, entries: pa.Table) -> pa.Table:
    """Self-join the entries, verify candidate pairs, and return a spanning forest of matches."""
    prefixes = entries["lead"].to_numpy().astype(np.int64)
    fingerprints = entries["node"].to_numpy()
    suffix_segments = np.array([segment for _, segment in _JOINS])[
        prefixes >> _LEAD_BITS
    ]
    row_idx, suffixes = fuzzy_keys(
        np.choose(suffix_segments, _split_segments(fingerprints))
    )
    keys = prefixes[row_idx] << INDEX_BITS | suffixes
    order = np.argsort(keys)
    nodes, inverse = np.unique(fingerprints, return_inverse=True)
    keys = np.append(keys[order], -1)
    node_idx = inverse[row_idx[order]]
    bits = nodes.view(np.uint64)[node_idx]

    roots = np.arange(len(nodes))
    pending = []
    num_pending = 0
    # Entries with equal keys are adjacent, so pair each with the one `gap` positions later.
    left = np.flatnonzero(keys[:-1] == keys[1:])
    gap = 1
    while len(left):
        matches = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance]
        edges = roots[node_idx[np.stack([matches, matches + gap])]]
        pending.append(edges[:, edges[0] != edges[1]])
        num_pending += pending[-1].shape[1]
        gap += 1
        left = left[keys[left] == keys[left + gap]]
        if num_pending >= _LINKS_AT_ONCE or not len(left):
            roots = merge_components(roots, *np.hstack(pending))
            pending = []
            num_pending = 0
    non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[non_root], "b": nodes[roots[non_root]]})


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges `a`, `b` that form the same components as all pairs within `max_distance` bits.

    `nodes` holds distinct fingerprints in its `node` column, and is scanned several times.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    num_shards = math.ceil(
        (nodes.count() + 1) * _ENTRIES_PER_FINGERPRINT / ENTRIES_PER_SHARD
    )
    entries = (
        nodes.select("node")
        .repartition(math.ceil(num_shards / 16), "node")
        .mapInArrow(_build_join_entries, "lead int, node bigint")
        .withColumn("shard", F.pmod(F.xxhash64("lead"), F.lit(num_shards)))
    )
    num_blocks = F.ceil(F.count("*") / (2 * ENTRIES_PER_SHARD)).alias("blocks")
    skewed_shards = checkpoint(
        entries.groupBy("shard").agg(num_blocks).where("blocks > 1")
    )

    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("node"), num_blocks)
    other = F.col("other")
    tiles = (
        lookup_join(entries, skewed_shards, "shard")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn(
            "tile", F.least(block, other) * num_blocks + F.greatest(block, other)
        )
        .select("shard", "tile", "lead", "node")
    )

    def join_and_verify(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(max_distance, tile)

    return tiles.groupBy("shard", "tile").applyInArrow(
        join_and_verify, "a bigint, b bigint"
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `id` and that of its component."""
    grouped = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = checkpoint(
        grouped.agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
    )
    groups = with_components(nodes, build_fingerprint_edges(nodes, max_distance))
    return groups.withColumnRenamed("node", "fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (see `simhash`) and `component_id` for each input row.

    Fingerprints match if their Hamming distance is at most `max_distance`, and `component_id` is
    the smallest id in the connected component. No match is missed, regardless of group size. Texts
    without words all match on fingerprint 0. Duplicate rows each get a result, and rows are grouped
    by their text even if they share an id. A group in which all ids are null has a null id.
    """
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    fingerprints = checkpoint(docs.select(F.col(doc_id).alias("id"), fingerprint))
    groups = _group_fingerprints(fingerprints, max_distance)
    duplicates = groups.where("copies > 1 OR NOT least_id <=> component_id")
    duplicates = checkpoint(duplicates.select("fingerprint", "component_id"))
    return lookup_join(fingerprints, duplicates, "fingerprint").select(
        F.col("id").alias("doc_id"),
        "fingerprint",
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    row_key = F.struct(
        F.col(doc_id).isNull().alias("is_null"),
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    groups = _group_fingerprints(
        docs.select(row_key.alias("id"), fingerprint), max_distance
    )
    canonical_ids = groups.where("least_id = component_id").select(
        F.col("least_id").alias("id")
    )
    rows = wrap_rows(docs, id=row_key).dropDuplicates(["id"])
    return unwrap_rows(rows.join(canonical_ids, "id", "left_semi"))
