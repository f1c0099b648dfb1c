"""Pack documents into training sequences that all have the same source mixture.

Each source is a token queue scheduled by deficit round-robin. One round fills one window: every
queue is credited its target share of the window, emits as many whole tokens as its credit covers,
and carries the fraction over as its deficit. When a queue is exhausted, the remaining queues share
the window by weight. The output stream is split into sequences, so only the last one is padded.

The number of tokens a queue has emitted after r rounds is the floor of its cumulative credit. A
task can therefore compute the deficits at any round from the queue sizes alone. Deficits carry
across partitions just as they do across windows, so the result matches a single sequential pass.

Any number of additional sources can share the last queue. Its tokens are allocated through a binary
tree in which each internal node runs deficit round-robin over its two subtrees, weighted by size. A
source's emitted count depends only on its root-to-leaf path, so no task needs to know all sources.
"""

import math
import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED, random_key
from evenmeans.llm.encoding import Encoding
from evenmeans.llm.joins import lookup_join
from evenmeans.llm.texts import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from evenmeans.sources.folders import checkpoint, make_unique_folder
from evenmeans.sources.small import small_frame

# Maximum number of sources with a dedicated queue. All other sources share one additional queue.
MAX_QUEUES = 255
# Each source is split into buckets ("stretches") of about this many tokens. A single task computes
# the offsets within each bucket.
TOKENS_PER_STRETCH = 1 << 16
MAX_STRETCHES = 1 << 20

# Credit is fixed-point, in units of 2^-16 tokens, so that all tasks round identically.
_CREDIT_BITS = 16
_ROUNDS_AT_ONCE = 4096

_PIECE_FIELDS = (
    "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint"
)


def _mul_add_div(
    values: np.ndarray, multiplier: np.ndarray, addend: np.ndarray, divisor: np.ndarray
) -> np.ndarray:
    """Compute `(values * multiplier + addend) // divisor` exactly, even if the product overflows."""
    estimate = (values * (multiplier / divisor)).astype(np.int64)
    # Both products may overflow int64, but their difference is small and therefore still exact.
    return estimate + (values * multiplier - estimate * divisor + addend) // divisor


@dataclass(frozen=True)
class SourcePaths:
    """Tree paths from a queue (the root) to each document's source (a leaf).

    Each node in `forks` holds the branch taken (0 or 1), that branch's token count, and the total
    for both branches. Branch 0 has always emitted the floor of its credit, and branch 1 the rest.
    """

    forks: np.ndarray

    def in_queue(self, doc_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map source positions to queue positions that are emitted in the same rounds."""
        for level in reversed(range(self.forks.shape[1])):
            branch, branch_size, node_size = self.forks[doc_indices, level].T
            positions = _mul_add_div(
                positions, node_size, (1 - branch) * (node_size - 1), branch_size
            )
        return positions

    def shares(
        self, doc_indices: np.ndarray, emitted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the queue's `emitted` tokens from preceding sources and from each source itself."""
        preceding = np.zeros_like(emitted)
        for level in range(self.forks.shape[1]):
            branch, branch_size, node_size = self.forks[doc_indices, level].T
            share = _mul_add_div(
                emitted, branch_size, branch * (node_size - 1), node_size
            )
            preceding = preceding + branch * (emitted - share)
            emitted = share
        return preceding, emitted


@dataclass(frozen=True)
class Rota:
    """Deficit round-robin schedule giving the cumulative credit of every queue in every round.

    Credit grows linearly within a phase, which ends when a queue is exhausted. Phase `p` begins at
    round `starts[p]` with `credits[p]` and adds `quanta[p]` per round.
    """

    sizes: np.ndarray
    starts: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, sizes: Sequence[int], weights: Sequence[float], window_tokens: int
    ) -> "Rota":
        required = np.array(sizes, np.int64) << _CREDIT_BITS
        credit = np.zeros(len(sizes), np.int64)
        phases, round_index = [], 0
        while (active := credit < required).any():
            quanta = np.zeros_like(credit)
            active_weights = [
                Fraction(weights[queue]) for queue in np.flatnonzero(active)
            ]
            quanta[active] = _apportion(window_tokens << _CREDIT_BITS, active_weights)
            phases.append((round_index, credit, quanta))
            num_rounds = int((-((credit - required)[active] // quanta[active])).min())
            round_index = round_index + num_rounds
            credit = credit + num_rounds * quanta
        phases.append((round_index, credit, np.zeros_like(credit)))
        return cls(np.array(sizes, np.int64), *map(np.array, zip(*phases, strict=True)))

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the token count each queue has emitted before each round, one row per round."""
        phase = np.searchsorted(self.starts, rounds, side="right") - 1
        credit = (
            self.credits[phase]
            + (rounds - self.starts[phase])[:, None] * self.quanta[phase]
        )
        return np.minimum(credit >> _CREDIT_BITS, self.sizes)

    def round_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the rounds in which `queue` emits the tokens at `positions`."""
        required = (positions + 1) << _CREDIT_BITS
        phase = np.searchsorted(self.credits[:, queue], required) - 1
        shortfall = required - self.credits[phase, queue]
        return self.starts[phase] + (shortfall - 1) // self.quanta[phase, queue]

    def _sent_around(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Count tokens emitted before each round, in three rows: earlier, this and later queues."""
        unique_rounds, inverse_indices = np.unique(rounds, return_inverse=True)
        batches = np.split(
            unique_rounds, range(_ROUNDS_AT_ONCE, len(unique_rounds), _ROUNDS_AT_ONCE)
        )
        totals = [
            np.stack(
                [group.sum(axis=1) for group in np.hsplit(emitted, [queue, queue + 1])]
            )
            for emitted in map(self.sent_before, batches)
        ]
        return np.hstack(totals)[:, inverse_indices]

    def turns(
        self,
        queue: int,
        starts: np.ndarray,
        lengths: np.ndarray,
        paths: SourcePaths | None = None,
    ) -> np.ndarray:
        """Split a queue's documents into one segment per round in which they emit tokens.

        `starts` are offsets within each source, and a shared queue requires `paths`. The result
        rows hold each segment's document index, offset in the document, length and stream position.
        """
        paths = paths or SourcePaths(np.empty((len(starts), 0, 3)))
        doc_indices = np.arange(len(starts))
        first_round = self.round_of(queue, paths.in_queue(doc_indices, starts))
        last_round = self.round_of(
            queue, paths.in_queue(doc_indices, starts + lengths - 1)
        )
        # A source credited less than one token per round skips rounds, so enumerate its tokens.
        is_sparse = last_round - first_round >= lengths
        counts = np.where(is_sparse, lengths, last_round - first_round + 1)
        doc_indices = np.repeat(doc_indices, counts)
        steps = concat_ranges(0 * starts, counts)
        token_rounds = self.round_of(
            queue, paths.in_queue(doc_indices, starts[doc_indices] + steps)
        )
        rounds = np.where(
            is_sparse[doc_indices], token_rounds, first_round[doc_indices] + steps
        )
        _, queue_before, later_queues = self._sent_around(queue, rounds)
        earlier_queues, queue_after, _ = self._sent_around(queue, rounds + 1)
        earlier_sources_before, source_before = paths.shares(doc_indices, queue_before)
        earlier_sources, source_after = paths.shares(doc_indices, queue_after)
        later_sources = queue_before - earlier_sources_before - source_before
        begin = np.maximum(source_before, starts[doc_indices])
        end = np.minimum(source_after, (starts + lengths)[doc_indices])
        position = (
            earlier_queues + earlier_sources + begin + later_sources + later_queues
        )
        is_new_segment = (steps == 0) | (np.diff(rounds, prepend=-1) != 0)
        segments = np.stack(
            [doc_indices, begin - starts[doc_indices], end - begin, position]
        )
        return segments[:, is_new_segment & (end > begin)]


def _apportion(total: int, weights: Sequence[Fraction]) -> np.ndarray:
    """Split `total` into positive integers proportional to `weights`."""
    total_weight = sum(weights)
    shares = np.array(
        [max(1, int(total * weight / total_weight)) for weight in weights], np.int64
    )
    shares[shares.argmax()] += total - shares.sum()
    return shares


def _pieces(schedule: Rota, sequence_tokens: int, docs: pa.RecordBatch) -> np.ndarray:
    """Apply `Rota.turns` to each queue in the batch, then split at sequence boundaries."""
    queues, starts, lengths = (
        docs[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
    )
    segments = []
    for queue in np.unique(queues):
        queue_rows = np.flatnonzero(queues == queue)
        path_nodes = (
            docs["path"]
            .take(queue_rows)
            .flatten()
            .to_numpy()
            .reshape(len(queue_rows), -1, 3)
        )
        segments.append(
            schedule.turns(
                queue, starts[queue_rows], lengths[queue_rows], SourcePaths(path_nodes)
            )
        )
        segments[-1][0] = queue_rows[segments[-1][0]]
    segments = np.hstack(segments)
    doc_indices, start, length, position = segments[
        :, np.argsort(segments[0], kind="stable")
    ]

    first_sequence = position // sequence_tokens
    counts = (position + length - 1) // sequence_tokens - first_sequence + 1
    segment_ids = np.repeat(np.arange(len(doc_indices)), counts)
    sequence_start = concat_ranges(first_sequence, counts) * sequence_tokens
    begin = np.maximum(position[segment_ids], sequence_start)
    end = np.minimum((position + length)[segment_ids], sequence_start + sequence_tokens)
    return np.stack(
        [
            doc_indices[segment_ids],
            (start - position)[segment_ids] + begin,
            end - begin,
            begin,
        ]
    )


def _split_documents(
    schedule: Rota,
    sequence_tokens: int,
    dtype: np.dtype,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(
            batch["ids"], max(1 << 14, (1 << 24) // len(schedule.sizes))
        ):
            docs = batch[row_slice]
            doc_indices, start, length, position = _pieces(
                schedule, sequence_tokens, docs
            )
            token_ids = flatten_bytes(docs["ids"])[0].view(dtype).astype("<i4")
            offsets = lengths_to_offsets(length)
            spans = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
            checksums = map(zlib.crc32, map(memoryview(token_ids).__getitem__, spans))
            pieces = {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "ids_crc32": np.fromiter(checksums, np.int64, len(doc_indices)),
                "doc_tokens": docs["doc_tokens"].take(doc_indices),
                "sequence_id": position // sequence_tokens,
                "offset": position % sequence_tokens,
                "source": docs["source"].take(doc_indices),
                "queue_position": docs["ahead"].take(doc_indices),
            }
            if with_ids:
                pieces["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), token_ids
                )
            yield pa.record_batch(pieces)


def _tokenize(docs: DataFrame, encoding: Encoding, seed: int) -> DataFrame:
    """Tokenize once and write to Parquet, so token counts can be read without the token ids."""
    tokenized_df = docs.select(
        "doc_id",
        "source",
        random_key(seed, "doc_id", "text").alias("draw"),
        encoding.token_ids("text").alias("ids"),
    ).withColumn(
        "doc_tokens", (F.length("ids") / encoding.dtype.itemsize).cast("bigint")
    )
    path = f"{make_unique_folder(docs.sparkSession, 'tokens')}/ids"
    tokenized_df.write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(tokenized_df.schema).parquet(path)


def _is_in_sources(sources: Collection[str | None]) -> Column:
    matches_name = F.col("source").isin([name for name in sources if name is not None])
    return F.when(F.col("source").isNull(), None in sources).otherwise(matches_name)


def _plan_queues(
    source_sizes: DataFrame, weights: Mapping | None
) -> tuple[list, list[int], int]:
    """Return sources with a dedicated queue, all queue sizes, and the shared queue's source count."""
    total_tokens, num_sources = source_sizes.agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.count("*")
    ).first()
    if weights is not None:
        source_sizes = source_sizes.where(_is_in_sources(weights))
    dedicated = source_sizes.orderBy(F.desc("size"), "source").take(MAX_QUEUES)
    sizes = [row.size for row in dedicated]
    return (
        [row.source for row in dedicated],
        [*sizes, total_tokens - sum(sizes)],
        num_sources - len(dedicated),
    )


def _build_leaf_paths(source_sizes: DataFrame, count: int) -> DataFrame:
    """Assign each of `count` sources a `leaf` index in a binary tree and its root-to-leaf `path`."""
    source_sizes = source_sizes.withColumn(
        "bucket", F.pmod(F.xxhash64("source"), F.lit(math.isqrt(count)))
    )
    buckets, counts = zip(
        *sorted(source_sizes.groupBy("bucket").count().collect()), strict=True
    )
    bucket_offsets = zip(
        buckets, lengths_to_offsets(np.array(counts)).tolist(), strict=False
    )
    bucket_offsets = small_frame(
        source_sizes.sparkSession, bucket_offsets, "bucket bigint, first bigint"
    )
    leaf_index = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("bucket").orderBy("source"))
        - 1
    )
    leaves = checkpoint(
        source_sizes.join(F.broadcast(bucket_offsets), "bucket").withColumn(
            "leaf", leaf_index
        )
    )

    levels = F.lit(list(range(max(1, (count - 1).bit_length()))))
    path_steps = (
        leaves.withColumn("level", F.explode(levels))
        .withColumn("side", F.bit_get("leaf", "level").cast("int"))
        .withColumn(
            "fork", F.struct("level", F.expr("shiftright(leaf, level + 1)").alias("no"))
        )
    )
    branch_sizes = F.expr("array(sum((1 - side) * size), sum(side * size))")
    nodes = checkpoint(path_steps.groupBy("fork").agg(branch_sizes.alias("sides")))
    node = F.expr("array(side, sides[side], sides[0] + sides[1])").alias("fork")
    path_from_root = F.sort_array(F.collect_list(F.struct("level", node)), asc=False)
    by_leaf = lookup_join(path_steps, nodes, "fork").groupBy("source", "size", "leaf")
    return by_leaf.agg(F.flatten(path_from_root["fork"]).alias("path"))


def _assign_source_queues(
    source_sizes: DataFrame, sources: list, queue_sizes: list[int], num_shared: int
) -> DataFrame:
    """Return each `source` with its `size`, a unique id (`lane`), its `queue` and its `path`."""
    dedicated_rows = [
        (name, queue_sizes[queue], queue, queue, [])
        for queue, name in enumerate(sources)
    ]
    schema = "source string, size bigint, lane bigint, queue int, path array<bigint>"
    dedicated_df = small_frame(source_sizes.sparkSession, dedicated_rows, schema)
    if not num_shared:
        return dedicated_df
    leaves = _build_leaf_paths(source_sizes.where(~_is_in_sources(sources)), num_shared)
    queue = F.lit(len(sources))
    shared_df = leaves.select("source", "size", queue + F.col("leaf"), queue, "path")
    return checkpoint(dedicated_df.union(shared_df))


def _with_token_offsets(tokenized_df: DataFrame, source_queues: DataFrame) -> DataFrame:
    """Add `queue`, `path` and `ahead`, each document's token offset in its source's seeded order."""
    join_key = F.struct("source").alias("key")
    num_buckets = F.least(
        F.lit(MAX_STRETCHES), F.floor(F.col("size") / TOKENS_PER_STRETCH) + 1
    )
    source_lookup = source_queues.select(
        join_key, "lane", num_buckets.alias("stretches")
    )
    bucketed_df = lookup_join(
        tokenized_df.select("*", join_key), source_lookup, "key"
    ).withColumn("stretch", F.col("lane") * MAX_STRETCHES + F.pmod("draw", "stretches"))

    def sum_preceding_tokens(partition_col: str, *order_cols: str):
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("doc_tokens").over(window) - F.col("doc_tokens")

    bucket_totals = bucketed_df.groupBy("lane", "stretch").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    bucket_offsets = bucket_totals.withColumn(
        "base", sum_preceding_tokens("lane", "stretch")
    ).join(source_queues, "lane")
    bucket_offsets = checkpoint(
        bucket_offsets.select("stretch", "base", "queue", "path")
    )
    local_offsets = bucketed_df.withColumn(
        "within", sum_preceding_tokens("stretch", "draw", "doc_id", "source")
    )
    source_offset = (F.col("base") + F.col("within")).alias("ahead")
    joined_df = local_offsets.join(bucket_offsets, "stretch")
    return joined_df.select(
        "doc_id", "source", "ids", "doc_tokens", "queue", "path", source_offset
    )


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    sequence_tokens: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    *,
    other_weight: float = 1.0,
    window_sequences: int = 1,
    with_ids: bool = True,
    seed: int = DEFAULT_SEED,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of `sequence_tokens` tokens.

    Every window of `window_sequences` sequences has the target mixture; larger windows split fewer
    documents. `weights` sets the targets for up to `MAX_QUEUES` sources, and all other sources
    share `other_weight` in proportion to their sizes. Without `weights`, the targets are the
    corpus's token proportions, for any number of sources, so no source is exhausted early. No
    tokens are dropped.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `ids_crc32` (checksum
    of its token ids as little-endian 32-bit integers), `doc_tokens`, `sequence_id`, `offset` (in
    that sequence), `source`, `queue_position` (the document's token offset within its source) and,
    if `with_ids` is set, `ids`.

    Null or empty text yields only the end-of-document token, and long text spans multiple
    sequences. Null is a valid source and document id. Duplicate rows are packed separately and can
    be distinguished by `queue_position`. Empty input yields no pieces. The result depends on `seed`
    but not on partitioning.
    """
    all_weights = [other_weight, *(weights or {}).values()]
    if sequence_tokens < 1 or window_sequences < 1:
        raise ValueError(
            "a sequence needs at least one token, and a window at least one sequence"
        )
    if len(all_weights) > MAX_QUEUES + 1 or not all(
        0 < weight < math.inf for weight in all_weights
    ):
        raise ValueError(
            f"weights must be positive, and name at most {MAX_QUEUES} sources"
        )

    docs = docs.select(doc_id, text, F.col(source).cast("string")).toDF(
        "doc_id", "text", "source"
    )
    tokenized_df = _tokenize(docs, encoding, seed)
    source_sizes = checkpoint(
        tokenized_df.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    )
    sources, queue_sizes, num_shared = _plan_queues(source_sizes, weights)
    queue_weights = (
        queue_sizes
        if weights is None
        else [*(weights[name] for name in sources), other_weight]
    )
    schedule = Rota.of(queue_sizes, queue_weights, sequence_tokens * window_sequences)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {_PIECE_FIELDS}, source string, queue_position bigint"
    return _with_token_offsets(
        tokenized_df,
        _assign_source_queues(source_sizes, sources, queue_sizes, num_shared),
    ).mapInArrow(
        partial(_split_documents, schedule, sequence_tokens, encoding.dtype, with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `ids` and `piece_offsets` for masking.

    A short sequence is padded to `sequence_tokens`, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - F.col("n_tokens")
    )
    padding = F.array_repeat(F.lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(F.flatten("pieces.ids"), padding).alias("ids"),
        F.col("pieces.offset").alias("piece_offsets"),
    )
