"""Columnar blocks of points, used as the input to per-partition aggregations.

A block is one Arrow batch of a partition, exposed as NumPy arrays. For repeated passes, blocks are
cached with one row per block to avoid repeating the per-row conversion on every pass.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenmeans.functions.arrow import to_matrix

_PACKED_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "dims": pa.int32(),
        "points": pa.binary(),
        "labels": pa.list_(pa.string()),
        "label_codes": pa.binary(),
        "weights": pa.binary(),
        "keys": pa.binary(),
        "aside": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Block:
    """A batch of points with the same `part`. Point i has the label `labels[label_codes[i]]`."""

    part: int
    points: np.ndarray
    labels: list[str]
    label_codes: np.ndarray
    weights: np.ndarray | None
    keys: np.ndarray | None

    def group_slots(self, groups: Sequence[str]) -> np.ndarray:
        """Return each point's label index in `groups`, or `len(groups)` for any other label."""
        slot_by_label = {label: slot for slot, label in enumerate(groups)}
        slots = np.array(
            [slot_by_label.get(label, len(groups)) for label in self.labels]
        )
        return slots.take(self.label_codes)

    def label_sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-point `values` by label, or count points by label if `values` is None."""
        return np.bincount(self.label_codes, values, len(self.labels))


def _blocks_from_rows(batch: pa.RecordBatch) -> Iterator[Block]:
    if "aside" in batch.column_names:
        batch = batch.filter(batch["aside"].is_null())
    if not batch.num_rows:
        return
    parts = batch["part"].to_numpy() if "part" in batch.column_names else 0
    unique_parts = np.unique(parts)
    for part in unique_parts:
        rows = (
            batch if len(unique_parts) == 1 else batch.filter(pa.array(parts == part))
        )
        labels = rows["grp"].dictionary_encode(null_encoding="encode")
        weights, keys = (
            (
                rows[name].to_numpy(zero_copy_only=False)
                if name in rows.column_names
                else None
            )
            for name in ("weight", "key")
        )
        if weights is not None and not (np.isfinite(weights) & (weights > 0)).all():
            raise ValueError("weights must be positive and finite")
        points = np.asfortranarray(to_matrix(rows["features"]))
        codes = labels.indices.to_numpy()
        yield Block(
            int(part), points, labels.dictionary.to_pylist(), codes, weights, keys
        )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_bytes(values: np.ndarray | None) -> bytes | None:
        return None if values is None else values.tobytes(order="F")

    for batch in batches:
        rows = [
            {
                "part": block.part,
                "dims": block.points.shape[1],
                "points": to_bytes(block.points),
                "labels": block.labels,
                "label_codes": to_bytes(block.label_codes),
                "weights": to_bytes(block.weights),
                "keys": to_bytes(block.keys),
            }
            for block in _blocks_from_rows(batch)
        ]
        if "aside" in batch.column_names and (
            notes := batch["aside"].drop_null().to_pylist()
        ):
            rows.append({"aside": notes})
        yield pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    def read_array(name: str, row: int, dtype: type) -> np.ndarray | None:
        value = batch[name][row]
        return np.frombuffer(value.as_buffer(), dtype) if value.is_valid else None

    for row in range(batch.num_rows):
        yield Block(
            part=batch["part"][row].as_py(),
            points=read_array("points", row, np.float64)
            .reshape(batch["dims"][row].as_py(), -1)
            .T,
            labels=batch["labels"][row].as_py(),
            label_codes=read_array("label_codes", row, np.int32),
            weights=read_array("weights", row, np.float64),
            keys=read_array("keys", row, np.int64),
        )


def _freeze_imports() -> None:
    """Freeze tracked objects so the garbage collection after each task skips imported modules.

    Scanning them costs as much as a pass over a small partition. A worker freezes again only after
    its object count has doubled, so garbage cannot accumulate across tasks.
    """
    if len(gc.get_objects()) > gc.get_freeze_count():
        gc.freeze()


@dataclass(frozen=True, eq=False)
class PointBlocks:
    """A DataFrame of points that tasks read block by block.

    `tasks` is the maximum number of tasks per pass, and `set_aside` holds the `note` of each
    excluded row. Both are populated once the blocks are cached.
    """

    frame: DataFrame
    decode: Callable[[pa.RecordBatch], Iterator[Block]]
    has_keys: bool = False
    tasks: int | None = None
    set_aside: DataFrame | None = None

    @classmethod
    def of(
        cls,
        points: DataFrame,
        weight: str | None = None,
        part: Column | None = None,
        key: Column | None = None,
        aside: str | None = None,
    ) -> "PointBlocks":
        """Create a block view of a points DataFrame.

        `weight` names a column with the number of points each row represents. `part` is a small
        integer, such as a fold ID, used to restrict a model to a subset of the points. `key` is a
        64-bit hash that identifies a point in random sampling. `aside` names a column that is null
        for points and holds a note for rows to exclude from every pass.
        """
        columns = []
        if part is not None:
            columns.append(part.cast("int").alias("part"))
        if weight is not None:
            columns.append(F.col(weight).cast("double").alias("weight"))
        if key is not None:
            columns.append(key.alias("key"))
        if aside is not None:
            columns.append(F.col(aside).alias("aside"))
        return cls(
            points.select("features", "grp", *columns),
            _blocks_from_rows,
            key is not None,
        )

    def summarize(
        self,
        partition_fn: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `partition_fn` to each partition's blocks in one pass and return its output."""
        decode = self.decode

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _freeze_imports()
            yield from partition_fn(
                block for batch in batches for block in decode(batch)
            )

        return self.frame.mapInArrow(map_partition, schema)

    def in_tasks(self, max_tasks: int) -> "PointBlocks":
        """Coalesce the partitions so each pass runs at most `max_tasks` tasks."""
        return replace(self, frame=self.frame.coalesce(max_tasks), tasks=max_tasks)

    @contextmanager
    def cached(self) -> Iterator["PointBlocks"]:
        """Read the points once and persist their blocks until the context exits.

        Each pass then runs one task per input partition. Lineage is preserved, so blocks on a
        lost executor are recomputed from the source.
        """
        packed = self.frame.mapInArrow(
            _pack_blocks, from_arrow_schema(_PACKED_SCHEMA)
        ).persist()
        try:
            max_partition_id = (
                packed.select(F.spark_partition_id().alias("task"))
                .agg(F.max("task"))
                .first()[0]
            )
            blocks = packed.where(F.col("aside").isNull()).drop("aside")
            notes = packed.select(F.explode("aside").alias("note"))
            yield PointBlocks(
                blocks,
                _unpack_blocks,
                self.has_keys,
                (max_partition_id or 0) + 1,
                notes,
            )
        finally:
            packed.unpersist()
