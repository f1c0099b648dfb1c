"""Near-duplicate detection for embeddings, using a product-quantization (PQ) index.

Exact duplicates are collapsed first. Each remaining vector is stored in one inverted list and
probes several. Within a list, table lookups on the PQ codes prune nearly all pairs, and the rest
are verified by exact cosine similarity. Tasks return link counts and a spanning forest, never the
pairs themselves, and oversized lists are split into tiles of bounded size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED, random_key
from evenmeans.llm.components import merge_components, with_components
from evenmeans.llm.joins import lookup_join
from evenmeans.llm.quantization import (
    CALIBRATION_PAIRS,
    ProductIndex,
    normalize_vectors,
)
from evenmeans.llm.texts import binary_array, flatten_bytes
from evenmeans.sources.folders import checkpoint
from evenmeans.sources.small import small_frame

# The index is fitted on a random sample of about this many distinct vectors.
SAMPLE_ROWS = 32_768
# An inverted list with more members or more queries than this is split into tiles.
TILE_MEMBERS, TILE_QUERIES = 2048, 8192
# Approximate limit on the number of vector elements on each side of a tile.
MAX_TILE_VALUES = 1 << 21

_SAMPLE_ROWS_PER_LIST = 8
_QUERIES_AT_ONCE = 256
_PAIRS_AT_ONCE = 1 << 19
# Tolerance for rounding error in single-precision table lookups.
_SLACK = 1e-4


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _index_entries(index: ProductIndex, vector_col: str) -> Column:
    @F.arrow_udf("lists array<int>, codes binary, error double")
    def encode_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), TILE_MEMBERS):
                points = normalize_vectors(
                    vectors[start : start + TILE_MEMBERS], index.dims
                )
                lists = index.probe(points)
                offsets = np.arange(len(points) + 1, dtype=np.int32)
                codes, errors = index.encode(points, lists[:, 0])
                fields = [
                    pa.ListArray.from_arrays(
                        offsets * index.probes, lists.astype(np.int32).ravel()
                    ),
                    binary_array(codes.ravel(), offsets * codes.shape[1]),
                    errors,
                ]
                yield pa.StructArray.from_arrays(fields, ["lists", "codes", "error"])

    return encode_vectors(vector_col)


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign each vector to tiles, as a member of its own list and a query of each probed list."""
    probes = entries.select(
        "*", F.posexplode("lists").alias("rank", "list_no")
    ).withColumn("cell", F.struct("label", F.size("vector").alias("width"), "list_no"))

    def count_blocks(row_count: Column, base_size: int) -> Column:
        # Each block replicates the other side in the shuffle, so block size grows with block count.
        memory_blocks = row_count * F.first("cell.width") / MAX_TILE_VALUES
        return F.ceil(F.greatest(F.sqrt(row_count / base_size), memory_blocks))

    blocks = probes.groupBy("cell").agg(
        count_blocks(F.count_if(F.col("rank") == 0), TILE_MEMBERS).alias(
            "member_blocks"
        ),
        count_blocks(F.count("*"), TILE_QUERIES).alias("query_blocks"),
        F.count("*").alias("visitors"),
    )
    blocks = checkpoint(
        blocks.where("member_blocks > 0 AND visitors > 1").drop("visitors")
    )

    def build_assignments(
        is_member: bool, own_blocks_col: str, other_blocks_col: str
    ) -> Column:
        block = F.pmod(F.xxhash64("node"), own_blocks_col)

        def assign_tile(other_block: Column) -> Column:
            tile = (
                F.array(block, other_block)
                if is_member
                else F.array(other_block, block)
            )
            return F.struct(F.lit(is_member).alias("is_member"), tile.alias("tile"))

        return F.transform(
            F.sequence(F.lit(0), F.col(other_blocks_col) - 1), assign_tile
        )

    as_member = build_assignments(True, "member_blocks", "query_blocks")
    as_query = build_assignments(False, "query_blocks", "member_blocks")
    assignments = F.when(F.col("rank") == 0, F.concat(as_member, as_query)).otherwise(
        as_query
    )
    tiled = lookup_join(probes, blocks, "cell", "inner").select(
        "*", F.inline(assignments)
    )
    pq_cols = (
        F.when(F.col("is_member"), F.col(c)).alias(c)
        for c in ("lists", "codes", "error")
    )
    own_list = F.col("lists")[0].alias("own_list")
    return tiled.select(
        "cell", "tile", "is_member", "node", "copies", "vector", own_list, *pq_cols
    )


def _search_tile(index: ProductIndex, min_cosine: float, tile: pa.Table) -> pa.Table:
    """Return each linked `node` with its link count (`links`) and `root` within this tile."""
    cell = tile["cell"][0].as_py()
    nodes, first_rows, inverse = np.unique(
        tile["node"], return_index=True, return_inverse=True
    )
    copies = tile["copies"].to_numpy()[first_rows]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    is_member = tile["is_member"].to_numpy()
    if is_member.any():
        vectors = tile["vector"].take(first_rows).combine_chunks()
        full_vectors = normalize_vectors(vectors, cell["width"])
        index_vectors = normalize_vectors(vectors, index.dims)
        own_lists = tile["own_list"].to_numpy()[first_rows]
        members = inverse[is_member]
        member_rows = tile.filter(is_member)
        codes = flatten_bytes(member_rows["codes"].combine_chunks())[0].reshape(
            len(members), -1
        )
        probed_lists = (
            pc.list_flatten(member_rows["lists"]).to_numpy().reshape(len(members), -1)
        )
        # Triangle inequality bound on the squared distance from a match to a quantized member.
        max_sq_dist = (
            math.sqrt(2 - 2 * min_cosine) + member_rows["error"].to_numpy()
        ) ** 2 + _SLACK

        all_queries = inverse[~is_member]
        batch_size = min(_QUERIES_AT_ONCE, _PAIRS_AT_ONCE // len(members) + 1)
        for start in range(0, len(all_queries), batch_size):
            queries = all_queries[start : start + batch_size]
            sq_dist = index.squared_distances(
                cell["list_no"], codes, index_vectors[queries]
            )
            near = sq_dist <= max_sq_dist[:, None]
            rows, columns = _rerank_pairs(
                near, members, queries, full_vectors, min_cosine
            )
            member, query = members[rows], queries[columns]
            # Vectors that probe each other's list are matched twice, so count only one direction.
            is_mutual = (probed_lists[rows] == own_lists[query, None]).any(axis=1)
            should_count = (query < member) | ~is_mutual
            member = member[should_count]
            query = query[should_count]
            np.add.at(link_counts, member, copies[query])
            np.add.at(link_counts, query, copies[member])
            roots = merge_components(roots, member, query)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _rerank_pairs(
    near: np.ndarray,
    members: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of the `near` pairs whose exact cosine reaches `min_cosine`."""
    rows = np.flatnonzero(near.any(axis=1))
    columns = np.flatnonzero(near.any(axis=0))
    cosines = vectors[members[rows]] @ vectors[queries[columns]].T
    row_idx, column_idx = np.nonzero(
        near[np.ix_(rows, columns)] & (cosines >= min_cosine)
    )
    return rows[row_idx], columns[column_idx]


def _search_neighbors(
    nodes: DataFrame, index: ProductIndex | None, min_cosine: float
) -> DataFrame:
    schema = "node bigint, links bigint, root bigint"
    if index is None:
        return small_frame(nodes.sparkSession, [], schema)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(index, min_cosine, tile)

    entries = nodes.withColumn("entry", _index_entries(index, "vector"))
    tiles = _assign_tiles(
        checkpoint(entries.select("node", "copies", "label", "vector", "entry.*"))
    )
    return checkpoint(tiles.groupBy("cell", "tile").applyInArrow(search, schema))


def _fit_index(
    nodes: DataFrame, min_cosine: float, recall: float, sample_rows: int, seed: int
) -> ProductIndex | None:
    label_counts = nodes.groupBy("label").count()
    total, max_label_count = label_counts.agg(F.sum("count"), F.max("count")).first()
    if not total:
        return None
    sort_key = F.pmod(random_key(seed, "digest"), F.lit(total))
    limit = sample_rows + CALIBRATION_PAIRS
    pool = nodes.select(sort_key.alias("draw"), "digest", "vector").where(
        sort_key < 2 * limit + 64
    )
    sample = (
        pool.orderBy("draw", "digest").limit(limit).select("vector").toArrow()["vector"]
    )
    max_lists = min(len(sample), sample_rows) // _SAMPLE_ROWS_PER_LIST
    num_lists = max(1, min(math.isqrt(max_label_count), max_lists))
    return ProductIndex.fit(
        sample.combine_chunks(), num_lists, min_cosine, recall, seed, sample_rows
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    label: str | None = None,
    *,
    recall: float = 0.99,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the minimum id in its connected component) and `kept` (whether that is its own
    id). Pairs below `min_cosine` are never linked. Queries probe enough inverted lists to reach
    about `recall` for pairs at the threshold, and higher recall for more similar pairs. The index
    is fitted on up to `sample_rows` distinct vectors but covers all vectors; a larger sample allows
    more lists. The number of probes is calibrated on held-out vectors.

    With `label`, only rows with the same non-null label are compared. Vectors of different
    dimensions are never linked, nor are vectors that are null, empty or zero, or contain a null or
    non-finite value. Duplicate rows are linked to each other and get the same result. Null ids
    sort last. Empty input returns no rows.
    """
    if not (-1 <= min_cosine <= 1 and 0 < recall <= 1 and sample_rows >= 1):
        raise ValueError(
            "min_cosine must be a cosine, recall a share, and sample_rows positive"
        )
    group = F.lit(0) if label is None else F.col(label)
    vector = F.col(embedding)
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), group, vector).alias(salt) for salt in "ab")
    )
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.when(group.isNotNull() & _is_valid_vector(vector), digest).alias("digest"),
        group.alias("label"),
        vector.alias("vector"),
    )
    distinct = (
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    )
    nodes = checkpoint(distinct.withColumn("node", F.monotonically_increasing_id()))

    matches = _search_neighbors(
        nodes, _fit_index(nodes, min_cosine, recall, sample_rows, seed), min_cosine
    )
    forest = matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    components = (
        with_components(nodes.drop("label", "vector"), forest)
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    ids = rows.select("vec_id", "digest")
    return lookup_join(
        ids, checkpoint(components.where("n_links > 0")), "digest"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
