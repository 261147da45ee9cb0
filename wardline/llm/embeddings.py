"""Link near-duplicate embeddings by cosine similarity, using cross-polytope LSH.

Each vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then
hashed to the nearest signed axis (Andoni et al., 2015). Several such hashes identify its *home*
bucket in a table. Multi-probing the next closest buckets reduces the number of tables needed.
Candidate pairs are verified exactly, so there are no false positives, and the defaults give over
99.9% recall at a cosine similarity of 0.98.

Pairs are never shuffled. The verifying task emits only each vector's link count and one edge that
preserves connectivity. A pair is counted only in the first table in which it collides.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    exists,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardline.llm.batches import to_list_array, hash_int64
from wardline.llm.buckets import find_shared_buckets, with_representative
from wardline.operators.graph import connected_components
from wardline.operators.skew import (
    TILE_COLUMNS,
    salted_join,
    get_parallelism,
    add_tile_columns,
)
from wardline.sources.scratch import materialize, workspace

# Shorter vectors are padded to this length; below it, sign flips approximate a rotation poorly.
_MIN_DIMENSIONS = 64

# Rotated vectors are computed in chunks of about this many elements.
_MAX_BUFFER_ELEMENTS = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """An LSH family with at least ``2 ** key_bits`` buckets and ``probes`` probes per table."""

    tables: int = 10
    probes: int = 5
    key_bits: int = 28
    seed: int = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors to keys indexed by (vector, table, probe). Probe 0 is the home bucket."""
        num_vectors, dim = vectors.shape
        padded_dim = max(_MIN_DIMENSIONS, 1 << (dim - 1).bit_length())
        num_hashes = math.ceil(self.key_bits / math.log2(2 * padded_dim))
        bits = np.random.default_rng(self.seed).integers(
            0, 2, (3, padded_dim, num_hashes, self.tables, 1)
        )
        signs = (2 * bits - 1).astype(np.float32)
        padded = np.zeros((padded_dim, 1, 1, num_vectors), np.float32)
        padded[:dim, 0, 0] = vectors.T
        num_chunks = min(
            num_vectors, math.ceil(num_vectors * signs[0].size / _MAX_BUFFER_ELEMENTS)
        )
        keys = []
        for rotated in np.array_split(padded, num_chunks, axis=-1):
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            keys.append(self._likeliest_buckets(rotated.transpose(1, 3, 2, 0)))
        return np.concatenate(keys)

    def _likeliest_buckets(self, rotated: np.ndarray) -> np.ndarray:
        """Beam-search the hashes for buckets. An axis costs its squared gap to the nearest axis."""
        _, num_vectors, num_tables, dim = rotated.shape
        beam_shape = (num_vectors, num_tables, -1)
        keys = np.zeros((num_vectors, num_tables, 1), np.uint64)
        costs = np.zeros((num_vectors, num_tables, 1))
        for coordinates in rotated:
            nearest = np.argsort(-np.abs(coordinates))[..., : self.probes]
            values = np.take_along_axis(coordinates, nearest, -1)
            vertices = (2 * nearest + (values < 0)).astype(np.uint64)
            axis_costs = (np.abs(values[..., :1]) - np.abs(values)) ** 2
            keys = (keys[..., None] * (2 * dim) + vertices[..., None, :]).reshape(
                beam_shape
            )
            costs = (costs[..., None] + axis_costs[..., None, :]).reshape(beam_shape)
            best = np.argsort(costs, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return hash_int64(keys).astype(np.int32)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (a power of two in length)."""
    values = np.ascontiguousarray(values / math.sqrt(len(values)))
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return values


def link_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    family: CrossPolytopeLsh = CrossPolytopeLsh(),
    tile_side: int = 1024,
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``embedding`` and ``label`` into near-duplicate components.

    Returns ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the
    minimum id in the component) and ``kept`` (whether the row has that id). Only vectors with the
    same label and length are compared. A row has no links if its label is null, or if its vector is
    null, empty or zero or contains a null or non-finite value. Duplicate rows link to each other
    like any identical vectors. ``component_id`` is null only if all ids in the component are null.

    Identical vectors are deduplicated before the search. Skewed buckets are split into tiles of
    ``tile_side`` vectors per side, which can be distributed over any number of tasks.
    """
    digest = struct(
        *[xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab"]
    )
    with_digest = vectors.select(
        "vec_id",
        "embedding",
        xxhash64("label", size("embedding")).alias("space"),
        when(_is_comparable(), digest).alias("digest"),
    )
    valid = with_digest.filter(isnotnull("digest"))
    with workspace(vectors.sparkSession) as scratch:
        deduplicated = valid.groupBy("digest", "space", "embedding").agg(
            F.min("vec_id").alias("first"), count("*").alias("copies")
        )
        node_cols = {"node": monotonically_increasing_id(), "keys": _lsh_keys(family)}
        nodes = scratch.keep(deduplicated.withColumns(node_cols))
        members = find_shared_buckets(
            _build_bucket_entries(nodes, family), scratch, bool_or("home")
        )
        verify = partial(_verify_tiles, min_cosine=min_cosine, family=family)
        tiles = _build_tiles(members, nodes, tile_side)
        edges = scratch.keep(tiles.mapInArrow(verify, "a long, b long, links long"))

        components = scratch.keep(
            connected_components(edges.select("a", "b").distinct(), scratch)
        )
        degrees = edges.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        clustered = with_representative(nodes, components, scratch).join(
            degrees, "node", "left"
        )
        n_links = zeroifnull("links") + col("copies") - 1
        linked = salted_join(
            valid.select("digest", "vec_id"),
            clustered.select(
                "digest", n_links.alias("n_links"), col("leader").alias("component_id")
            ),
            ["digest"],
            ["vec_id"],
            sizes=nodes.withColumnRenamed("copies", "size"),
        )
        invalid = with_digest.filter(isnull("digest")).select(
            "vec_id", lit(0), "vec_id"
        )
        result = materialize(linked.drop("digest").union(invalid))
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _lsh_keys(family: CrossPolytopeLsh) -> Column:
    @arrow_udf("array<int>")
    def bucket_keys(embeddings: pa.Array) -> pa.Array:
        keys = np.empty((len(embeddings), family.tables, family.probes), np.int32)
        lengths = embeddings.value_lengths().to_numpy()
        for length in np.unique(lengths):
            mask = lengths == length
            keys[mask] = family.keys(_l2_normalize(_to_matrix(embeddings.filter(mask))))
        return to_list_array(
            keys.ravel(), np.arange(len(keys) + 1) * family.tables * family.probes
        )

    return bucket_keys("embedding")


def _build_bucket_entries(nodes: DataFrame, family: CrossPolytopeLsh) -> DataFrame:
    table = floor(col("pos") / family.probes).cast("int")
    return nodes.select("node", "space", posexplode("keys")).select(
        xxhash64("space", table, "col").alias("bucket"),
        "node",
        table.alias("table"),
        (col("pos") % family.probes == 0).alias("home"),
    )


def _build_tiles(members: DataFrame, nodes: DataFrame, tile_side: int) -> DataFrame:
    """Join members to their vectors, then partition and sort so each ``tile`` is contiguous.

    Within a tile, every query row (``seeker``) is compared with every indexed row (``home``). If a
    bucket fits in one tile, each member appears once, with both flags set in its home bucket.
    """
    vector_cols = ["node", "space", "copies", "keys", "embedding"]
    joined = members.join(nodes.select(*vector_cols), "node")
    indexed, queries = add_tile_columns(
        joined.filter("home"), joined, (col("size"),) * 2, ["node"], tile_side
    )
    on_diagonal = col(TILE_COLUMNS[0]) == col(TILE_COLUMNS[1])
    queries = queries.withColumns(
        {"home": col("home") & on_diagonal, "seeker": lit(True)}
    )
    tiled = queries.unionByName(
        indexed.filter(~on_diagonal).withColumn("seeker", lit(False))
    )
    tile = xxhash64("bucket", *TILE_COLUMNS).alias("tile")
    tiled = tiled.select(tile, "table", "home", "seeker", *vector_cols)
    return tiled.repartition(get_parallelism(tiled), "tile").sortWithinPartitions(
        "tile", "space", "table"
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield each batch's complete tiles, buffering the last, which may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_keys = np.stack(
            [rows[name].to_numpy() for name in ("tile", "space", "table")]
        )
        splits = np.flatnonzero(np.diff(tile_keys).any(axis=0)) + 1
        *complete, last = [
            rows[start:stop] for start, stop in pairwise([0, *splits, len(rows)])
        ]
        pending = [last]
        yield complete
    yield pending


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float, family: CrossPolytopeLsh
) -> Iterator[pa.RecordBatch]:
    for tiles in filter(None, _iter_complete_tiles(batches)):
        edges = np.concatenate(
            [_verify_tile(tile, min_cosine, family) for tile in tiles], axis=1
        )
        yield pa.record_batch(list(edges), ["a", "b", "links"])


def _verify_tile(
    tile: pa.RecordBatch, min_cosine: float, family: CrossPolytopeLsh
) -> np.ndarray:
    """Return a (3, n) array of linked nodes, their local component roots and new link counts."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    indexed_rows, query_rows = (
        np.flatnonzero(tile[role]) for role in ("home", "seeker")
    )
    vectors = _l2_normalize(_to_matrix(tile["embedding"]))
    rows, columns = np.nonzero(
        vectors[indexed_rows] @ vectors[query_rows].T >= min_cosine
    )
    indexed = indexed_rows[rows]
    query = query_rows[columns]

    keys = _to_matrix(tile["keys"]).reshape(len(nodes), family.tables, family.probes)

    def probe_hits(src: np.ndarray, dst: np.ndarray, table: int) -> np.ndarray:
        return (keys[src, table] == keys[dst, table, :1]).any(axis=1)

    # If two vectors probe each other's home bucket, keep only the pair with the lower node indexed.
    current_table = tile["table"][0].as_py()
    is_new = (nodes[indexed] < nodes[query]) | ~probe_hits(
        indexed, query, current_table
    )
    for table in range(current_table):
        if not is_new.any():
            break
        indexed, query = indexed[is_new], query[is_new]
        is_new = ~(
            probe_hits(indexed, query, table) | probe_hits(query, indexed, table)
        )
    src = np.append(indexed[is_new], query[is_new])
    dst = np.append(query[is_new], indexed[is_new])

    degrees = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    return np.stack([nodes, nodes[_local_components(len(nodes), src, dst)], degrees])[
        :, degrees > 0
    ]


def _local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum index. Edges must be given in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
