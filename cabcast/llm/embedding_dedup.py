"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

1. Exact duplicates are collapsed into a single weighted vector.
2. In each hash table, a vector's bucket is determined by which side of each hyperplane it lies on.
   Only ids are shuffled to find buckets with two or more members. Vectors are then joined to those
   buckets, once per distinct member set, since near-duplicates almost always collide in later tables too.
3. Large buckets are split into blocks, and each pair of blocks forms a tile. Each tile computes exact
   cosine similarities and returns link counts and a spanning forest rather than the pairs themselves.
   A pair is counted only in the first table in which it collides.
4. The forests are merged by distributed connected components.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.batches import split_batch
from cabcast.llm.components import connected_components, spanning_edges
from cabcast.llm.joins import salted_join
from cabcast.operators.parallel import task_count
from cabcast.sources.workspace import materialize, scratch_tables

THRESHOLD = 0.98
MISS_PROBABILITY = 1e-5
BLOCK_SIZE = 512
# Signature bits beyond those needed to distinguish the vectors, to reduce chance collisions.
_EXTRA_BITS = 2
_MAX_HASH_TABLES = 256
# A bucket id packs the signature into this many low bits and the table index into the bits above.
_SIGNATURE_BITS = 52
_SIGNATURE_BATCH_SIZE = 512
_SHARDS_PER_TASK = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TILE_RESULT_TYPE = pa.struct(
    [("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())]
)


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplanes for ``tables`` hash tables of ``bits`` bits each, for vectors of any dimension."""

    bits: int
    tables: int
    seed: int
    _normals: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_probability: float, seed: int
    ) -> "Hyperplanes":
        """Choose the signature width from the vector count, and enough tables to meet ``miss_probability``."""
        bit_collision_prob = 1 - math.acos(threshold) / math.pi

        def required_tables(bits: int) -> int:
            return math.ceil(
                math.log(miss_probability) / math.log1p(-(bit_collision_prob**bits))
            )

        candidate_bits = range(num_vectors.bit_length() + _EXTRA_BITS, 0, -1)
        bits = next(
            (
                bits
                for bits in candidate_bits
                if required_tables(bits) <= _MAX_HASH_TABLES
            ),
            1,
        )
        return cls(bits, required_tables(bits), seed)

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature in each hash table."""
        dim = vectors.shape[1]
        if dim not in self._normals:
            self._normals[dim] = np.random.default_rng(self.seed).normal(
                size=(dim, self.tables * self.bits)
            )
        sign_bits = (vectors @ self._normals[dim] > 0).reshape(
            len(vectors), self.tables, self.bits
        )
        return sign_bits @ (1 << np.arange(self.bits))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    within: str | None = None,
    miss_probability: float = MISS_PROBABILITY,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by ``embedding`` and return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold`` and they
    have the same value in the ``within`` column, if given. There are no false positives. A pair at the
    threshold is missed with probability at most ``miss_probability``, and more similar pairs far less often.
    Each component is identified by its smallest id, which is the one kept. ``block_size`` bounds the work
    per task and does not affect the result.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null
    in ``within``. A row with a null id also has no links and is kept with a null component. Vectors of
    different dimensions are never linked. Duplicate rows get identical results and are linked to each other.
    Other columns are ignored regardless of name, and empty input gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vectors = _with_content_hash(embeddings, within)
    content_hashes = materialize(vectors.select("vec_id", "content"))
    with scratch_tables(embeddings.sparkSession) as store:
        by_content = vectors.filter("content IS NOT NULL").groupBy(
            "content", "scope", "embedding"
        )
        unique_vectors = store(
            by_content.agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
        )
        planes = Hyperplanes.sized_for(
            unique_vectors.count(), threshold, miss_probability, seed
        )

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in (chunk for batch in batches for chunk in split_batch(batch)):
                results = [
                    row
                    for tile in zip(*tiles.columns)
                    for row in _verify_tile(*tile, planes, threshold)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(results, _TILE_RESULT_TYPE)
                )

        tiles = _build_tiles(unique_vectors, planes, block_size, store)
        tile_results = store(
            tiles.mapInArrow(verify_tiles, "node bigint, links bigint, root bigint")
        )
        link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(tile_results.select("node", "root"))
        assignments = materialize(
            unique_vectors.join(link_counts, "node", "left")
            .join(components, "node", "left")
            .selectExpr(
                "content",
                "weight - 1 + coalesce(links, 0) AS links",
                "coalesce(component_id, node) AS root",
            )
        )
    return salted_join(
        content_hashes, assignments, ["content"], "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )


def _with_content_hash(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add a 128-bit ``content`` hash of the scope and embedding, or null for vectors that cannot be linked."""
    scope = F.col(within) if within else F.lit(0)
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"), scope.alias("scope"), "embedding"
    )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND scope IS NOT NULL"
        " AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    hash_halves = (
        F.xxhash64(F.lit(half), "scope", "embedding").alias(half)
        for half in ("high", "low")
    )
    return vectors.withColumn("content", F.when(is_valid, F.struct(*hash_halves)))


def _find_bucket_collisions(
    unique_vectors: DataFrame, planes: Hyperplanes
) -> DataFrame:
    """Return ``bucket`` and ``node`` for every entry in a bucket with at least two members."""
    num_shards = _SHARDS_PER_TASK * task_count(unique_vectors.sparkSession)

    def bucketize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_entries_by_shard(chunk, planes, num_shards)
            for batch in batches
            for chunk in split_batch(batch)
        )

    vectors = unique_vectors.select(
        "node", F.xxhash64("scope", F.size("embedding")).alias("space"), "embedding"
    )
    packed = vectors.mapInArrow(
        bucketize,
        "shard bigint, is_shared boolean, bucket array<bigint>, node array<bigint>",
    )
    entries = packed.repartition("shard").select(
        "shard", "is_shared", F.inline(F.arrays_zip("bucket", "node"))
    )
    entry_count = F.count("*").over(Window.partitionBy("shard", "bucket"))
    return (
        entries.withColumn("met", entry_count)
        .filter("is_shared OR met > 1")
        .select("bucket", "node")
    )


def _pack_entries_by_shard(
    vectors: pa.RecordBatch, planes: Hyperplanes, num_shards: int
) -> pa.RecordBatch:
    """Pack a batch's entries for all hash tables into per-shard arrays, which is much cheaper than one row each.

    The first two members of a bucket are sharded by bucket, to detect collisions across batches. Any further
    members are already known to collide and are sharded by id, so that hot buckets do not cause skew.
    """
    nodes, space_hashes = vectors["node"].to_numpy(), vectors["space"].to_numpy()
    signatures = (
        _compute_signatures(vectors["embedding"], planes) ^ space_hashes[:, None]
    ) % 2**_SIGNATURE_BITS
    buckets = (np.arange(planes.tables) << _SIGNATURE_BITS | signatures).ravel()
    bucket_order = np.argsort(buckets, kind="stable")
    buckets, nodes = buckets[bucket_order], nodes[bucket_order // planes.tables]
    is_shared = np.zeros(len(buckets), bool)
    is_shared[2:] = buckets[2:] == buckets[:-2]

    shard = (
        np.where(is_shared, nodes, buckets).view(np.uint64) * _HASH_MULTIPLIER >> 32
    ).astype(np.int64) % num_shards
    order = np.lexsort((is_shared, shard))
    starts = np.flatnonzero(np.diff((2 * shard + is_shared)[order], prepend=-1))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    packed = (
        pa.ListArray.from_arrays(offsets, values[order]) for values in (buckets, nodes)
    )
    columns = [shard[order[starts]], is_shared[order[starts]], *packed]
    return pa.record_batch(columns, ["shard", "is_shared", "bucket", "node"])


def _compute_signatures(embeddings: pa.ListArray, planes: Hyperplanes) -> np.ndarray:
    """Compute ``planes.signatures`` in batches for vectors of mixed dimensions."""
    dims = embeddings.value_lengths().to_numpy()
    signatures = np.empty((len(dims), planes.tables), np.int64)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for batch_indices in np.array_split(
            indices, math.ceil(len(indices) / _SIGNATURE_BATCH_SIZE)
        ):
            signatures[batch_indices] = planes.signatures(
                _rescale_embeddings(embeddings.take(batch_indices))
            )
    return signatures


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Return the earliest ``bucket`` and its ``count`` per member set, since later ones repeat the same pairs."""
    membership_key = F.struct(F.min("node"), F.bit_xor(F.xxhash64("node"))).alias(
        "members"
    )
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("count"), membership_key)
    return (
        buckets.groupBy("count", "members")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )


def _build_tiles(
    unique_vectors: DataFrame,
    planes: Hyperplanes,
    block_size: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build one row per pair of blocks in each bucket with collisions, holding the vectors of both blocks."""
    entries = store(_find_bucket_collisions(unique_vectors, planes))
    candidates = salted_join(
        entries, _deduplicate_buckets(entries), ["bucket"], "node"
    ).join(unique_vectors, "node")

    num_blocks = F.ceil(F.col("count") / block_size)
    blocked = candidates.withColumn("own", F.pmod(F.xxhash64("node"), num_blocks))
    blocked = blocked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    member = F.struct(
        "node",
        "weight",
        F.signum(F.col("own") - F.col("other")).alias("side"),
        "embedding",
    )
    tiles = blocked.groupBy(
        "bucket",
        "scope",
        F.size("embedding"),
        F.least("own", "other"),
        F.greatest("own", "other"),
    )
    table_idx = F.shiftright("bucket", _SIGNATURE_BITS).alias("table")
    return tiles.agg(F.collect_list(member).alias("members")).select(
        table_idx, "members"
    )


def _verify_tile(
    table_idx: pa.Scalar, members: pa.ListScalar, planes: Hyperplanes, threshold: float
) -> list[tuple]:
    """Return ``(node, weighted count of new links, smallest reachable node)`` for each linked member of a tile.

    ``side`` is -1 or 1 when two different blocks are compared, and 0 when a block is compared with itself.
    """
    *scalar_columns, embeddings = members.values.flatten()
    nodes, weights, sides = (column.to_numpy() for column in scalar_columns)
    vectors = _rescale_embeddings(embeddings)
    norms = np.linalg.norm(vectors, axis=1)
    is_candidate = sides[:, None] < sides if sides.any() else nodes[:, None] < nodes
    left, right = np.nonzero(
        is_candidate & (vectors @ vectors.T / np.outer(norms, norms) >= threshold)
    )
    if not len(left):
        return []
    for prior_signatures in planes.signatures(vectors).T[: table_idx.as_py()]:
        is_new = prior_signatures[left] != prior_signatures[right]
        left, right = left[is_new], right[is_new]
        if not len(left):
            return []
    link_counts = np.bincount(left, weights[right], len(nodes)) + np.bincount(
        right, weights[left], len(nodes)
    )
    roots = dict(spanning_edges(nodes, left, right))
    return [
        (node, int(count), roots.get(node, node))
        for node, count in zip(nodes.tolist(), link_counts)
        if count
    ]


def _rescale_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to doubles, each scaled so that its largest magnitude is near 1.

    Scaling by a power of two adds no rounding error and prevents overflow when squaring.
    """
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
