"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): if two fingerprints
differ in at most ``max_distance`` bits, some mask excludes all of those bits, so the pair shares a bucket
in that mask's hash table. Fingerprints are deduplicated before hashing. Oversized buckets are split
recursively on the bits their mask excluded, which bounds bucket size without missing any pair.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import cycle, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabcast.llm.batches import flat_map, map_values, text_or_empty
from cabcast.llm.components import connected_components, spanning_edges
from cabcast.llm.joins import salted_join
from cabcast.sources.literals import array_literal
from cabcast.sources.workspace import materialize, scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 1024
_HASH_SEED = 42
# The number of hash tables doubles with each bit of Hamming distance, reaching 127 at this limit.
_MAX_SUPPORTED_DISTANCE = 6


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint), ``component_id`` and ``kept`` for each input row.

    See ``simhash`` for how texts are fingerprinted, including null, empty and long texts, and
    ``group_fingerprints`` for the grouping rules. Other columns are ignored regardless of their names.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(F.col("doc_id").cast("bigint"), fingerprint)
    )
    return group_fingerprints(fingerprints, max_distance, bucket_size)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate, keeping rows whose ``doc_id`` is null or the smallest in its group. Preserves all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, shingle_words, max_distance)
        .filter("NOT kept")
        .select("doc_id")
    )
    # Use a shuffle hash join to avoid sorting the texts.
    return documents.join(
        duplicate_ids.hint("shuffle_hash"),
        documents["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    is treated as a single shingle. Null texts and texts with no words have fingerprint zero.
    """
    return map_values(
        text,
        lambda texts: [_fingerprint(text or "", shingle_words) for text in texts],
        "bigint",
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Fingerprints within Hamming distance ``max_distance`` are connected. Each connected component is
    identified by its smallest id, which is marked as kept. ``bucket_size`` limits the comparisons in a
    task and does not affect the result. Duplicate rows are all returned with the same values. An id that
    is the minimum for two fingerprints merges their groups. Rows with a null id are never connected,
    have a null component and are kept. Empty input produces empty output.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    valid_rows = fingerprints.dropna(subset=["doc_id", "fingerprint"])
    nodes = materialize(
        valid_rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    with scratch_tables(fingerprints.sparkSession) as write_scratch:
        edges = _find_edges(
            nodes, max_distance, max(bucket_size, 2**max_distance), write_scratch
        )
        components = nodes.join(connected_components(edges), "node", "left")
    labels = components.selectExpr(
        "fingerprint", "coalesce(component_id, node) AS component_id"
    )
    return salted_join(
        fingerprints, labels, ["fingerprint"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, component_id) AS component_id",
        "coalesce(doc_id = component_id, true) AS kept",
    )


def build_covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include ``fixed_bits``.

    Any ``max_distance`` other bits are all excluded by at least one mask. Each free bit is assigned a
    non-zero vector over GF(2) of dimension ``max_distance + 1``, and mask ``v`` contains the bits whose
    vector has an odd dot product with ``v``. For any ``max_distance`` vectors, some ``v`` is orthogonal to all.
    """
    # Assign unit vectors first so that every mask gains a bit whenever more than max_distance bits are free.
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = list(
        zip((bit for bit in range(64) if not fixed_bits >> bit & 1), cycle(vectors))
    )
    masks = {
        fixed_bits
        | sum(1 << bit for bit, vector in free_bits if (vector & v).bit_count() % 2)
        for v in vectors
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _find_edges(
    nodes: DataFrame,
    max_distance: int,
    bucket_size: int,
    write_scratch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges connecting all near-duplicate fingerprints. Each iteration rehashes the oversized buckets."""
    pending, masks, bucket_dfs = (
        nodes.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        families = array_literal(
            (build_covering_masks(max_distance, mask) for mask in masks),
            "array<bigint>",
        )
        family = F.element_at(
            families,
            F.array_position(array_literal(masks, "bigint"), F.col("mask")).cast("int"),
        )
        entries = pending.withColumn("mask", F.explode(family)).selectExpr(
            "*", "fingerprint & mask AS bucket"
        )
        sizes = write_scratch(
            entries.groupBy("mask", "bucket")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = write_scratch(
            salted_join(entries, sizes, ["mask", "bucket"], "node")
        )
        within_limit = F.col("size") <= bucket_size
        members = F.collect_list(F.struct("node", "fingerprint")).alias("members")
        buckets = candidates.filter(within_limit).groupBy("mask", "bucket").agg(members)
        bucket_dfs.append(buckets.select("members.node", "members.fingerprint"))
        pending = candidates.filter(~within_limit).select("node", "fingerprint", "mask")
        masks = [
            mask
            for (mask,) in sizes.filter(~within_limit)
            .select("mask")
            .distinct()
            .collect()
        ]
    return flat_map(
        reduce(DataFrame.union, bucket_dfs),
        _link_bucket,
        "node bigint, root bigint",
        max_distance=max_distance,
    )


def _link_bucket(
    nodes: list[int], fingerprints: list[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return spanning_edges(
        np.array(nodes),
        *np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance),
    )
