"""Build a trie of shared conversation prefixes and compute the savings from prefix caching.

A turn id is a big-endian 128-bit hash of its role and text, and a conversation key is the concatenation of
its turn ids. Text is never shuffled. Tasks insert the keys into adaptive radix trees, which branch on single
bytes, and emit a trie node at every turn id boundary.

Tree size and key length stay bounded regardless of input size:

* Duplicate keys are pre-aggregated and inserted once.
* A node with too many keys under it is treated as skewed, and its children are split across trees. Each tree
  emits partial aggregates for the node, and only the tree with its minimum ``conv_id`` counts the node itself.
* Long conversations are split into bands. A band's key starts with a hash of all preceding turns, which links
  its tree to the end of the previous band. Deeper bands are aggregated first and rolled up.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import add, attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.batches import map_partitions
from cabcast.llm.joins import salted_join
from cabcast.llm.radix_tree import Node
from cabcast.operators.parallel import task_count
from cabcast.operators.running import running_totals
from cabcast.sources.workspace import materialize, scratch_tables

ID_BYTES = 16
BAND_TURNS = 64
TREE_KEYS = 1024
_TURNS_PER_SEGMENT = 4096
_SUBTREE_COLUMNS = ("children_below", "leaves_below", "saved_below")
_NODE_PARTS_SCHEMA = (
    "node_id string, conv_id bigint, depth bigint, parent_conv_id bigint, is_band_top boolean, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
)


class Trie(NamedTuple):
    """The trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node_id``."""

    nodes: DataFrame
    ends: DataFrame


class _Path(NamedTuple):
    """A distinct key. ``owners`` holds the minimum ``conv_id`` of each skewed node; these always lead the path."""

    subtree: bytes
    key: bytes
    conv_id: int
    copies: int
    start_depth: int
    tokens: list[int]
    owners: list[int]
    children_below: int
    leaves_below: int
    saved_below: int

    def owner(self, level: int) -> int:
        return self.owners[level] if level < len(self.owners) else self.conv_id


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_turns: int = BAND_TURNS,
    tree_keys: int = TREE_KEYS,
) -> Trie:
    """Build a trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with one node per distinct prefix.

    A node covers the conversations that start with its ``depth`` turns; the root covers all of them. Each node
    has their minimum id as ``conv_id``, its parent's as ``parent_conv_id``, and the counts ``n_convs`` and
    ``n_children``. Over its subtree, including the node itself, ``n_leaves`` counts the leaf nodes and
    ``saved_tokens`` the UTF-8 bytes saved by reading shared text once instead of once per conversation.

    ``conversations`` may include ids with no turns, which end at the root. A null role or text is treated as
    empty. Null turn numbers sort first and ties are broken by hash; a duplicate row counts as another turn.
    Rows with a null id and extra columns are ignored, and there is no root if there are no conversations.
    ``band_turns`` and ``tree_keys`` bound per-task memory and do not affect the metrics.
    """
    if band_turns < 1 or tree_keys < 1:
        raise ValueError("band_turns and tree_keys must be positive")
    with scratch_tables(turns.sparkSession) as store:
        bands = materialize(
            _build_bands(store(_hash_turns(turns)), conversations, band_turns)
        )
        bands_with_sums = bands.selectExpr(
            "*", *(f"0L AS {name}" for name in _SUBTREE_COLUMNS)
        )
        if (deeper_bands := bands_with_sums.filter("start_depth > 0")).count():
            bands_with_sums = _with_subtree_sums(
                bands,
                _build_node_parts(deeper_bands, tree_keys, store).filter("is_band_top"),
            )
        # Drop band roots: each is already emitted as the last node of the previous band.
        parts = materialize(
            _build_node_parts(bands_with_sums, tree_keys, store).filter(
                "NOT is_band_top"
            )
        )
    sums = (
        F.sum(name).alias(name)
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
    )
    nodes = parts.groupBy("conv_id", "depth", "parent_conv_id", "node_id").agg(*sums)
    return Trie(
        nodes,
        bands.filter("has_last_turn").selectExpr("conv_id", "md5(key) AS node_id"),
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-separated ids that end at each node.

    A digest cannot be partially aggregated, so each node's ids are sorted on disk and streamed into the hash.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node_id, node_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, (_, conv_id) in enumerate(node_rows):
                hasher.update(b",%d" % conv_id if index else b"%d" % conv_id)
            yield node_id, hasher.hexdigest()

    sorted_ends = (
        trie.ends.select("node_id", "conv_id")
        .repartition("node_id")
        .sortWithinPartitions("node_id", "conv_id")
    )
    joined = trie.nodes.join(
        map_partitions(sorted_ends, compute_digests, "node_id string, digest string"),
        "node_id",
        "left",
    )
    node_columns = trie.nodes.drop("node_id").columns
    return joined.selectExpr(
        *node_columns, "nvl(digest, sha2('', 256)) AS ends_sha256", "node_id"
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    role, text = (f"coalesce(string({name}), '')" for name in ("role", "text"))
    return turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        f"left(sha2(concat(octet_length({role}), ':', {role}, {text}), 256), {2 * ID_BYTES}) AS id",
        f"octet_length({text}) AS tokens",
    )


def _build_bands(
    hashed_turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return the ``key``, per-id ``tokens`` and ``has_last_turn`` for each conversation and ``start_depth``.

    A full band is always followed by another, possibly empty, so that a band root covers all of its conversations.
    """
    rows = hashed_turns.selectExpr("*", "1 AS one")
    segment = f"turn div {_TURNS_PER_SEGMENT}"
    band = F.expr(
        f"explode(sequence((one_running - 1) div {band_turns}, one_running div {band_turns})) AS band"
    )
    band_rows = running_totals(rows, ["conv_id"], "turn, id", segment, ["one"]).select(
        "*", band
    )
    band_rows = band_rows.selectExpr(
        "conv_id",
        f"band * {band_turns} AS start_depth",
        "if(one_running > start_depth, struct(one_running, id, tokens), NULL) AS said",
    )
    if conversations is not None:
        root_rows = conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS start_depth"
        ).dropna()
        band_rows = band_rows.unionByName(root_rows, allowMissingColumns=True)
    band_window = "PARTITION BY conv_id ORDER BY start_depth"
    over_preceding = (
        f"OVER ({band_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    hash_halves = (
        f"lpad(hex(nvl(bit_xor(xxhash64({half}, said)) {over_preceding}, 0)), {ID_BYTES}, '0')"
        for half in range(2)
    )
    return (
        band_rows.groupBy("conv_id", "start_depth")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
        .selectExpr(
            "conv_id",
            "start_depth",
            f"unhex(concat({', '.join(hash_halves)}, array_join(said.id, ''))) AS key",
            "array(0) || said.tokens AS tokens",
            f"(size(said) > 0 OR start_depth = 0) AND lead(size(said), 1, 0) OVER ({band_window}) = 0 AS has_last_turn",
        )
    )


def _with_subtree_sums(bands: DataFrame, band_roots: DataFrame) -> DataFrame:
    """Roll up each band root's sums into the earlier bands of its minimum ``conv_id``.

    Leaf counts are adjusted because the previous band counted each band root as a leaf.
    """
    sums = band_roots.groupBy("conv_id", F.col("depth").alias("start_depth"))
    sums = sums.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_children", "n_leaves", "saved_tokens")
        )
    )
    bottom_up_window = "PARTITION BY conv_id ORDER BY start_depth DESC"
    over_deeper_bands = (
        f"OVER ({bottom_up_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    child_count = f"nvl(lag(n_children) OVER ({bottom_up_window}), 0)"
    return bands.join(sums, ["conv_id", "start_depth"], "left").selectExpr(
        *bands.columns,
        f"{child_count} AS children_below",
        f"nvl(sum(n_leaves - 1) {over_deeper_bands}, 0) + least({child_count}, 1) AS leaves_below",
        f"nvl(sum(saved_tokens) {over_deeper_bands}, 0) AS saved_below",
    )


def _build_node_parts(
    bands: DataFrame, tree_keys: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return partial aggregates, one row per tree and node. Only skewed nodes have multiple rows."""

    def build_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        paths: list[_Path] = []
        for _, subtree in groupby(rows, itemgetter(0)):
            paths += map(_Path._make, subtree)
            if len(paths) >= tree_keys:
                yield from _build_tree_parts(paths)
                paths = []
        yield from _build_tree_parts(paths)

    sums = (F.sum(name).alias(name) for name in _SUBTREE_COLUMNS)
    grouped_by_key = bands.groupBy("key", "start_depth", "tokens")
    keys = store(
        grouped_by_key.agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), *sums
        )
    )
    nodes = keys.selectExpr("*", "explode(sequence(1, size(tokens))) AS ids")
    nodes = nodes.selectExpr(
        "conv_id",
        "start_depth",
        f"unhex(md5(substring(key, 1, {ID_BYTES} * ids))) AS node",
    )
    key_counts = nodes.groupBy("node").agg(
        F.count("*").alias("keys"), F.min("conv_id").alias("owner")
    )
    owners = salted_join(
        nodes, key_counts.filter(F.col("keys") > tree_keys), ["node"], "conv_id"
    )
    owners = owners.groupBy("conv_id", "start_depth").agg(
        F.sort_array(F.collect_list("owner")).alias("owners")
    )
    paths = (
        keys.join(owners, ["conv_id", "start_depth"], "left")
        .withColumn("owners", F.coalesce("owners", F.array()))
        .withColumn(
            "subtree", F.expr(f"substring(key, 1, {ID_BYTES} * (size(owners) + 1))")
        )
        .select(*_Path._fields)
        .repartition(task_count(bands.sparkSession), "subtree")
        .sortWithinPartitions("subtree")
    )
    return map_partitions(paths, build_trees, _NODE_PARTS_SCHEMA)


def _build_tree_parts(paths: list[_Path]) -> list[tuple]:
    root, parts = Node(), []
    for path in sorted(paths, key=attrgetter("conv_id")):
        root.insert(path.key, path)
    for node in root.children:
        _collect_subtree_parts(node, 0, None, parts)
    return parts


def _collect_subtree_parts(
    node: Node, start: int, parent_id: int | None, parts: list[tuple]
) -> tuple[int, int, int, int]:
    """Append to ``parts`` the trie nodes past byte ``start`` of a radix node's path, and all their descendants.

    Return their contribution to the parent trie node: conversation, child, leaf and saved token counts.
    """
    first_path, terminal = node.first, node.value
    levels = range(start // ID_BYTES, node.end // ID_BYTES)
    owners = [parent_id, *map(first_path.owner, levels)]
    sums = (
        (
            terminal.copies,
            terminal.children_below,
            terminal.leaves_below,
            terminal.saved_below,
        )
        if terminal
        else (0, 0, 0, 0)
    )
    for child in node.children:
        sums = tuple(
            map(add, sums, _collect_subtree_parts(child, node.end, owners[-1], parts))
        )
    n_convs, n_children, n_leaves, saved_tokens = sums
    for level in reversed(levels):
        owner = owners.pop()
        is_owner = int(owner == first_path.conv_id)
        n_leaves += not n_children and level >= len(first_path.owners)
        saved_tokens += (n_convs - is_owner) * first_path.tokens[level]
        node_id = hashlib.md5(
            first_path.key[: ID_BYTES * (level + 1)], usedforsecurity=False
        ).hexdigest()
        depth = first_path.start_depth + level
        parts.append(
            (
                node_id,
                owner,
                depth,
                owners[-1],
                depth > level == 0,
                n_convs,
                n_children,
                n_leaves,
                saved_tokens,
            )
        )
        n_children = is_owner
    return n_convs, n_children, n_leaves, saved_tokens
