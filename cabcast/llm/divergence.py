"""Term distribution divergence between sources of a language, and between each source and its language.

Sources are compared only on the terms they contain: smoothing gives all of a source's unseen terms the same
probability, so their contribution to a distance is a single product. Sparse vectors are partitioned by block,
so even a single language is distributed across the cluster. Probabilities are fixed-point integers scaled
by 10**9, so arithmetic on them is exact.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.batches import map_partitions, text_or_empty
from cabcast.llm.joins import salted_join
from cabcast.llm.term_vectors import GROUP, MIN_DOCUMENTS, source_vectors
from cabcast.operators.lookup import broadcast_if_small
from cabcast.operators.parallel import task_count
from cabcast.sources.workspace import materialize

SMOOTHING = 5
TOP_TERMS = 50
SHARE_SCALE = 10**9
# Term rows set index and source-pair rows set item. The remaining rows count the terms with a given share.
_BLOCK_STATS_SCHEMA = (
    "lang string, source string, index bigint, item string, share bigint, value bigint"
)


def audit_sources(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Rank pairwise source distances and overrepresented terms for each ``lang`` and ``source``.

    Given the V terms that ``source_vectors`` keeps, a term with ``count`` of a group's N occurrences has the
    scaled probability ``1 + floor(10**9 * (count + smoothing) / (N + smoothing * V))``. Rows with ``part`` 'pair'
    list every other source of the language with its L1 distance over all V terms. Rows with ``part`` 'term' list
    the ``top_terms`` terms in the source whose probability most exceeds the language-wide probability. Each
    part is ranked by descending ``value``, with ties broken by the byte order of ``item``.

    A null ``text``, ``lang`` or ``source`` is treated as empty. Sources without terms are still compared, and all
    distances are 0 in a language without terms. Duplicate rows are each counted, texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """
    if smoothing < 1 or top_terms < 1:
        raise ValueError("smoothing and top_terms must be positive")

    def compare_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (lang, _, lang_mass), block in groupby(rows, itemgetter(0, 1, 2)):
            vectors = (
                (source, mass, *np.array(vector))
                for _, _, _, source, mass, *vector in block
            )
            stats = _compare_block(*zip(*vectors), lang_mass, smoothing, top_terms)
            yield from ((lang, *stat) for stat in stats)

    vocabulary, sums = source_vectors(documents, min_documents)
    group_stats = materialize(
        _compute_group_stats(documents, vocabulary, sums, smoothing)
    )
    blocks = (
        sums.join(broadcast_if_small(group_stats), list(GROUP))
        .select("lang", "block", "lang_mass", "source", "mass", "indices", "values")
        .repartition(task_count(documents.sparkSession), "lang", "block")
        .sortWithinPartitions("lang", "block")
    )
    block_stats = materialize(
        map_partitions(blocks, compare_blocks, _BLOCK_STATS_SCHEMA)
    )
    term_scores = block_stats.join(vocabulary, ["lang", "index"]).withColumn(
        "item", F.col("term")
    )
    distances = _ranked(_compute_pairwise_distances(group_stats, block_stats), "pair")
    return distances.union(
        _ranked(term_scores, "term").filter(F.col("rank") <= top_terms)
    )


def _compute_group_stats(
    documents: DataFrame, vocabulary: DataFrame, sums: DataFrame, smoothing: int
) -> DataFrame:
    """Compute each group's vocabulary size, smoothed group and language totals, and unseen-term probability."""
    zero_totals = documents.select(
        *(text_or_empty(name).alias(name) for name in GROUP), F.lit(0).alias("total")
    )
    block_totals = sums.selectExpr(
        *GROUP, "aggregate(values, 0L, (total, count) -> total + count) AS total"
    )
    totals = (
        block_totals.union(zero_totals)
        .groupBy(*GROUP)
        .agg(F.sum("total").alias("total"))
    )
    return totals.join(vocabulary.groupBy("lang").count(), "lang", "left").selectExpr(
        *GROUP,
        "nvl(count, 0) AS n_terms",
        f"total + {smoothing} * nvl(count, 0) AS mass",
        f"sum(total) OVER (PARTITION BY lang) + {smoothing} * nvl(count, 0) AS lang_mass",
        f"1 + {smoothing * SHARE_SCALE}L div greatest(mass, 1) AS unused",
    )


def _compare_block(
    sources: tuple[str, ...],
    masses: tuple[int, ...],
    indices: tuple[np.ndarray, ...],
    counts: tuple[np.ndarray, ...],
    lang_mass: int,
    smoothing: int,
    top_terms: int,
) -> Iterator[tuple]:
    """Yield each source's top terms, probability histogram and shared-term distance corrections for one block."""

    def smoothed_probs(term_counts: list[int] | np.ndarray, mass: int) -> np.ndarray:
        return (
            1 + SHARE_SCALE * (np.array(term_counts, object) + smoothing) // mass
        ).astype(np.int64)

    sizes = list(map(len, indices))
    src_ids = np.repeat(np.arange(len(sources)), sizes)
    offsets = np.cumsum([0, *sizes])
    terms, term_idx = np.unique(np.concatenate(indices), return_inverse=True)
    probs = np.concatenate(list(map(smoothed_probs, counts, masses)))
    unseen_probs = np.concatenate([smoothed_probs([0], mass) for mass in masses])
    excess = (
        probs
        - smoothed_probs(
            np.bincount(term_idx, np.concatenate(counts)).astype(np.int64), lang_mass
        )[term_idx]
    )
    for src_id, source in enumerate(sources):
        span = slice(offsets[src_id], offsets[src_id + 1])
        for pos in span.start + np.flatnonzero(
            excess[span] >= max(np.sort(excess[span])[-top_terms:][0], 1)
        ):
            yield source, terms.item(term_idx[pos]), None, None, excess.item(pos)
        for prob, count in zip(*np.unique(probs[span], return_counts=True)):
            yield source, None, None, int(prob), int(count)

        dense_probs = np.zeros(len(terms), np.int64)
        dense_probs[term_idx[span]] = probs[span]
        shared = span.stop + np.flatnonzero(dense_probs[term_idx[span.stop :]])
        p = dense_probs[term_idx[shared]]
        q = probs[shared]
        p0 = unseen_probs[src_id]
        q0 = unseen_probs[src_ids[shared]]
        deltas = np.bincount(
            src_ids[shared], abs(p - q) - abs(p - q0) - abs(p0 - q) + abs(p0 - q0)
        )
        yield from (
            (source, None, sources[other], None, int(deltas[other]))
            for other in np.flatnonzero(deltas)
        )


def _compute_pairwise_distances(
    group_stats: DataFrame, block_stats: DataFrame
) -> DataFrame:
    """Compute L1 distances from an all-terms-unseen baseline plus per-source and shared-term corrections."""
    other_sources = group_stats.selectExpr(
        "lang", "source AS item", "unused AS other_unused"
    )
    pairs = materialize(
        salted_join(group_stats, other_sources, ["lang"], "source").filter(
            "source != item"
        )
    )
    baseline = pairs.filter("source < item").selectExpr(
        *GROUP, "item", "n_terms * abs(unused - other_unused) AS value"
    )
    histogram = (
        block_stats.filter("share IS NOT NULL")
        .groupBy(*GROUP, "share")
        .agg(F.sum("value").alias("terms"))
    )
    correction_expr = "terms * (abs(share - other_unused) - abs(unused - other_unused))"
    per_source = histogram.join(pairs, list(GROUP)).selectExpr(
        *GROUP, "item", correction_expr
    )
    shared = block_stats.filter("item IS NOT NULL").select(*GROUP, "item", "value")

    pair_key = (
        F.least("source", "item").alias("one"),
        F.greatest("source", "item").alias("other"),
    )
    distances = (
        baseline.union(per_source)
        .union(shared)
        .groupBy("lang", *pair_key)
        .agg(F.sum("value").alias("value"))
    )
    return distances.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _ranked(items: DataFrame, part: str) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return items.selectExpr(*GROUP, f"'{part}' AS part", "item", "value", rank_expr)
