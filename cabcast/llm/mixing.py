"""Interleave sources to target weights by proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are randomly ordered and split into blocks. The stream is a sequence of slots
holding one block each. Block ``j`` of a source with share ``w`` is released at slot ``floor(j / w)`` and due
before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline,
so after any number of slots each source deviates from its target share by less than one block.

Shares are exact fractions, and slot ranges are scheduled in parallel. A range depends on earlier ranges
only through its backlog: the blocks that are released but not yet scheduled, at most one per source.
A first pass computes every backlog, so the order matches a sequential scheduler for any partitioning.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.hashing import uniform
from cabcast.llm.batches import flat_map, map_values
from cabcast.operators.lookup import SMALL_TABLE_ROWS
from cabcast.operators.parallel import task_count
from cabcast.operators.running import running_totals
from cabcast.sources.literals import literal_table
from cabcast.sources.workspace import materialize

BLOCK_DOCUMENTS = 4
# Every scheduling task needs all the weights, so they must be small enough to broadcast.
MAX_SOURCES = SMALL_TABLE_ROWS
MIX_COLUMNS = (
    "selected",
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_weight",
)
# (deadline, source index, block number). The smallest tuple is scheduled first.
_Block = tuple[int, int, int]


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    block_documents: int = BLOCK_DOCUMENTS,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign stream positions so that each ``source`` keeps its share of ``weights`` throughout the stream.

    The stream ends once any source has completed ``max_epochs`` epochs. Each use of a document produces
    a row with its ``position`` in the stream, its ``epoch``, its source's ``target_weight``, and its
    ``block`` with that block's ``release``, ``deadline`` and ``slot``. An unselected document produces
    one row with ``selected`` set to false and a null position and slot. The last block of an epoch may be
    partial, which leaves gaps in the positions. A release or deadline that overflows a bigint is null.

    The key None sets the weight of the null source. A source without a weight is never selected, and the
    weight of a source without documents is redistributed to the others. Texts are not read. Each source is
    ordered by a hash of ``doc_id`` and ``seed``; rows with duplicate or null ids count separately and are
    adjacent in that order. The new columns overwrite existing columns of the same names. Empty input
    returns an empty DataFrame.
    """
    _check_source_count(len(weights))
    if (
        block_documents < 1
        or max_epochs < 1
        or not all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "block_documents and max_epochs must be positive, and weights finite and not negative"
        )
    spark = documents.sparkSession
    rows = documents.drop(*MIX_COLUMNS).select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        uniform(F.lit(seed), "doc_id").alias("ticket"),
    )
    block_counts = {
        source: -(-size // block_documents)
        for source, size in _count_documents_by_source(rows, weights).items()
    }
    int_weights = _to_integer_weights(
        {source: weights[source] for source in block_counts}
    )
    period = sum(int_weights.values())
    end_slots = (
        _deadline_slot(max_epochs * block_counts[source] - 1, weight, period)
        for source, weight in int_weights.items()
    )
    n_slots = min(end_slots, default=0)

    names = sorted(int_weights, key=lambda source: (source is None, source))
    source_weights = [int_weights[name] for name in names]
    source_lookup = [
        dict(
            name=name,
            lane=i,
            share=int_weights[name] / period,
            blocks=block_counts[name],
        )
        for i, name in enumerate(names)
    ]
    source_lookup = literal_table(
        spark, source_lookup, "name string, lane int, share double, blocks bigint"
    )

    def get_slot_bounds(source: int | None, block: int) -> tuple | None:
        if source is None:
            return None
        bounds = _release_slot(block, source_weights[source], period), _deadline_slot(
            block, source_weights[source], period
        )
        return tuple(bound if bound < 2**63 else None for bound in bounds)

    slot_bounds = map_values(
        F.array("lane", "block"),
        lambda batch: [get_slot_bounds(*key) for key in batch],
        "release bigint, deadline bigint",
    )
    scheduled = (
        _ranked(rows)
        .join(F.broadcast(source_lookup), F.expr("source <=> name"), "left")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "block", F.expr(f"epoch * coalesce(blocks, 0) + rank div {block_documents}")
        )
        .join(
            _build_schedule(spark, source_weights, n_slots), ["lane", "block"], "left"
        )
        .withColumns({"selected": F.col("slot").isNotNull(), "window": slot_bounds})
    )
    return scheduled.filter("selected OR epoch = 0").selectExpr(
        "row.*",
        "selected",
        f"slot * {block_documents} + rank % {block_documents} AS position",
        "slot",
        "if(lane IS NULL, NULL, block) AS block",
        "window.release",
        "window.deadline",
        "epoch",
        "coalesce(share, 0) AS target_weight",
    )


def sort_by_stream_position(mixed: DataFrame) -> DataFrame:
    """Return the rows selected by ``mix_sources``, sorted by position and without the columns it added."""
    return mixed.filter("selected").orderBy("position").drop(*MIX_COLUMNS)


def build_mixed_stream(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return one epoch of the mixed stream in order, optimized for rows that are expensive to shuffle.

    Equivalent to ``mix_sources`` followed by ``sort_by_stream_position``, but only ids are ranked and
    scheduled. Full rows are shuffled twice: once to join their positions and once to sort.
    """
    join_key = F.expr("struct(doc_id, source) AS key")
    selected = mix_sources(
        documents.select("doc_id", "source"), weights, block_documents, seed=seed
    ).filter("selected")
    positions = materialize(
        selected.groupBy(join_key).agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
    )
    (end_position,) = positions.agg(
        F.expr("coalesce(max(array_max(positions)), 0) + 1")
    ).first()
    n_partitions = task_count(documents.sparkSession)
    return (
        documents.select(join_key, F.struct("*").alias("row"))
        .withColumn(
            "copy",
            F.expr(
                "row_number() OVER (PARTITION BY key ORDER BY xxhash64(string(row)))"
            ),
        )
        .join(positions.hint("shuffle_hash"), "key")
        .selectExpr("row", "try_element_at(positions, copy) AS position")
        .filter("position IS NOT NULL")
        .repartitionById(
            n_partitions, F.expr(f"int(position * {n_partitions} div {end_position})")
        )
        .sortWithinPartitions("position")
        .select("row.*")
    )


def compute_tempered_weights(
    documents: DataFrame,
    exponent: float = 0.5,
    max_epochs: int = 1,
    block_documents: int = 1,
) -> dict[str | None, float]:
    """Compute temperature sampling weights that downweight large sources.

    Each source contributes text in proportion to its character count raised to ``exponent``. Weights are
    capped at ``max_epochs`` times the source's size, so a tiny source neither ends the stream early nor
    repeats indefinitely. A null or empty text counts as one character.

    A partial block occupies a full slot. Given the stream's ``block_documents``, every source therefore
    gets at least one block, and a capped source's size is rounded up to whole blocks.
    """
    char_count = F.sum(F.greatest(F.length("text"), F.lit(1)))
    stats = (
        documents.groupBy(F.col("source").cast("string"))
        .agg(F.count("*"), char_count)
        .take(MAX_SOURCES + 1)
    )
    _check_source_count(len(stats))
    total = sum(chars for _, _, chars in stats)
    tempered_total = math.fsum(chars**exponent for _, _, chars in stats)

    def compute_weight(rows: int, chars: int) -> float:
        epochs = total * chars**exponent / tempered_total / chars
        if epochs >= max_epochs:
            return max_epochs * -(-rows // block_documents) * block_documents
        return max(rows * epochs, block_documents)

    return {source: compute_weight(rows, chars) for source, rows, chars in stats}


def earliest_deadline_first(weights: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield the source index and block number assigned to each slot, in slot order.

    Deadline ties are broken by the lowest source index.
    """
    return (
        (source, block) for _, (_, source, block) in _assign_slots(weights, 0, None, [])
    )


def _check_source_count(n_sources: int) -> None:
    if n_sources > MAX_SOURCES:
        raise ValueError(
            f"at most {MAX_SOURCES} sources can be mixed; give the small ones a common name"
        )


def _release_slot(block: int, weight: int, period: int) -> int:
    return block * period // weight


def _deadline_slot(block: int, weight: int, period: int) -> int:
    return -(-(block + 1) * period // weight)


def _count_released_before(slot: int, weights: Sequence[int]) -> list[int]:
    period = sum(weights)
    return [-(-slot * weight // period) for weight in weights]


def _latest_blocks(
    slot: int, weights: Sequence[int], sources: Iterable[int]
) -> list[_Block]:
    """Return the last block released before ``slot`` for each of ``sources``, earliest deadline first."""
    period = sum(weights)
    counts = _count_released_before(slot, weights)
    latest = ((source, counts[source] - 1) for source in sources)
    return sorted(
        (_deadline_slot(block, weights[source], period), source, block)
        for source, block in latest
    )


def _assign_slots(
    weights: Sequence[int], start: int, end: int | None, backlog: list[_Block]
) -> Iterator[tuple[int, _Block]]:
    """Yield each non-idle slot in ``[start, end)`` with its block. Unscheduled blocks stay in the ``backlog`` heap."""
    period = sum(weights)
    next_blocks = enumerate(_count_released_before(start, weights))
    pending = sorted(
        (_release_slot(block, weights[source], period), source, block)
        for source, block in next_blocks
    )
    for slot in count(start) if end is None else range(start, end):
        while pending[0][0] <= slot:
            _, source, block = pending[0]
            heapq.heapreplace(
                pending,
                (_release_slot(block + 1, weights[source], period), source, block + 1),
            )
            heapq.heappush(
                backlog, (_deadline_slot(block, weights[source], period), source, block)
            )
        if backlog:
            yield slot, heapq.heappop(backlog)


def _rehearse(start: int, end: int, weights: Sequence[int]) -> Iterator[tuple]:
    """Simulate a range from an empty backlog and yield its bounds and the sources with an unscheduled block."""
    unscheduled: list[_Block] = []
    for _ in _assign_slots(weights, start, end, unscheduled):
        pass
    yield start, end, [source for _, source, _ in unscheduled]


def _next_backlog(
    start: int,
    end: int,
    weights: Sequence[int],
    backlog: list[int],
    unscheduled: list[int],
) -> list[int]:
    """Return the sources that still have an unscheduled block at ``end``.

    ``backlog`` lists those sources at ``start``, and ``unscheduled`` comes from ``_rehearse``.
    A backlog can only delay other blocks, so blocks unscheduled in the simulation remain unscheduled. Backlog
    blocks fit any slot in the range, so the additional displaced blocks are those with the latest deadlines.
    """
    start_counts = _count_released_before(start, weights)
    end_counts = _count_released_before(end, weights)
    candidates = {
        source
        for source in range(len(weights))
        if end_counts[source] > start_counts[source]
    }.union(backlog)
    by_deadline = _latest_blocks(end, weights, candidates.difference(unscheduled))
    n_displaced = sum(end_counts) - end - len(unscheduled)
    return [
        *unscheduled,
        *(source for _, source, _ in by_deadline[len(by_deadline) - n_displaced :]),
    ]


def _build_schedule(
    spark: SparkSession, weights: Sequence[int], slots: int
) -> DataFrame:
    """Return the first ``slots`` assignments of ``earliest_deadline_first``, computed in parallel by slot range."""
    n_tasks = task_count(spark)
    # Initializing a range costs one step per source, so ranges shorter than that are not worth the overhead.
    range_size = max(-(-slots // n_tasks), len(weights), 1)
    ranges = spark.range(
        0, slots, range_size, min(n_tasks, spark.sparkContext.defaultParallelism)
    )
    ranges = ranges.selectExpr(
        "id AS start", f"least(id + {range_size}, {slots}) AS end"
    )
    simulated = flat_map(
        ranges, _rehearse, "start bigint, end bigint, left array<int>", weights=weights
    )
    backlogs: dict[int, list[int]] = {0: []}
    for start, end, unscheduled in sorted(simulated.collect()):
        backlogs[end] = _next_backlog(start, end, weights, backlogs[start], unscheduled)

    def schedule_range(start: int, end: int) -> Iterator[tuple]:
        for slot, (_, source, block) in _assign_slots(
            weights, start, end, _latest_blocks(start, weights, backlogs[start])
        ):
            yield source, block, slot

    # Spark estimates this table's size from the few input ranges, so without the hint it would broadcast every slot.
    return flat_map(ranges, schedule_range, "lane int, block bigint, slot bigint").hint(
        "merge"
    )


def _count_documents_by_source(
    rows: DataFrame, weights: Mapping[str | None, float]
) -> dict[str | None, int]:
    """Count the documents in each source that has a positive weight."""
    sources = [{"name": source} for source, weight in weights.items() if weight > 0]
    source_lookup = F.broadcast(
        literal_table(rows.sparkSession, sources, "name string")
    )
    return dict(
        rows.groupBy("source")
        .count()
        .join(source_lookup, F.expr("source <=> name"), "left_semi")
        .collect()
    )


def _to_integer_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Scale weights to integers with exactly the same ratios, using each weight's decimal string representation."""
    fractions = {source: Fraction(str(weight)) for source, weight in weights.items()}
    scale = math.lcm(*(weight.denominator for weight in fractions.values()))
    return {source: int(weight * scale) for source, weight in fractions.items()}


def _ranked(rows: DataFrame) -> DataFrame:
    """Rank each source's rows from 0 by the ``ticket`` hash. Hash ranges spread a large source across all tasks."""
    bucket_expr = f"int(ticket * {8 * task_count(rows.sparkSession)})"
    counted = running_totals(
        rows.withColumn("one", F.lit(1)),
        ["source"],
        "ticket, row.doc_id",
        bucket_expr,
        ["one"],
    )
    return counted.selectExpr("row", "source", "one_running - 1 AS rank")
