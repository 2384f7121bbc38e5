"""Collect or broadcast lookup tables and aggregates after checking that they are small enough."""

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.sources.literals import array_literal
from cabcast.sources.workspace import cached, materialize

# Callers pass a few ids, timestamps and numbers per row, so these limits are at most 10 MB and 100 MB.
SMALL_TABLE_ROWS = 100_000
BROADCAST_ROWS = 1_000_000
# Non-negative ids below this limit can be used as array indices.
INLINE_IDS = 4096


def collect_if_small(table: DataFrame) -> DataFrame | None:
    """Collect the table into a local relation, or return None if it exceeds ``SMALL_TABLE_ROWS``."""
    head = table.limit(SMALL_TABLE_ROWS + 1).toArrow()
    if head.num_rows > SMALL_TABLE_ROWS:
        return None
    return table.sparkSession.createDataFrame(head, table.schema)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Runs a count, so materialize or cache it first."""
    return table.count() <= BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to the lookup side of a join if it passes ``fits_broadcast``."""
    return F.broadcast(table) if fits_broadcast(table) else table


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and add a broadcast hint if it is small.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    materialized = materialize_aggregate(table)
    return (
        F.broadcast(materialized)
        if materialized.isLocal()
        else broadcast_if_small(materialized)
    )


def materialize_aggregate(agg_df: DataFrame) -> DataFrame:
    """Eagerly evaluate an aggregate once, into a local relation if it is small or a scratch table otherwise."""
    with cached(agg_df) if agg_df.inputFiles() else nullcontext():
        local_df = collect_if_small(agg_df)
        return materialize(agg_df) if local_df is None else local_df


def collect_aggregate(agg_df: DataFrame) -> DataFrame:
    """Collect an aggregate known to be small into a local relation. Faster than ``materialize_aggregate``."""
    return agg_df.sparkSession.createDataFrame(agg_df.toArrow(), agg_df.schema)


class IdLookup:
    """Looks up integer ids in a table that has one row per ``feature`` and non-null ``id``.

    If the ids are few and small, their values are inlined as array literals indexed by id. This is
    much cheaper per row than a join, and lets many lookups share one whole-stage codegen loop.
    Otherwise the lookup falls back to a join.
    """

    def __init__(self, table: DataFrame):
        entries = table.take(INLINE_IDS + 1)
        can_inline = len(entries) <= INLINE_IDS and all(
            0 <= entry.id < INLINE_IDS for entry in entries
        )
        self._entries = entries if can_inline else None
        self.table = table if can_inline else materialize_lookup(table)

    def attach(
        self, rows: DataFrame, value: str, default_ids: Mapping[str, int | None]
    ) -> DataFrame:
        """Add the lookup column ``value`` as ``<feature>_<value>`` for each feature in ``default_ids``.

        ``default_ids`` maps each feature to an optional id used in place of null. Unmatched ids get null.
        """
        keys = {
            name: name if default is None else f"coalesce({name}, {default})"
            for name, default in default_ids.items()
        }
        if self._entries is not None:
            return rows.withColumns(
                {
                    f"{name}_{value}": self._inlined(name, value, key)
                    for name, key in keys.items()
                }
            )
        for name, key in keys.items():
            lookup_df = self.table.filter(F.col("feature") == name).selectExpr(
                "id AS _id", f"{value} AS {name}_{value}"
            )
            rows = rows.join(lookup_df, F.expr(f"{key} = _id"), "left").drop("_id")
        return rows

    def _inlined(self, name: str, value: str, key: str) -> Column:
        values_by_id = {
            entry.id: entry[value] for entry in self._entries if entry.feature == name
        }
        values = [values_by_id.get(i) for i in range(max(values_by_id, default=0) + 1)]
        index = F.expr(f"int(if({key} >= 0 AND {key} < {INLINE_IDS}, {key}, -1))")
        return F.get(array_literal(values, dict(self.table.dtypes)[value]), index)
