"""Point-in-interval and as-of joins.

A pure range join compares every row with every interval. Here each interval is exploded into the
fixed-width time slots it overlaps, which turns the range join into an equi-join on the slot.
Intervals never overlap, so the join does not duplicate rows.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.times import slot_number, slot_start
from cabcast.operators.lookup import materialize_lookup
from cabcast.operators.running import running_totals
from cabcast.sources.workspace import materialize


def join_as_of(
    df: DataFrame,
    time_col: str,
    readings: DataFrame,
    reading_time_col: str,
    max_age: timedelta,
    slot: timedelta,
) -> DataFrame:
    """Left join each row to the latest reading at or before ``time_col`` that is at most ``max_age`` old.

    Unmatched rows get nulls. Readings with the same timestamp must be exact duplicates.
    """
    reading_time = F.col(reading_time_col)
    event_time = F.col(time_col)
    slots = F.sequence(
        slot_number(reading_time_col, slot), slot_number("_expires", slot)
    )
    lookup_df = (
        readings.distinct()
        .withColumn("_expires", reading_time + max_age)
        .withColumn("_slot", F.explode(slots))
        .withColumn(
            "_next",
            F.lead(reading_time).over(
                Window.partitionBy("_slot").orderBy(reading_time)
            ),
        )
        .filter(
            F.isnull("_next")
            | (F.col("_next") > F.greatest(reading_time, slot_start("_slot", slot)))
        )
    )
    is_current = event_time.between(reading_time, F.col("_expires")) & (
        F.isnull("_next") | (event_time < F.col("_next"))
    )
    joined = df.join(
        materialize_lookup(lookup_df),
        (slot_number(time_col, slot) == F.col("_slot")) & is_current,
        "left",
    )
    return joined.drop("_slot", "_next", "_expires")


@dataclass(frozen=True)
class Coverage:
    """An index of possibly overlapping time intervals, split at every boundary into disjoint segments."""

    pieces: DataFrame
    slot: timedelta
    first_slot: int
    last_slot: int

    @classmethod
    def of(
        cls,
        intervals: DataFrame,
        key: str,
        start_col: str,
        end_col: str,
        slot: timedelta,
    ) -> "Coverage":
        """Index ``[start_col, end_col)`` intervals per ``key``, ignoring null keys and empty intervals."""
        intervals = intervals.filter(
            F.col(key).isNotNull() & (F.col(end_col) > F.col(start_col))
        )
        deltas = (
            intervals.selectExpr(
                f"{key} AS _key",
                f"stack(2, {start_col}, 1, {end_col}, -1) AS (piece_start, change)",
            )
            .groupBy("_key", "piece_start")
            .agg(F.sum("change").alias("change"), F.lit(1).alias("edge"))
        )
        boundaries = materialize(
            running_totals(
                deltas, ["_key"], "piece_start", "date(piece_start)", ["change", "edge"]
            )
        )
        segment_ends = boundaries.selectExpr(
            "_key", "edge_running - 1 AS edge_running", "piece_start AS piece_end"
        )
        segments = boundaries.filter("change_running > 0").join(
            segment_ends, ["_key", "edge_running"]
        )
        # Clamp outliers to the first and last slots, so an end date in the year 9999 stays cheap to explode.
        start_slots = intervals.select(slot_number(start_col, slot).alias("slot"))
        min_slot, max_slot = map(
            int, start_slots.approxQuantile("slot", [0.01, 0.99], 0.001) or [0, 0]
        )
        slots = F.sequence(
            *(
                _clamped_slot_number(name, slot, min_slot, max_slot)
                for name in ("piece_start", "piece_end")
            )
        )
        lookup_df = segments.select(
            "_key", "piece_start", "piece_end", F.explode(slots).alias("_slot")
        )
        return cls(materialize_lookup(lookup_df), slot, min_slot, max_slot)

    def locate(
        self, df: DataFrame, key: str, time_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the end of the segment containing ``time_col``, or null if there is none."""
        event_time = F.col(time_col)
        join_condition = (
            (F.col(key) == F.col("_key"))
            & (
                _clamped_slot_number(
                    time_col, self.slot, self.first_slot, self.last_slot
                )
                == F.col("_slot")
            )
            & (event_time >= F.col("piece_start"))
            & (event_time < F.col("piece_end"))
        )
        joined = df.join(self.pieces, join_condition, "left")
        return joined.drop("_key", "_slot", "piece_start").withColumnRenamed(
            "piece_end", output_col
        )


def _clamped_slot_number(
    time_col: str, slot: timedelta, min_slot: int, max_slot: int
) -> Column:
    return F.least(
        F.greatest(slot_number(time_col, slot), F.lit(min_slot)), F.lit(max_slot)
    )
