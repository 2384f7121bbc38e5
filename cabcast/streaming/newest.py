"""Track the latest record per key in a stream, emitting retractions for superseded records."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Number of consecutive keys that share one state store entry and one Python call.
_KEYS_PER_ENTRY = 256


def latest_record_changelog(
    df: DataFrame, key: str, order_by: tuple[Column, Column], *columns: str
) -> DataFrame:
    """Emit ``columns`` of the latest record per key with ``sign`` 1, and retract it with -1 when it is superseded.

    The key and both ``order_by`` columns must be non-null integers, and tied records must be duplicates.
    Each batch reads only the state for its own keys. Records are deduplicated map-side to keep hot keys cheap.
    """
    fields = ["key", "major", "minor", "row"]

    # Nested functions are serialized with the tasks, so executors do not need this package installed.
    def deduplicate_batches(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.sort_values(["major", "minor"]).drop_duplicates("key", keep="last")
            for pdf in pdfs
        )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        existing = (
            {record[0]: record for record in zip(*state.get)} if state.exists else {}
        )
        upserts = {}
        for pdf in pdfs:
            for record in zip(*(pdf[name].tolist() for name in fields)):
                if record > upserts.get(record[0], existing.get(record[0], ())):
                    upserts[record[0]] = record
        if upserts:
            state.update(tuple(map(list, zip(*(existing | upserts).values()))))
            retractions = [
                (existing[updated_key][-1], -1)
                for updated_key in upserts.keys() & existing.keys()
            ]
            yield pd.DataFrame(
                retractions + [(record[-1], 1) for record in upserts.values()],
                columns=["row", "sign"],
            )

    bigint_columns = (column.cast("bigint") for column in (F.col(key), *order_by))
    serialized_df = df.select(*bigint_columns, F.to_json(F.struct(*columns))).toDF(
        *fields
    )
    changes = (
        serialized_df.mapInPandas(deduplicate_batches, serialized_df.schema)
        .withColumn("entry", F.expr(f"key div {_KEYS_PER_ENTRY}"))
        .groupBy("entry")
        .applyInPandasWithState(
            update_state,
            "row string, sign int",
            "keys array<bigint>, majors array<bigint>, minors array<bigint>, rows array<string>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changes.select(
        F.inline(F.array(F.from_json("row", df.select(*columns).schema))), "sign"
    )
