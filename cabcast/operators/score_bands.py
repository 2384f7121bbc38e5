"""Exact counts of concordant positive-negative pairs within narrow score bands.

Scores are mostly unique, so grouping by score and applying a window would hash, shuffle and sort one row
per input row. Instead, each task sorts one block of scores at a time and emits one row per group and band,
with the band's distinct scores packed into a binary column. Spark shuffles and sorts those rows, and tasks
merge them in a streaming pass. A task thus keeps only one block and one band in memory, regardless of skew.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The 10 ** 9 possible scores fall into 3,815 bands of 2 ** 18, which bounds the work within and between bands.
BAND_BITS = 18
# A task sorts about this many bytes of scores at a time.
BLOCK_BYTES = 8_000_000

_NO_SCORE = -(2**63)
_PACKED_SCORE = np.dtype(
    [("offset", "<i4"), ("positives", "<i8"), ("negatives", "<i8")]
)


def band_totals(
    df: DataFrame, keys: Sequence[str], score: Column, measures: Mapping[str, str]
) -> DataFrame:
    """Sum ``measures`` and count concordant pairs (``wins``) per group and ``band`` of the integer ``score``.

    ``measures`` maps output names to integer SQL expressions; the first two are a row's positive and negative
    counts. Within a band, a positive-negative pair counts as 1 if the positive scores higher and 0.5 if they
    tie. Null scores rank lowest. Grouping keys must be integers or strings.
    """
    # Spark converts a single array column for Python much faster than the equivalent separate columns.
    measure_cols = (
        F.expr(f"bigint(coalesce({expr}, 0))") for expr in measures.values()
    )
    input_df = df.select(
        *keys,
        F.array(*measure_cols, F.coalesce(score, F.lit(_NO_SCORE))).alias("_amounts"),
    )
    *key_fields, amounts_field = input_df.schema.fields
    base_fields = [*key_fields, StructField("band", LongType()), amounts_field]
    return (
        input_df.mapInArrow(
            _pack_bands,
            StructType([*base_fields, StructField("_scores", BinaryType())]),
        )
        .repartition(*keys, "band")
        .sortWithinPartitions("band", *keys)
        .mapInArrow(
            _count_wins, StructType([*base_fields, StructField("wins", DoubleType())])
        )
        .selectExpr(
            *keys,
            "band",
            "wins",
            *(f"_amounts[{index}] AS {name}" for index, name in enumerate(measures)),
        )
    )


@dataclass(frozen=True)
class _Bands:
    """A columnar batch of score bands.

    Each band has a row of keys in ``names``, a row of totals in ``amounts``, and a contiguous slice of the
    score arrays whose size is given by ``lengths``.
    """

    names: pa.Table
    amounts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    @classmethod
    def of_singles(cls, table: pa.Table) -> "_Bands":
        """Create one band per input row, reading its score from the last element of ``_amounts``."""
        values = _matrix(table["_amounts"])
        amounts, (bands, offsets) = values[:, :-1], np.divmod(
            values[:, -1], 2**BAND_BITS
        )
        keys = table.append_column("band", pa.array(bands)).drop_columns("_amounts")
        return cls(
            keys, amounts, np.ones(len(table), np.int64), offsets, *amounts.T[:2].copy()
        )

    @classmethod
    def of_packed(cls, table: pa.Table) -> "_Bands":
        amounts = _matrix(table["_amounts"])
        keys = table.drop_columns(["_amounts", "_scores"])
        scores = np.frombuffer(b"".join(table["_scores"].to_numpy()), _PACKED_SCORE)
        lengths = (
            pc.binary_length(table["_scores"]).to_numpy() // _PACKED_SCORE.itemsize
        )
        return cls(
            keys, amounts, lengths, *(scores[field] for field in _PACKED_SCORE.names)
        )

    def merged(self) -> "_Bands":
        """Merge bands with equal keys in order of first appearance, with distinct scores sorted ascending."""
        band_ids = np.zeros(len(self.names), np.int64)
        for column in self.names.columns:
            encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
            band_ids, uniques = pd.factorize(
                band_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
            )
        key_indices = np.zeros(len(uniques), np.int64)
        key_indices[band_ids] = np.arange(len(band_ids))
        amounts = np.zeros((self.amounts.shape[1], len(key_indices)), np.int64)
        for total, amount in zip(amounts, self.amounts.T, strict=True):
            np.add.at(total, band_ids, amount)

        sort_keys = np.repeat(band_ids, self.lengths) << BAND_BITS | self.offsets
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        starts = np.flatnonzero(np.diff(sort_keys, prepend=-1))
        score_band_ids, offsets = np.divmod(sort_keys[starts], 2**BAND_BITS)
        class_counts = (
            np.add.reduceat(counts[order], starts)
            for counts in (self.positives, self.negatives)
        )
        return _Bands(
            self.names.take(key_indices),
            amounts.T,
            np.bincount(score_band_ids),
            offsets,
            *class_counts,
        )

    def packed(self) -> pa.Table:
        scores = np.rec.fromarrays(
            [self.offsets, self.positives, self.negatives], _PACKED_SCORE
        )
        byte_offsets = np.append(
            0, np.cumsum(self.lengths) * _PACKED_SCORE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(scores.tobytes())]
        return self._described().append_column(
            "_scores", pa.Array.from_buffers(pa.binary(), len(self.names), buffers)
        )

    def wins(self) -> pa.Table:
        """Count concordant pairs per band, using doubles because the counts can overflow a bigint."""
        starts = np.cumsum(self.lengths) - self.lengths
        preceding_negatives = np.cumsum(self.negatives) - self.negatives
        pairs_per_positive = (
            preceding_negatives
            - np.repeat(preceding_negatives[starts], self.lengths)
            + self.negatives / 2
        )
        return self._described().append_column(
            "wins",
            pa.array(np.add.reduceat(self.positives * pairs_per_positive, starts)),
        )

    def _described(self) -> pa.Table:
        list_offsets = np.arange(
            0, self.amounts.size + 1, self.amounts.shape[1], dtype=np.int32
        )
        return self.names.append_column(
            "_amounts", pa.ListArray.from_arrays(list_offsets, self.amounts.ravel())
        )


def _pack_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        yield from _Bands.of_singles(block).merged().packed().to_batches()


def _count_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count concordant pairs per band. Input is sorted, so only a block's last band can continue into the next."""
    carryover = []
    for block in _blocks(batches):
        bands = _Bands.of_packed(
            pa.concat_tables(
                [*(last_band.cast(block.schema) for last_band in carryover), block]
            )
        ).merged()
        num_complete = len(bands.names) - 1
        carryover = [bands.packed().take([num_complete])]
        yield from bands.wins().slice(0, num_complete).to_batches()
    for last_band in carryover:
        yield from _Bands.of_packed(last_band).wins().to_batches()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
