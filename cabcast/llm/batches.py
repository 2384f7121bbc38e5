"""Run Python on the executors over Arrow batches, about a megabyte at a time so that memory stays flat."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 20
_RESULT_BATCH_ROWS = 512


def text_or_empty(name: str = "text") -> Column:
    """A text column as Python can read it: null is empty, and broken UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def map_values(
    values: Column, function: Callable[[list], Sequence], result_type: str
) -> Column:
    """The column that ``function`` makes of ``values``; it takes a list of them and returns as many results."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in split_batch(batch):
                yield pa.array(function(part.to_pylist()), arrow_type)

    return F.arrow_udf(mapped, spark_type)(values)


def map_partitions(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``function``, as tuples in and tuples of ``schema`` out."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (
            row for columns in _iter_column_lists(batches) for row in zip(*columns)
        )
        for results in batched(function(tuples), _RESULT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    mapped.__name__ = function.__name__
    return rows.mapInArrow(mapped, schema)


def map_columns(
    rows: DataFrame,
    function: Callable[..., Iterable[Sequence]],
    schema: str,
    **settings,
) -> DataFrame:
    """Call ``function(*columns, **settings)`` on each slice of rows. It yields tuples of equally long arrays."""
    result_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _iter_column_lists(batches):
            for arrays in function(*columns, **settings):
                yield from split_batch(
                    pa.record_batch(list(arrays), schema=result_schema)
                )

    mapped.__name__ = function.__name__
    return rows.mapInArrow(mapped, schema)


def flat_map(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str, **settings
) -> DataFrame:
    """Replace each row by the tuples that ``function(*row, **settings)`` yields."""

    def each_row(partition: Iterator[tuple]) -> Iterator[tuple]:
        for row in partition:
            yield from function(*row, **settings)

    each_row.__name__ = function.__name__
    return map_partitions(rows, each_row, schema)


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns with their names."""
    names = rows.select(record.alias("record")).schema["record"].dataType.names
    return rows.withColumns({name: record[name] for name in names})


def split_batch[Batch: (pa.Array, pa.RecordBatch)](batch: Batch) -> Iterator[Batch]:
    """Cut a batch, without copying it, into parts of at most a megabyte or a single row."""
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        half = len(batch) // 2
        yield from split_batch(batch.slice(0, half))
        yield from split_batch(batch.slice(half))
    elif len(batch):
        yield batch


def _iter_column_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    return (
        [column.to_pylist() for column in part.columns]
        for batch in batches
        for part in split_batch(batch)
    )
