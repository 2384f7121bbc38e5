"""Shared streaming infrastructure: file sources, idempotent sinks and query execution."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cabcast.plans.inputs import Inputs
from cabcast.sources.files import Location, escape_glob
from cabcast.sources.outputs import DeliveryTable, PartitionedTable
from cabcast.sources.tables import SCHEMAS
from cabcast.sources.workspace import output_folder

# Running totals are keyed by month, day, or borough and window. Rows are partially aggregated before the
# shuffle, so the state stays small at any volume, and more partitions would only add state store commits.
_TOTALS_STATE_PARTITIONS = 4
# State that grows with the input is stored in RocksDB on executor disks, with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state"
    ".RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Default value, by type, for a column that is missing from a file. These values never occur in real records.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "double": "-1.7976931348622E308D",
    "string": "'(this file lacks the column)'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.070809'",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. A stream ends when ``stop`` is set or, without an ``interval``, once it has caught up."""

    interval: str | None = None
    files_per_batch: int = 10_000
    stop: Event = field(default_factory=Event)


class StreamJob:
    """Manages the sources, output directory and checkpoints of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        trigger: Pace | None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.folder = output_folder(spark, output_dir)
        self._pace = trigger or Pace()

    def arrivals(self, table_name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema. A file with a missing column fails the job."""
        self.inputs.table(table_name)
        path = self.inputs.path(table_name)
        pattern = escape_glob(path)
        if Location(self.spark, path).is_file():
            # The file source only accepts directories and globs, so match a single file with a glob.
            pattern = f"{pattern[:-1]}[{pattern[-1]}]"
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self._pace.files_per_batch
        )
        if not self._pace.interval:
            return reader.schema(SCHEMAS[table_name]).parquet(pattern)
        schema, has_all_columns = _build_missing_column_check(SCHEMAS[table_name])
        return reader.schema(schema).parquet(pattern).filter(has_all_columns)

    def append(
        self, name: str, df: DataFrame, *partition_columns: str
    ) -> DataStreamWriter:
        """Build a writer that appends to a Parquet log. Spark's file sink writes each batch exactly once."""
        writer = (
            self._writer(name, df)
            .format("parquet")
            .option("path", f"{self.folder}/{name}")
        )
        return writer.partitionBy(*partition_columns)

    def read_log(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the rows committed by ``append``, using the schema of ``template_df``."""
        return (
            self.spark.read.schema(template_df.schema)
            .parquet(f"{self.folder}/{name}")
            .selectExpr(*template_df.columns)
        )

    def each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a foreachBatch writer. ``process_batch`` must be idempotent, as the last batch may be replayed."""
        return self._writer(name, df).outputMode("update").foreachBatch(process_batch)

    def run(self, *writers: DataStreamWriter) -> None:
        """Run queries concurrently until all terminate or the stop event is set. If one fails, stop the others."""
        with ExitStack() as stack:
            active_queries = []
            for writer in writers:
                active_queries.append(writer.start())
                stack.callback(active_queries[-1].stop)
            while active_queries and not self._pace.stop.is_set():
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        trigger_options = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        ).trigger(**trigger_options)


class AggregationJob(StreamJob):
    """A streaming job that maintains low-cardinality aggregates."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        trigger: Pace | None,
    ):
        # A query's state partition count is fixed to the session's shuffle partition count when it first starts.
        job_session = clone_session(
            spark,
            spark.conf.getAll
            | {"spark.sql.shuffle.partitions": _TOTALS_STATE_PARTITIONS},
        )
        super().__init__(
            job_session, data_dir, output_folder(spark, output_dir), trigger
        )
        self._caller = spark

    def keep_totals(
        self, name: str, totals: DataFrame, partition_column: str
    ) -> DataFrame:
        """Write a streaming aggregation to a table, and return that table.

        Each micro-batch overwrites the table with the complete result, so replays are idempotent.
        """
        table = PartitionedTable(
            self._caller, f"{self.folder}/{name}", partition_column, totals.schema
        )
        writer = self.each_batch(
            name,
            totals,
            lambda batch_df, _: table.replace(batch_df.repartition(partition_column)),
        )
        self.run(writer.outputMode("complete"))
        return table.read()


class KeyedStateJob(StreamJob):
    """A streaming job that retains state for every key it has seen."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        trigger: Pace | None,
    ):
        job_session = clone_session(spark, _ROCKSDB_STATE_SETTINGS | spark.conf.getAll)
        super().__init__(
            job_session, data_dir, output_folder(spark, output_dir), trigger
        )
        self._caller = spark

    def keep_changes(
        self, name: str, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write each micro-batch of ``changes`` to a table, and return all batches merged with ``merge_fn``."""
        table = DeliveryTable(
            f"{self.folder}/{name}",
            self._caller.createDataFrame([], changes.schema),
            merge_fn,
        )
        self.run(self.each_batch(name, changes, table.put))
        return table.read()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create an isolated session with ``settings``, leaving the caller's configuration unchanged."""
    session = spark.newSession()
    for key, value in settings.items():
        if spark.conf.isModifiable(key) or key in _ROCKSDB_STATE_SETTINGS:
            session.conf.set(key, value)
    return session


def _build_missing_column_check(schema_ddl: str) -> tuple[StructType, str]:
    """Return a schema that reads missing columns as sentinels instead of null, and a filter that raises on them.

    Files that arrive after the query starts cannot be validated up front.
    """
    schema = StructType.fromDDL(schema_ddl)
    when_clauses = []
    for column in schema:
        sentinel = _MISSING_COLUMN_SENTINELS[column.dataType.simpleString()]
        column.metadata = {"EXISTS_DEFAULT": sentinel}
        message = f"'the records in ' || _metadata.file_path || ' lack the columns: {column.name}'"
        when_clauses.append(
            f"WHEN {column.name} = {sentinel} THEN raise_error({message})"
        )
    return schema, f"CASE {' '.join(when_clauses)} ELSE true END"
